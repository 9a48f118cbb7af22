"""A directory-based model store, keyed by model kind, name and language."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from notevigil.session import run_concurrently, prepare_session
from notevigil.sources.files import find_paths, save_table, escape_glob
from notevigil.sources.schemas import FITTED_SCHEMAS, MODEL_SCHEMAS, enforce_schema
from notevigil.sources.tables import Tables, read_validated

DEFAULT_NAME = "default"
DEFAULT_LANG = "en"

KINDS = (*MODEL_SCHEMAS, *FITTED_SCHEMAS)

# The model name column for each kind of table that holds multiple models.
NAME_COLUMNS = {
    "lexicon": "model",
    "label_profiles": "model",
    "tagger_weights": "model",
    "parser_weights": "model",
    "terminology": "code_system",
}

# The partition directory value that Spark writes for an empty string.
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class UnknownModelError(ValueError):
    """The requested model does not exist in the model tables or the store."""


class ModelAddress(NamedTuple):
    """Identifies a model in the store. `kind` is the name of its table."""

    kind: str
    name: str = DEFAULT_NAME
    lang: str = DEFAULT_LANG


class ModelStore:
    """Stores models as Parquet under `<root>/<kind>/lang=<lang>/name=<name>`.

    `store[kind]` returns all models of a kind in the store's language as one table, so a store can
    be passed wherever model tables are expected.
    """

    def __init__(self, spark: SparkSession, root: str, lang: str = DEFAULT_LANG):
        self.spark = prepare_session(spark)
        self.root = root
        self.lang = lang

    def save(self, kind: str, df: DataFrame, name: str = DEFAULT_NAME) -> None:
        """Save the models in `df`, overwriting only their partitions.

        For kinds without a model name column, `df` is saved as the model `name`, even if it is
        empty.
        """
        if kind not in KINDS:
            raise UnknownModelError(f"unknown kind of model {kind!r}")
        if kind not in NAME_COLUMNS:
            lang, name = (
                quote(part, safe="") or EMPTY_PARTITION for part in (self.lang, name)
            )
            save_table(
                enforce_schema(df, kind), f"{self.root}/{kind}/lang={lang}/name={name}"
            )
            return
        (
            enforce_schema(df, kind)
            .withColumns({"lang": lit(self.lang), "name": col(NAME_COLUMNS[kind])})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("lang", "name")
            .parquet(f"{self.root}/{kind}")
        )

    def publish(
        self, tables: Tables, kinds: tuple[str, ...] = tuple(MODEL_SCHEMAS)
    ) -> None:
        """Save the models of the given kinds concurrently."""

        def save_kind(kind: str) -> None:
            self.save(kind, tables[kind])

        run_concurrently(self.spark, *(partial(save_kind, kind) for kind in kinds))

    def addresses(self, kind: str = "*") -> dict[ModelAddress, str]:
        """Map each saved model's address to its directory, across all languages."""
        model_paths = {}
        for path in find_paths(self.spark, self.root, f"{kind}/lang=*/name=*"):
            model_kind, *parts = path.split("/")[-3:]
            lang, name = (unquote(part.partition("=")[2]) for part in parts)
            model_paths[
                ModelAddress(model_kind, "" if name == EMPTY_PARTITION else name, lang)
            ] = path
        return model_paths

    def names(self, kind: str) -> list[str]:
        """List the model names of one kind in the store's language."""
        return [
            address.name
            for address in self.addresses(kind)
            if address.lang == self.lang
        ]

    def load(
        self, kind: str, name: str = DEFAULT_NAME, lang: str | None = None
    ) -> DataFrame:
        """Load one model and validate it against the declared schema of its kind."""
        address = ModelAddress(kind, name, self.lang if lang is None else lang)
        model_paths = self.addresses(kind) if kind in KINDS else {}
        if address not in model_paths:
            raise UnknownModelError(
                f"no model at {address}; the store has {list(model_paths)}"
            )
        return read_validated(self.spark, escape_glob(model_paths[address]), kind)

    def __getitem__(self, kind: str) -> DataFrame:
        if kind not in NAME_COLUMNS:
            return self.load(kind)
        if not (names := self.names(kind)):
            raise UnknownModelError(
                f"the store has no {kind} for language {self.lang!r}"
            )
        loaders = (partial(self.load, kind, name) for name in names)
        return reduce(DataFrame.union, run_concurrently(self.spark, *loaders))

    def inventory(self) -> DataFrame:
        """Return each model's address with its total and distinct row counts."""

        def count_rows(address: ModelAddress) -> DataFrame:
            address_cols = [
                lit(value).alias(field) for field, value in address._asdict().items()
            ]
            json_df = self.load(*address).selectExpr("to_json(struct(*)) AS row")
            counts_df = json_df.groupBy("row").count()
            totals_df = counts_df.selectExpr(
                "coalesce(sum(count), 0) AS n_rows", "count(*) AS n_distinct"
            )
            return totals_df.select(*address_cols, "*")

        stats_dfs = run_concurrently(
            self.spark, *(partial(count_rows, address) for address in self.addresses())
        )
        schema = (
            "kind string, name string, lang string, n_rows bigint, n_distinct bigint"
        )
        return reduce(
            DataFrame.union, stats_dfs, self.spark.createDataFrame([], schema).limit(0)
        )


class ModelStoreOverlay:
    """Overlays a store on `base`. Stored models override base models of the same kind and name."""

    def __init__(self, store: ModelStore, base: Tables):
        self.store = store
        self.base = base

    def __getitem__(self, kind: str) -> DataFrame:
        names = self.store.names(kind)
        if kind not in NAME_COLUMNS:
            return (self.store if DEFAULT_NAME in names else self.base)[kind]
        if not names or kind in FITTED_SCHEMAS:
            return (self.store if names else self.base)[kind]
        fallback_df = self.base[kind].filter(~col(NAME_COLUMNS[kind]).isin(names))
        return self.store[kind].unionByName(enforce_schema(fallback_df, kind))

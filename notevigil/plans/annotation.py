"""Annotation layers in wide format (one row per note) or long format (one row per annotation)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from notevigil.functions.arrays import sort_by_fields
from notevigil.functions.sql import literal
from notevigil.functions.text import (
    piece_spans,
    split_sentence_pieces,
    strip,
    split_token_pieces,
)
from notevigil.labels import ADE, CODE_SYSTEMS, DRUG
from notevigil.operators.chunks import (
    explode_chunks,
    filter_chunks_by_profile,
    merge_chunks,
    bio_tags_expr,
)
from notevigil.operators.coding import embed_chunks
from notevigil.operators.frames import aggregate_by
from notevigil.operators.notes import prepare_for_self_join
from notevigil.operators.packs import (
    serialize_batches,
    stage_serialized,
    deserialize_batches,
)
from notevigil.operators.parsing import explode_arcs
from notevigil.operators.relations import HAS_PAIRS, add_mention_features, to_text_order
from notevigil.operators.segmentation import (
    assemble_documents,
    build_sentence_frame,
    explode_tokens,
    token_end_expr,
)
from notevigil.operators.tagging import embed_tokens
from notevigil.plans.analyser import Analyser
from notevigil.session import tuned
from notevigil.sources.files import save_table
from notevigil.sources.scratch import stage

TEXT_LAYERS = {
    "document": """if(text != '',
        array(struct(0 AS begin, length(text) - 1 AS end, text AS result)), NULL)""",
    "sentence": piece_spans(split_sentence_pieces("text"), "0", trailing_space=True),
    "token": piece_spans(split_token_pieces("text"), "0"),
}
CHUNK_LAYERS = ("ade_ner_chunk", "clinical_ner_chunk", "final_ner_chunk")
CODE_LAYERS = {f"{system}_code": entity for entity, system in CODE_SYSTEMS.items()}
LAYERS = (*TEXT_LAYERS, *CHUNK_LAYERS, "relations", *CODE_LAYERS)

# Layers specific to the long format. `VECTOR_LAYERS` maps each layer to the entities it covers.
SYNTAX_LAYERS = {"pos_tags": "context.pos", "dependencies": "heads"}
TAG_LAYERS = ("ade_ner", "clinical_ner")
TOKEN_LAYERS = {
    "token": "token",
    "embeddings": "token",
    **{name: f"string({name}[tok_id])" for name in SYNTAX_LAYERS},
    **{name: f"coalesce(get({name}, tok_id), 'O')" for name in TAG_LAYERS},
}
VECTOR_LAYERS = {
    "sbert_embeddings": (ADE, DRUG),
    "ade_embeddings": (ADE,),
    "drug_brandname_embeddings": (DRUG,),
}
MENTION_LAYERS = (
    *CHUNK_LAYERS,
    "final_chunk_doc",
    "relations",
    *VECTOR_LAYERS,
    *CODE_LAYERS,
)
ALL_LAYERS = ("document", "sentence", *TOKEN_LAYERS, *MENTION_LAYERS)

# One concurrent writer per layer avoids sorting each task's rows, including vectors, by layer.
# Large Parquet pages let the codec deduplicate vectors shared by tokens on the same page.
LAYER_WRITE_CONFIG = {
    "spark.sql.maxConcurrentOutputFileWriters": str(len(ALL_LAYERS) + 1),
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.page.size": str(8 << 20),
    "parquet.dictionary.page.size": str(8 << 20),
}


def annotate(
    analyser: Analyser, notes: DataFrame, layers: Sequence[str] = LAYERS
) -> DataFrame:
    """Annotate notes (`doc_id`, `text`), returning one row per note and one column per layer.

    Layer columns are never null, and only the work needed for `layers` is done. Text layers are
    computed within the note's row; all other layers are attached with a single join.
    """
    _validate_layers(layers, LAYERS)
    notes = prepare_for_self_join(notes.select("doc_id", "text"))
    layer_exprs = (
        f"nvl({TEXT_LAYERS.get(name, name)}, array()) AS {name}" for name in layers
    )
    if sources := list(_entity_layers(analyser, notes, set(layers))):
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        combined = reduce(union_by_name, (df for df, _ in sources))
        aggregated = aggregate_by(
            combined, ["doc_id"], *(agg for _, aggs in sources for agg in aggs)
        )
        notes = notes.join(aggregated.hint("merge"), "doc_id", "left")
    return notes.selectExpr("doc_id", *layer_exprs)


def flatten_mentions(
    annotated: DataFrame, layers: Sequence[str] = CHUNK_LAYERS
) -> DataFrame:
    """Explode chunk layers into one row per note, layer and chunk, with its array `position`."""
    map_entries = ", ".join(f"{literal(name)}, {name}" for name in layers)
    return (
        annotated.selectExpr(
            "doc_id", f"explode(map({map_entries})) AS (layer, listed)"
        )
        .selectExpr("doc_id", "layer", "posexplode(listed) AS (position, own)")
        .selectExpr(
            "* EXCEPT (own)",
            "own.result AS chunks",
            "own.begin",
            "own.end",
            "own.entity",
        )
    )


def export_annotations(
    analyser: Analyser,
    notes: DataFrame,
    output: str,
    layers: Sequence[str] = ALL_LAYERS,
) -> DataFrame:
    """Write and return `<output>/annotations`, with one row per annotation, partitioned by layer.

    Each row has `doc_id`, `layer`, `begin`, `end`, `result` and, where applicable, `entity` and
    `vector`. A rerun overwrites the table. Unknown layers and models are rejected before writing.

    Each text is tokenized, matched and parsed at most once, into one row per sentence containing
    all requested layers. The annotations are then generated from those rows without a join.
    """
    _validate_layers(layers, ALL_LAYERS)
    analyser.prepare(notes.sparkSession, "entity_finder")
    notes = notes.select("doc_id", "text")
    requested = set(layers)
    layer_dfs = [
        _select_annotation_columns(assemble_documents(notes), "'document'", "text")
    ]
    if requested != {"document"}:
        sentences = build_sentence_layers(analyser, notes, requested)
        batches = stage(serialize_batches(sentences))
        with_tokens = deserialize_batches(
            batches, sentences.drop("chunks", "mentions").schema
        )
        with_mentions = deserialize_batches(
            batches, sentences.drop("pieces", *TOKEN_LAYERS).schema
        )
        layer_dfs += _token_annotations(analyser, with_tokens, requested)
        layer_dfs += _mention_annotations(analyser, with_mentions, requested)
    annotations_df = reduce(DataFrame.union, layer_dfs).filter(
        col("layer").isin(requested)
    )
    with tuned(notes.sparkSession, LAYER_WRITE_CONFIG):
        return save_table(annotations_df, f"{output}/annotations", "layer")


def export_trees(analyser: Analyser, notes: DataFrame, output: str) -> DataFrame:
    """Write every token with its `pos` and `head_id` to `<output>/trees`, and return the table."""
    tokens = explode_arcs(
        analyser.trees(build_sentence_frame(notes.select("doc_id", "text")))
    )
    output_columns = ("doc_id", "sent_id", "tok_id", "token", "pos", "head_id")
    return save_table(tokens.select(*output_columns), f"{output}/trees")


def build_sentence_layers(
    analyser: Analyser, notes: DataFrame, layers: set[str]
) -> DataFrame:
    """Build a sentence frame with mentions and an array column per requested tag or head layer."""
    sentences = build_sentence_frame(notes)
    columns = ["doc_id", "sent_id", "sent_begin", "pieces"]
    if layers & {*TAG_LAYERS, *MENTION_LAYERS}:
        chunked = analyser.found(
            notes, keep_all=bool(layers & {"sentence", *TOKEN_LAYERS})
        )
        tag_exprs = (
            f"{bio_tags_expr(expr)} AS {name}"
            for name, expr in zip(TAG_LAYERS, _chunk_exprs_by_model(analyser))
        )
        sentences = merge_chunks(
            filter_chunks_by_profile(chunked.selectExpr("*", *tag_exprs))
        )
        columns += [*sorted(layers & set(TAG_LAYERS)), "chunks", "mentions"]
    syntax_exprs = [
        f"{expr} AS {name}" for name, expr in SYNTAX_LAYERS.items() if name in layers
    ]
    if syntax_exprs or "relations" in layers:
        weights = analyser.relation_weights if "relations" in layers else None
        sentences = analyser.with_context(
            sentences, weights, "true" if syntax_exprs else HAS_PAIRS
        )
    if "dependencies" in layers:
        sentences = analyser.parser.parse(sentences)
    if "relations" in layers:
        sentences = add_mention_features(
            sentences, analyser.parser, analyser.max_distance
        )
    return sentences.selectExpr(*columns, *syntax_exprs)


def _validate_layers(layers: Sequence[str], valid: Sequence[str]) -> None:
    if not layers or set(layers) - set(valid):
        raise ValueError(
            f"unknown layers {sorted(set(layers) - set(valid))}; choose from {valid}"
        )


def _mention_sentences(
    analyser: Analyser, notes: DataFrame, parse: bool, n_consumers: int
) -> DataFrame:
    sentences = (
        analyser.parsed(notes, "size(mentions) > 0")
        if parse
        else analyser.sentences(notes)
    )
    sentences = sentences.select("doc_id", "sent_id", "chunks", "mentions")
    return stage_serialized(sentences) if n_consumers > 1 else sentences


def _chunk_exprs_by_model(analyser: Analyser) -> tuple[str, str]:
    """Return SQL expressions for a sentence's event-model chunks and drug-model chunks."""
    is_event = f"c.model = {literal(analyser.event_model)}"
    return f"filter(chunks, c -> {is_event})", f"filter(chunks, c -> NOT {is_event})"


def _chunk_layer_exprs(analyser: Analyser) -> dict[str, str]:
    """Map each chunk layer to its per-sentence SQL expression."""
    sources = (*_chunk_exprs_by_model(analyser), "mentions")
    projection = "c -> struct(c.begin, c.end, c.chunk AS result, c.entity)"
    return {
        name: f"transform({source}, {projection})"
        for name, source in zip(CHUNK_LAYERS, sources)
    }


def _entity_layers(
    analyser: Analyser, notes: DataFrame, layers: set[str]
) -> Iterator[tuple[DataFrame, list[str]]]:
    """Yield DataFrames, each with the expressions that aggregate it into arrays per `doc_id`."""
    needs_chunks = bool(layers & set(CHUNK_LAYERS))
    needs_codes = bool(layers & set(CODE_LAYERS))
    needs_relations = "relations" in layers
    if not (n_consumers := needs_chunks + needs_codes + needs_relations):
        return
    if needs_codes and needs_relations:
        analyser.prepare(notes.sparkSession)
    sentences = _mention_sentences(analyser, notes, needs_relations, n_consumers)

    if needs_chunks:
        layer_exprs = (
            f"{expr} AS {name}" for name, expr in _chunk_layer_exprs(analyser).items()
        )
        agg_exprs = [
            f"{sort_by_fields(f'flatten(collect_list({n}))', 'begin')} AS {n}"
            for n in CHUNK_LAYERS
        ]
        yield sentences.selectExpr("doc_id", *layer_exprs), agg_exprs
    if needs_codes:
        coded = analyser.coder.attach_codes(explode_chunks(sentences, "mentions"))
        span_expr = "struct(begin, end, code AS result)"
        layer_exprs = (
            f"if(entity = '{entity}' AND code IS NOT NULL, {span_expr}, NULL) AS {name}"
            for name, entity in CODE_LAYERS.items()
        )
        agg_exprs = [
            f"{sort_by_fields(f'collect_list({name})', 'begin')} AS {name}"
            for name in CODE_LAYERS
        ]
        yield coded.selectExpr("doc_id", *layer_exprs), agg_exprs
    if needs_relations:
        pair_expr = "struct(begin1, begin2, chunk1, chunk2, relation AS result) AS pair"
        agg_expr = (
            f"{sort_by_fields('collect_list(pair)', 'begin1', 'begin2')} AS relations"
        )
        yield to_text_order(analyser.classify(sentences)).selectExpr(
            "doc_id", pair_expr
        ), [agg_expr]


def _select_annotation_columns(
    df: DataFrame, layer: str, result: str, entity: str = "NULL", vector: str = "NULL"
) -> DataFrame:
    return df.selectExpr(
        "doc_id",
        f"{layer} AS layer",
        "begin",
        "end",
        f"{result} AS result",
        f"string({entity}) AS entity",
        f"{vector}::array<double> AS vector",
    )


def _token_annotations(
    analyser: Analyser, sentences: DataFrame, layers: set[str]
) -> Iterator[DataFrame]:
    if "sentence" in layers:
        padded = sentences.selectExpr(
            "doc_id", "sent_begin", "array_join(pieces, '') AS padded"
        )
        span_exprs = (
            f"{strip('padded')} AS text",
            "sent_begin + length(padded) - 1 AS end",
        )
        spans = padded.selectExpr("*", *span_exprs).selectExpr(
            "*", "end + 1 - length(text) AS begin"
        )
        yield _select_annotation_columns(spans, "'sentence'", "text")
    if not (token_layers := [name for name in TOKEN_LAYERS if name in layers]):
        return
    result_exprs = (f"{TOKEN_LAYERS[name]} AS of_{name}" for name in token_layers)
    tokens = (
        explode_tokens(sentences)
        .selectExpr(
            "doc_id", "token", f"{token_end_expr('tok_id')} AS end", *result_exprs
        )
        .selectExpr("*", "end + 1 - length(token) AS begin")
    )
    vector_expr = "NULL"
    if "embeddings" in layers:
        tokens = embed_tokens(tokens, analyser.models["word_vectors"])
        vector_expr = "if(layer = 'embeddings', vector, NULL)"
    structs = ", ".join(
        f"struct({literal(name)} AS layer, of_{name} AS result)"
        for name in token_layers
    )
    unpivoted = tokens.selectExpr("*", f"inline(array({structs}))")
    yield _select_annotation_columns(unpivoted, "layer", "result", vector=vector_expr)


def _mention_annotations(
    analyser: Analyser, sentences: DataFrame, layers: set[str]
) -> Iterator[DataFrame]:
    chunk_exprs = _chunk_layer_exprs(analyser)
    chunk_exprs["final_chunk_doc"] = chunk_exprs["final_ner_chunk"]
    group_flags = [
        bool(layers & set(group))
        for group in (chunk_exprs, VECTOR_LAYERS, CODE_LAYERS, ["relations"])
    ]
    if not any(group_flags):
        return
    needs_chunks, needs_vectors, needs_codes, needs_relations = group_flags
    sentences = sentences.select("doc_id", "sent_id", "chunks", "mentions")
    mentions = explode_chunks(sentences, "mentions").select(
        "doc_id", "begin", "end", "chunk", "entity"
    )
    if needs_chunks:
        map_entries = ", ".join(
            f"{literal(name)}, {expr}" for name, expr in chunk_exprs.items()
        )
        chunks = sentences.selectExpr("doc_id", f"explode(map({map_entries}))")
        yield _select_annotation_columns(
            chunks.selectExpr("*", "inline(value)"), "key", "result", "entity"
        )
    if needs_vectors:
        embedded = embed_chunks(mentions, analyser.encoder)
        per_layer = embedded.selectExpr("*", f"explode({literal(VECTOR_LAYERS)})")
        per_layer = per_layer.filter("array_contains(value, entity)")
        yield _select_annotation_columns(per_layer, "key", "chunk", "entity", "vector")
    if needs_codes:
        coded = analyser.coder.attach_codes(mentions).dropna(subset="code")
        layer_by_entity = {entity: name for name, entity in CODE_LAYERS.items()}
        yield _select_annotation_columns(
            coded, f"{literal(layer_by_entity)}[entity]", "code"
        )
    if needs_relations:
        pairs = to_text_order(analyser.classify(sentences))
        spans = pairs.selectExpr("*", "begin1 AS begin", "end2 AS end")
        yield _select_annotation_columns(spans, "'relations'", "relation")

"""Train the self-attention language model on a full corpus and score texts with it.

Texts are encoded once. Training uses local SGD with parameter averaging (Zinkevich et al. 2010).
Rows are hashed into rounds, and into groups within each round, so every row is in exactly one
group. Each group trains a model replica on an executor, and the average of a round's replicas
initialises the next round. Rounds grow from a single group so that the replicas stay in the same
loss basin and can be meaningfully averaged.
"""

from __future__ import annotations

import copy
import itertools
import math
from collections.abc import Iterable, Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from notevigil.functions.sql import literal
from notevigil.llm.attention import AttentionModel, ModelConfig
from notevigil.llm.fitting import Adagrad, tree_sum_partitions
from notevigil.llm.subwords import CachingEncoder, SubwordTokenizer
from notevigil.llm.tables import PassthroughColumns
from notevigil.llm.words import per_text, iter_text_slices
from notevigil.operators.frames import scalar_columns

WINDOWS_PER_STEP = 512
LEARNING_RATE = 0.2

# Initial and maximum tokens per group. Each round has four times as many groups as the previous
# one, and the group size doubles until it reaches `GROUP_TOKENS`.
FIRST_TOKENS, GROUP_TOKENS = 1 << 20, 1 << 23

# Small groups use smaller mini-batches, then extra passes, to approach the target step count.
STEPS_PER_GROUP = 1_200
FEWEST_WINDOWS = 128
MOST_PASSES = 3

# Approximate number of tokens split into windows and shuffled at a time.
TOKENS_PER_BATCH = 1 << 21

# Deltas are summed as integer multiples of this, so the result is independent of summation order.
QUANTISATION_STEP = 2.0**-24


def encode_texts(docs: DataFrame, subwords: SubwordTokenizer) -> DataFrame:
    """Replace `text` with `subword_ids`, packed into bytes. Null text is treated as empty.

    Stage or save the result before training, which scans it several times.
    """
    passthrough = PassthroughColumns(docs, "text")
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        CachingEncoder(subwords)
    )
    ids = per_text(lambda texts: broadcast_encoder.value.encode(texts), "binary")
    return passthrough.restore(
        passthrough.rows.withColumn("subword_ids", ids), "subword_ids"
    ).drop("text")


class TrainingRound(NamedTuple):
    """A round that splits the rows with a normalised hash in [`low`, `high`) into `n_groups`."""

    low: float
    high: float
    n_groups: int


def plan_training_rounds(
    n_tokens: int, first_tokens: int = FIRST_TOKENS
) -> Iterator[TrainingRound]:
    """Yield rounds that cover the corpus. Their number is logarithmic in the corpus size."""
    planned_tokens = 0
    n_groups = 1
    group_size = first_tokens
    while planned_tokens < n_tokens:
        round_tokens = min(n_groups * group_size, n_tokens - planned_tokens)
        yield TrainingRound(
            planned_tokens / n_tokens,
            (planned_tokens + round_tokens) / n_tokens,
            math.ceil(round_tokens / group_size),
        )
        planned_tokens = planned_tokens + round_tokens
        n_groups = 4 * n_groups
        group_size = min(2 * group_size, GROUP_TOKENS)


def fit_language_model(
    encoded: DataFrame,
    subwords: SubwordTokenizer,
    config: ModelConfig = ModelConfig(),
    epochs: int = 1,
    first_tokens: int = FIRST_TOKENS,
) -> AttentionModel:
    """Train a model on the output of `encode_texts`, covering every token in each epoch.

    Duplicate rows count once per occurrence, and the other columns spread copies of the same text
    across groups. Empty input gives a uniform distribution over subwords. The weights depend only
    on the rows, not on file layout, partitioning or the number of cores.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(subwords.size + 1)
        for batch in batches:
            for chunk in iter_text_slices(batch[0]):
                counts += np.bincount(
                    np.concatenate(subwords.unpack(chunk)), minlength=len(counts)
                )
            counts[-1] += len(batch)
        return counts

    ids = encoded.select("subword_ids")
    counts = tree_sum_partitions(
        ids, ids.rdd.getNumPartitions(), count_tokens, subwords.size + 1
    )
    model = AttentionModel(counts, config)
    trainer = Trainer(model, Adagrad(model.weights, LEARNING_RATE, damping=1.0))
    for epoch, training_round in itertools.product(
        range(epochs), plan_training_rounds(counts.sum(), first_tokens)
    ):
        row_hash = f"xxhash64({epoch}, {', '.join(scalar_columns(encoded))})"
        hash_fraction = f"shiftrightunsigned(draw, 11) / {literal(2.0**53)}"
        groups = (
            encoded.selectExpr(f"{row_hash} AS draw", "subword_ids")
            .filter(
                f"{hash_fraction} >= {literal(training_round.low)} AND {hash_fraction} < {literal(training_round.high)}"
            )
            .selectExpr("*", f"int(pmod(draw, {training_round.n_groups})) AS group")
            .repartitionById(training_round.n_groups, "group")
            .sortWithinPartitions("group", "draw")
        )
        n_windows = (
            counts.sum()
            * (training_round.high - training_round.low)
            / training_round.n_groups
            / config.stride
        )
        _train_round(groups, training_round.n_groups, subwords, trainer, n_windows)
    return model


class Trainer(NamedTuple):
    """A model and its optimiser."""

    model: AttentionModel
    optimiser: Adagrad

    def train(self, sequences: Iterable[np.ndarray], n_windows: float) -> None:
        """Train on all windows of `sequences`. `n_windows` is the estimated window count."""
        batch_size = np.clip(
            n_windows / STEPS_PER_GROUP, FEWEST_WINDOWS, WINDOWS_PER_STEP
        )
        n_passes = np.clip(
            round(STEPS_PER_GROUP * batch_size / n_windows), 1, MOST_PASSES
        )
        rng = np.random.default_rng(0)
        for chunk in _batch_sequences(sequences):
            windows, mask, _ = self.model.shape.windows(chunk, self.model.end)
            for _ in range(n_passes):
                order = rng.permutation(len(windows))
                for indices in np.array_split(
                    order, math.ceil(len(order) / batch_size)
                ):
                    self.model.learn(
                        windows.take(indices, 0), mask.take(indices, 0), self.optimiser
                    )

    def state(self) -> np.ndarray:
        """Flatten the weights and the log of the optimiser's accumulators into one vector."""
        arrays = [
            *self.model.weights.values(),
            *map(np.log, self.optimiser.squares.values()),
        ]
        return np.concatenate([array.ravel() for array in arrays])

    def move(self, delta: np.ndarray) -> None:
        """Apply a delta, laid out like `state`, to the model and optimiser in place."""
        offsets = np.cumsum([array.size for array in self.model.weights.values()])
        parts = np.hsplit(delta.reshape(2, -1), offsets)
        for (name, weights), (weight_delta, log_scale) in zip(
            self.model.weights.items(), parts
        ):
            weights += weight_delta.reshape(weights.shape)
            self.optimiser.squares[name] *= np.exp(log_scale).reshape(weights.shape)


def _batch_sequences(sequences: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    batch, n_tokens = [], 0
    for ids in sequences:
        if n_tokens >= TOKENS_PER_BATCH:
            yield batch
            batch, n_tokens = [], 0
        batch.append(ids)
        n_tokens += len(ids) + 1
    yield batch


def _train_round(
    groups: DataFrame,
    n_groups: int,
    subwords: SubwordTokenizer,
    trainer: Trainer,
    n_windows: float,
) -> None:
    broadcast_trainer = groups.sparkSession.sparkContext.broadcast(trainer)

    def compute_deltas(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        rows = (
            row
            for batch in batches
            for row in zip(
                batch["group"].to_pylist(), subwords.unpack(batch["subword_ids"])
            )
        )
        partition_sum = np.zeros(state_size + 1)
        for _, group in itertools.groupby(rows, itemgetter(0)):
            replica = copy.deepcopy(broadcast_trainer.value)
            replica.train((ids for _, ids in group), n_windows)
            partition_sum[:-1] += np.rint(
                (replica.state() - broadcast_trainer.value.state()) / QUANTISATION_STEP
            )
            partition_sum[-1] += 1
        return partition_sum

    state_size = len(trainer.state())
    total = tree_sum_partitions(groups, n_groups, compute_deltas, state_size + 1)
    trainer.move(total[:-1] * QUANTISATION_STEP / max(total[-1], 1))
    broadcast_trainer.unpersist()


def score_texts(
    encoded: DataFrame, subwords: SubwordTokenizer, model: AttentionModel
) -> DataFrame:
    """Add `n_subwords` and `score`, the log10 probability of a row's subwords and end token.

    Overlapping windows score each token exactly once, regardless of text length. Empty or null
    text consists of the end token only. Identical texts get the same score up to single-precision
    rounding. Empty input gives empty output. Existing columns with the output names are replaced,
    and all others pass through.
    """
    passthrough = PassthroughColumns(encoded, "subword_ids")
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def score_batch(packed_ids: pa.Array) -> pa.Array:
        local_model = broadcast_model.value
        windows, mask, row_indices = local_model.shape.windows(
            subwords.unpack(packed_ids), local_model.end
        )
        batches = np.array_split(windows, -(-len(windows) // WINDOWS_PER_STEP))
        log_probs = (
            np.concatenate([local_model.log_probabilities(batch) for batch in batches])
            * mask
        )
        n_subwords = np.bincount(row_indices, mask.sum(axis=1)).astype(int)
        scores = np.bincount(row_indices, log_probs.sum(axis=1)) / np.log(10)
        return pa.StructArray.from_arrays([n_subwords, scores], ["n_subwords", "score"])

    score_col = per_text(score_batch, "n_subwords long, score double", "subword_ids")
    scored = passthrough.rows.withColumn("scored", score_col).select("*", "scored.*")
    return passthrough.restore(scored, "n_subwords", "score")

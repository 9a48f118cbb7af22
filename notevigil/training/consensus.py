"""Distributed training with consensus ADMM, storing the weights as one table row per feature.

Examples are hash-partitioned into blocks of bounded size. Each iteration joins a block with the
weights of only its own features, optimises them locally, and averages the results into the global
weights. A penalty that grows with a block's accumulated residual pulls it towards those weights,
so all blocks converge to the global optimum (general form consensus; Boyd et al. 2011, section
7.2). Weights are never collected, broadcast or shared between features, regardless of the feature
count. A single block needs no consensus step and finishes in one iteration.

Every iteration shuffles all features of every block, which is only efficient for a few blocks.
Larger datasets are fitted to the same loss by `sweeps`.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from notevigil.functions.batches import from_matrix, to_matrix
from notevigil.functions.descent import minimise_lbfgs
from notevigil.operators.frames import aggregate_by
from notevigil.operators.packs import deserialize_batches
from notevigil.session import prepare_session
from notevigil.sources.scratch import stage
from notevigil.training.groups import Groups
from notevigil.training.sweeps import fit_in_sweeps, pack_examples

# Session config key for the approximate block size, as a count of numeric values in its examples.
BLOCK_LOAD = "spark.notevigil.trainingBlockLoad"
DEFAULT_BLOCK_LOAD = 8_000_000

# Maximum number of blocks to fit with consensus ADMM.
MAX_CONSENSUS_BLOCKS = 8

# Relative convergence tolerance. Training stops when the blocks differ from the global weights by
# at most this fraction of their norm, or when a sweep reduces the loss by less than this fraction.
TOLERANCE = 0.05


class BlockObjective(Protocol):
    """The loss for one block of examples, each weighted by its `copies` count."""

    features: pa.Array
    """The distinct features that the loss depends on."""
    width: int
    """The number of weights per feature."""
    curvature: np.ndarray
    """The approximate curvature of the loss per feature. Only affects convergence speed."""

    def loss(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the loss and its gradient for a (feature, width) weight matrix."""


def fit_weights(
    examples_df: DataFrame,
    build_objective: Callable[[pa.Table], BlockObjective],
    load: str,
    reg_param: float,
    feature_type: str = "string",
    tolerance: float = TOLERANCE,
    prune_threshold: float = 0.0,
) -> DataFrame:
    """Fit the `weights` of each `feature` to minimise loss + `reg_param` / 2 * ||weights||^2.

    `build_objective` creates the objective for a block of examples, and `load` is a SQL expression
    for the number of values an example adds to it. Duplicate examples do not cause skew. Up to
    `MAX_CONSENSUS_BLOCKS` blocks, the result is independent of partitioning. Above that, the
    partitioning and core count determine the update order, and weights with magnitude below
    `prune_threshold` after a sweep are treated as 0 and dropped. Empty input yields no weights.
    """
    spark = prepare_session(examples_df.sparkSession)
    block_load = int(spark.conf.get(BLOCK_LOAD, str(DEFAULT_BLOCK_LOAD)))
    packed_df = pack_examples(examples_df, load, block_load)
    n_blocks = packed_df.selectExpr(
        f"coalesce(sum(load), 0) DIV {block_load} + 1"
    ).first()[0]
    if n_blocks > MAX_CONSENSUS_BLOCKS:
        return fit_in_sweeps(
            packed_df,
            n_blocks,
            block_load,
            build_objective,
            reg_param,
            feature_type,
            tolerance,
            prune_threshold,
        )

    examples_df = deserialize_batches(packed_df, examples_df.schema)
    counts_df = aggregate_by(examples_df, examples_df.columns, "count(*) AS copies")
    counts_df = stage(counts_df.withColumn("draw", xxhash64(*examples_df.columns)))
    n_blocks = counts_df.selectExpr(
        f"coalesce(sum({load}), 0) DIV {block_load} + 1"
    ).first()[0]
    bucketed_df = counts_df.withColumn("block", expr(f"pmod(draw, {n_blocks})"))
    blocks = Groups(bucketed_df, "block", n_blocks)
    schema = f"""block long, feature {feature_type}, stiffness double, proposal array<double>,
        gap double, extent double"""

    def solve_block(block: pa.Table, consensus: pa.Table | None) -> pa.Table:
        objective = build_objective(block.sort_by("draw").combine_chunks())
        solution = _solve_local_weights(
            objective, reg_param, consensus, precision=tolerance**3
        )
        return solution.add_column(
            0, "block", pa.repeat(block["block"][0], len(solution))
        )

    proposals_df = stage(blocks.apply(solve_block, schema))
    if n_blocks == 1:
        return proposals_df.selectExpr("feature", "proposal AS weights")
    width = proposals_df.selectExpr("size(proposal)").first()[0]
    prev_residual_sq = math.inf
    while True:
        # A feature has at most one row per block, so frequent features cannot skew the join.
        consensus_df = proposals_df.join(
            _agree(proposals_df, width).hint("merge"), "feature"
        )
        proposals_df = stage(blocks.apply(solve_block, schema, consensus_df, "block"))
        residual_sq, norm_sq = proposals_df.selectExpr(
            "sum(gap)", "sum(extent)"
        ).first()
        # The residual only stops decreasing once it is limited by the local solver's precision.
        if not tolerance**2 * norm_sq < residual_sq < prev_residual_sq:
            return _agree(proposals_df, width).select("feature", "weights")
        prev_residual_sq = residual_sq


def _agree(proposals_df: DataFrame, width: int) -> DataFrame:
    """Average the proposals into global weights, rounding to mask summation-order differences."""
    means = (f"sum(proposal[{i}] * stiffness) / sum(stiffness)" for i in range(width))
    weights_expr = f"array({', '.join(f'rint({mean} * 1e9D) / 1e9D' for mean in means)}) AS weights"
    return aggregate_by(proposals_df, ["feature"], "count(*) AS n_blocks", weights_expr)


def _solve_local_weights(
    objective: BlockObjective,
    reg_param: float,
    consensus: pa.Table | None,
    precision: float,
) -> pa.Table:
    """Solve one block's ADMM subproblem. `proposal` is the local weights plus the scaled dual."""
    curvature = objective.curvature[:, None]
    rho = np.sqrt(reg_param * (reg_param + curvature)) / 2
    global_weights, dual = np.zeros((2, len(curvature), objective.width))
    n_blocks = np.ones_like(curvature)
    if consensus is not None:
        consensus = consensus.take(
            pc.index_in(objective.features, consensus["feature"])
        )
        global_weights, n_blocks = (
            to_matrix(consensus["weights"]),
            np.asarray(consensus["n_blocks"])[:, None],
        )
        dual = to_matrix(consensus["proposal"]) - global_weights

    # Blocks sharing a feature split its L2 term; an unshared feature has no consensus penalty.
    ridge = reg_param / n_blocks
    penalty = rho * (n_blocks > 1)
    scale = (ridge + penalty + curvature) ** -0.5

    def augmented_lagrangian(x: np.ndarray) -> tuple[float, np.ndarray]:
        weights = global_weights + scale * x.reshape(global_weights.shape)
        loss, gradient = objective.loss(weights)
        deviation = weights - global_weights + dual
        loss += (ridge * weights**2 + penalty * deviation**2).sum() / 2
        return (
            loss,
            (scale * (gradient + ridge * weights + penalty * deviation)).ravel(),
        )

    delta = scale * minimise_lbfgs(
        augmented_lagrangian, np.zeros(global_weights.size), precision
    ).reshape(global_weights.shape)
    return pa.table(
        {
            "feature": objective.features,
            "stiffness": rho.ravel(),
            "proposal": from_matrix(global_weights + delta + dual),
            "gap": (penalty * delta**2).sum(axis=1),
            "extent": (rho * global_weights**2).sum(axis=1),
        }
    )

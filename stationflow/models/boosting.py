"""Histogram-based gradient boosting with squared loss, using Spark to aggregate histograms over all rows.

Each row is cached as its joint bin codes plus one residual per ensemble. Ensembles on the same rows share the cache and
train together: one job computes one depth level's histograms for all their next trees, each on its own feature subset.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from stationflow.models.blocks import (
    BLOCK_ROWS,
    BLOCK_STORAGE,
    Goal,
    cached_blocks,
    matrix,
    total,
)
from stationflow.models.features import Preprocessor
from stationflow.models.joint_bins import BINS, JointBins
from stationflow.session import get_shared_folder

HOLDOUT_COLUMN = "is_held_out"
# Approximate sample size for the quantile bin edges. Splits and leaf values are computed from all rows.
_BIN_EDGE_SAMPLE_ROWS = 10_000
_CHECKPOINT_ROUNDS = 40
# Residuals are summed in fixed point, so sums do not depend on row order. Each row also adds a constant larger
# than any block's residual sum, so a single double holds both the row count and the sum exactly.
_UNIT, _LARGEST_RESIDUAL = 2.0**-16, 4
_ROW_COUNT_INCREMENT = 4 * _LARGEST_RESIDUAL * BLOCK_ROWS / _UNIT
ROOT, _LOSS = 1, 0

# (ensemble, node) -> row counts and residual sums per feature and bin. The ``_LOSS`` node holds the holdout loss.
NodeHistograms = dict[tuple[int, int], np.ndarray]
# Ensemble -> (current splits, nodes that need a histogram).
_HistogramRequests = Mapping[int, tuple[Mapping[int, "Split"], Sequence[int]]]


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters. A depth of 5 allows up to 32 leaves.

    Training stops early once the last ``patience`` trees give a combined relative improvement below ``min_gain``
    in the loss on the ``holdout`` fraction of rows. Trees after the best round are dropped.
    """

    learning_rate: float = 0.06
    max_trees: int = 400
    depth: int = 5
    min_leaf_rows: int = 200
    holdout: float = 0.1
    patience: int = 10
    min_gain: float = 1e-3
    seed: int = 622


class Split(NamedTuple):
    """A node split. Rows go left if feature ``input`` is at most ``threshold``, the upper edge of ``last_bin``."""

    input: int
    last_bin: int
    threshold: float
    gain: float


@dataclass
class Tree:
    """A regression tree with ``splits`` for internal nodes, and row counts and ``means`` for every node.

    Node n has children 2n and 2n + 1. Mean residuals are scaled by ``slope``, which is 2 for the squared loss gradient.
    """

    weight: float
    slope: float = 2.0
    splits: dict[int, Split] = field(default_factory=dict)
    rows: dict[int, int] = field(default_factory=dict)
    means: dict[int, float] = field(default_factory=dict)


class _Rows(NamedTuple):
    codes: np.ndarray
    residuals: dict[int, np.ndarray]


class _Block(NamedTuple):
    joint: JointBins
    train: _Rows
    holdout: _Rows


def grow_ensembles(
    preprocessor: Preprocessor,
    features_df: DataFrame,
    goals: Sequence[Goal],
    config: BoostingConfig,
    should_stop: Callable[[Sequence[float]], object],
) -> list[list[Tree]]:
    """Train one ensemble per goal with early stopping on holdout loss, and truncate each at its best round.

    The first tree has no shrinkage and replaces the usual constant initial prediction.
    """
    get_shared_folder(features_df.sparkSession)
    inputs = preprocessor.inputs
    labels = [goal.label for goal in goals]
    sample_df = features_df.filter(~features_df[HOLDOUT_COLUMN]).sample(
        min(_BIN_EDGE_SAMPLE_ROWS / preprocessor.examples, 1.0), config.seed
    )
    edges = [
        _bin_edges(values)
        for values in matrix(sample_df.select(*inputs).toArrow(), inputs, float)
    ]
    build_block = partial(_build_block, inputs=inputs, edges=edges, labels=labels)
    cached_rdds = [
        cached_blocks(
            features_df.select(HOLDOUT_COLUMN, *set(labels), *inputs),
            preprocessor.examples,
            build_block,
        )
    ]

    ensembles = [[] for _ in goals]
    losses = [[] for _ in goals]
    active_goals = dict(enumerate(goals))
    try:
        root_histograms = _compute_histograms(
            cached_rdds[-1], active_goals, {i: ({}, [ROOT]) for i in active_goals}
        )
        for iteration in range(1, config.max_trees + 1):
            trees = {
                i: (
                    Tree(1.0, slope=1.0)
                    if iteration == 1
                    else Tree(config.learning_rate)
                )
                for i in active_goals
            }
            _grow_trees(
                cached_rdds[-1],
                trees,
                {(i, ROOT): root_histograms[i, ROOT] for i in active_goals},
                active_goals,
                edges,
                config,
            )
            cached_rdds.append(
                cached_rdds[-1]
                .map(partial(_update_residuals, trees=trees))
                .persist(BLOCK_STORAGE)
            )
            if iteration % _CHECKPOINT_ROUNDS == 0:
                cached_rdds[-1].checkpoint()
            root_histograms = _compute_histograms(
                cached_rdds[-1], active_goals, {i: ({}, [ROOT]) for i in active_goals}
            )
            cached_rdds.pop(0).unpersist()
            for i, tree in trees.items():
                ensembles[i].append(tree)
                losses[i].append(float(root_histograms[i, _LOSS]))
            active_goals = {
                i: goal
                for i, goal in active_goals.items()
                if not should_stop(losses[i])
            }
            if not active_goals:
                break
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return [
        trees[: loss_history.index(min(loss_history)) + 1]
        for trees, loss_history in zip(ensembles, losses, strict=True)
    ]


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return approximately equal-frequency bin edges, placed at midpoints between distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= BINS:
        return midpoints
    edges = []
    for midpoint, rank in zip(
        midpoints, counts.cumsum()[:-1] + counts[1:] / 2, strict=True
    ):
        if rank > (len(edges) + 1) * len(values) / BINS:
            edges.append(midpoint)
    return np.array(edges)


def _grow_trees(
    blocks: RDD[_Block],
    trees: Mapping[int, Tree],
    histograms: NodeHistograms,
    goals: Mapping[int, Goal],
    edges: Sequence[np.ndarray],
    config: BoostingConfig,
) -> None:
    """Grow the trees level by level. Aggregate only the smaller child; derive its sibling by histogram subtraction."""
    for (i, node), histogram in histograms.items():
        _set_node_stats(trees[i], node, histogram[:, goals[i].inputs[0]].sum(axis=1))
    for depth in range(1, config.depth + 1):
        smaller_children = {}
        for (i, node), histogram in histograms.items():
            if split := _best_split(
                histogram, goals[i].inputs, edges, config.min_leaf_rows
            ):
                trees[i].splits[node], children = split, (2 * node, 2 * node + 1)
                child_histograms = np.split(
                    histogram[:, split.input], [split.last_bin + 1], axis=1
                )
                for child, child_histogram in zip(
                    children, child_histograms, strict=True
                ):
                    _set_node_stats(trees[i], child, child_histogram.sum(axis=1))
                smaller_children.setdefault(i, []).append(
                    min(children, key=trees[i].rows.get)
                )
        if not smaller_children or depth == config.depth:
            return
        computed = _compute_histograms(
            blocks,
            goals,
            {i: (trees[i].splits, nodes) for i, nodes in smaller_children.items()},
        )
        histograms = computed | {
            (i, node ^ 1): histograms[i, node // 2] - hist
            for (i, node), hist in computed.items()
        }


def _set_node_stats(tree: Tree, node: int, totals: np.ndarray) -> None:
    row_count, residual_sum = totals.tolist()
    tree.rows[node], tree.means[node] = (
        int(row_count),
        tree.slope * residual_sum / row_count,
    )


def _best_split(
    histogram: np.ndarray, inputs: list[int], edges: Sequence[np.ndarray], min_rows: int
) -> Split | None:
    """Return the split with the largest variance reduction and at least ``min_rows`` per child, or ``None``."""
    left = histogram[:, inputs].cumsum(axis=2)
    (left_rows, left_sums), (right_rows, right_sums) = left, left[..., -1:] - left
    mean_diff = left_sums / np.maximum(left_rows, 1) - right_sums / np.maximum(
        right_rows, 1
    )
    gains = left_rows * right_rows * np.square(mean_diff / (left_rows + right_rows))
    gains[np.minimum(left_rows, right_rows) < min_rows] = 0
    position, last_bin = divmod(int(gains.argmax()), BINS)
    feature_index = inputs[position]
    gain = float(gains.max())
    return (
        Split(feature_index, last_bin, float(edges[feature_index][last_bin]), gain)
        if gain
        else None
    )


def _build_block(
    table: pa.Table, inputs: list[str], edges: Sequence[np.ndarray], labels: list[str]
) -> _Block:
    bins = np.zeros((len(inputs), len(table)), np.uint8)
    for feature_bins, name, thresholds in zip(bins, inputs, edges, strict=True):
        values = table[name].to_numpy()
        for threshold in thresholds:
            feature_bins += values > threshold
    joint_bins = JointBins([len(thresholds) + 1 for thresholds in edges])
    codes = joint_bins.encode(bins)
    targets = matrix(table, labels, np.float32)
    holdout_mask = table[HOLDOUT_COLUMN].to_numpy()

    def select_rows(mask: np.ndarray) -> _Rows:
        return _Rows(
            codes.compress(mask, axis=1),
            dict(enumerate(targets.compress(mask, axis=1))),
        )

    return _Block(joint_bins, select_rows(~holdout_mask), select_rows(holdout_mask))


def _make_row_router(
    joint_bins: JointBins, codes: np.ndarray
) -> Callable[[Mapping[int, Split]], dict[int, np.ndarray]]:
    """Return a function that maps a tree's splits to a boolean mask of the rows reaching each node."""
    get_bins = cache(partial(joint_bins.bins, codes))

    def route(splits: Mapping[int, Split]) -> dict[int, np.ndarray]:
        masks = {ROOT: np.ones(codes.shape[1], bool)}
        for node, split in sorted(splits.items()):
            masks[2 * node] = masks[node] & (get_bins(split.input) <= split.last_bin)
            masks[2 * node + 1] = masks[node] ^ masks[2 * node]
        return masks

    return route


def _update_residuals(block: _Block, trees: Mapping[int, Tree]) -> _Block:
    def subtract_predictions(rows: _Rows) -> _Rows:
        route = _make_row_router(block.joint, rows.codes)
        residuals = {i: rows.residuals[i].copy() for i in trees}
        for i, tree in trees.items():
            for node, mask in route(tree.splits).items():
                if node not in tree.splits:
                    residuals[i][np.flatnonzero(mask)] -= tree.weight * tree.means[node]
        return _Rows(rows.codes, residuals)

    return _Block(
        block.joint,
        subtract_predictions(block.train),
        subtract_predictions(block.holdout),
    )


def _compute_histograms(
    blocks: RDD[_Block], goals: Mapping[int, Goal], wanted: _HistogramRequests
) -> NodeHistograms:
    """Aggregate histograms for each ensemble's requested nodes. Root requests also return the holdout loss."""
    block_histograms = blocks.map(
        partial(_compute_block_histograms, goals=goals, wanted=wanted)
    )
    return total(
        block_histograms, lambda acc, x: {key: acc[key] + x[key] for key in acc}
    )


def _compute_block_histograms(
    block: _Block, goals: Mapping[int, Goal], wanted: _HistogramRequests
) -> NodeHistograms:
    codes, node_histograms = block.train.codes, {}
    route = _make_row_router(block.joint, codes)
    for i, (splits, nodes) in wanted.items():
        residuals = block.train.residuals[i]
        if splits:
            masks = route(splits)
            row_indices = (np.flatnonzero(masks[node]) for node in nodes)
            node_data = (
                (codes.take(indices, axis=1), _encode_residuals(residuals[indices]))
                for indices in row_indices
            )
        else:
            node_data = [(codes, _encode_residuals(residuals))]
            node_histograms[i, _LOSS] = np.square(
                block.holdout.residuals[i], dtype=float
            ).sum()
        sums = block.joint.totals(node_data, goals[i].inputs)
        counts = np.rint(sums / _ROW_COUNT_INCREMENT)
        histograms = np.stack(
            [counts, (sums - counts * _ROW_COUNT_INCREMENT) * _UNIT], axis=1
        )
        node_histograms |= {
            (i, node): histogram
            for node, histogram in zip(nodes, histograms, strict=True)
        }
    return node_histograms


def _encode_residuals(residuals: np.ndarray) -> np.ndarray:
    return (
        np.rint(
            residuals.clip(-_LARGEST_RESIDUAL, _LARGEST_RESIDUAL).astype(float) / _UNIT
        )
        + _ROW_COUNT_INCREMENT
    )

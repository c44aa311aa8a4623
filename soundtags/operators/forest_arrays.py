"""Vectorised scoring of saved MLlib forests.

MLlib evaluates a forest through a UDF that carries the whole tree object
graph; for deep forests (150 trees of depth 20 per label, about a million
nodes in all) serialising that graph costs about four seconds per forest on
every job, whatever the data size. Here the saved forests are read once, as
Parquet, into flat NumPy arrays. The arrays travel to executors as one broadcast
and are evaluated on Arrow batches, all trees of all labels at once, level by level.

Trees split each feature at few distinct thresholds. A row's value is replaced once
by the number of thresholds below it, and a node is one integer that holds its
feature, its threshold's number and its place, so a step through a tree reads two
small numbers.

The result is MLlib's probability for the positive class: the mean over
trees of each leaf's positive share, with ``x <= threshold`` going left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from soundtags.session import ship_code

# Cells, one for a row and a tree, that take their steps together. So few stay in the
# processor's cache, with the few trees that they walk through.
CELLS_PER_CHUNK = 16_384
ROWS_PER_CHUNK = 4_096
STEPS_PER_CHECK = 6
# A node as an integer: twice its index, 16 bits for its feature, 16 for its threshold.
FIELD_BITS = 16
LEAF = (1 << FIELD_BITS) - 1  # a threshold that no value exceeds


@dataclass
class ForestArrays:
    next_nodes: np.ndarray  # int64, left and right child of each node, as integers above; a leaf's are itself
    cuts: list[np.ndarray]  # float64, the distinct thresholds of each feature, ascending
    positive: np.ndarray  # float64, leaf share of class 1 (0 where undefined)
    roots: np.ndarray  # int64, each tree's root, as integers above
    tree_label: np.ndarray  # int32, label index of each tree
    n_labels: int
    max_depth: int

    @property
    def trees_per_label(self) -> np.ndarray:
        return np.bincount(self.tree_label, minlength=self.n_labels)

    @property
    def n_nodes(self) -> int:
        return int(len(self.positive))

    @property
    def children(self) -> np.ndarray:
        """Index of the left and right child of each node; a leaf's are itself."""
        return self.next_nodes >> (2 * FIELD_BITS + 1)


def forest_dirs(forests_path: str, n_forests: int) -> list[str]:
    """Folders of the saved per-label forests, in label order."""
    return [f"{forests_path.rstrip('/')}/{i:03d}" for i in range(n_forests)]


def read_forests(spark: SparkSession, forests_path: str, n_forests: int) -> ForestArrays:
    """Flatten the saved per-label forests. The rows that forests are fitted on
    are bounded, and with them the nodes that reach the driver."""
    stages = forest_dirs(forests_path, n_forests)
    label_of = F.create_map(
        *[x for i, st in enumerate(stages) for x in (F.lit(st.rsplit("/", 1)[-1]), F.lit(i))]
    )
    stage_name = F.regexp_extract(F.input_file_name(), r"/([0-9]+)/data/", 1)
    nodes = spark.read.parquet(*[f"{st}/data" for st in stages]).select(
        label_of[stage_name].alias("label"),
        F.col("treeID").alias("tree"),
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.coalesce(F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)), F.lit(0.0)).alias("threshold"),
        F.coalesce(
            F.try_divide(
                F.try_element_at("nodeData.impurityStats", F.lit(2)),
                F.aggregate("nodeData.impurityStats", F.lit(0.0), lambda a, x: a + x),
            ),
            F.lit(0.0),
        ).alias("positive"),
    )
    # One job, Arrow all the way: the forests reach the driver as columns.
    table = nodes.toArrow().to_pandas()
    if table["label"].isna().any():
        raise ValueError("a forest file lies outside the saved stages")
    table = table.sort_values(["label", "tree", "id"], kind="stable").reset_index(drop=True)
    sizes = table.groupby(["label", "tree"], sort=True).size()
    offsets = np.concatenate([[0], np.cumsum(sizes.to_numpy())[:-1]])
    within = table.groupby(["label", "tree"], sort=False).cumcount().to_numpy()
    if not np.array_equal(table["id"].to_numpy(), within):
        raise ValueError("saved tree node ids are not contiguous")
    base = np.arange(len(table)) - within
    left = table["left"].to_numpy()
    right = table["right"].to_numpy()
    g_left = np.where(left >= 0, left + base, -1).astype(np.int32)
    g_right = np.where(right >= 0, right + base, -1).astype(np.int32)
    roots = offsets.astype(np.int32)
    tree_label = np.array([lab for lab, _ in sizes.index], dtype=np.int32)
    depth = _max_depth(g_left, g_right, roots)
    leaf = g_left < 0
    nodes, cuts = _as_integers(np.where(leaf, -1, table["feature"].to_numpy()), table["threshold"].to_numpy(dtype=np.float64))
    own = np.arange(len(table))
    return ForestArrays(
        next_nodes=nodes[np.stack([np.where(leaf, own, g_left), np.where(leaf, own, g_right)], axis=1).ravel()],
        cuts=cuts,
        positive=table["positive"].to_numpy(dtype=np.float64),
        roots=nodes[roots],
        tree_label=tree_label,
        n_labels=len(stages),
        max_depth=depth,
    )


def _as_integers(feature: np.ndarray, threshold: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """All nodes as integers, and each feature's thresholds. A leaf's feature is -1."""
    number = np.full(len(feature), LEAF, dtype=np.int64)
    cuts = []
    for f in range(max(int(feature.max(initial=0)), 0) + 1):
        splits = np.flatnonzero(feature == f)
        found, number[splits] = np.unique(threshold[splits], return_inverse=True)
        cuts.append(found)
    if max(len(cuts), *map(len, cuts)) >= LEAF:
        raise ValueError(f"forests with {LEAF} features, or thresholds of a feature, are not supported")
    place = 2 * np.arange(len(feature), dtype=np.int64)
    return (place << 2 * FIELD_BITS) | (np.maximum(feature, 0).astype(np.int64) << FIELD_BITS) | number, cuts


def _max_depth(left: np.ndarray, right: np.ndarray, roots: np.ndarray) -> int:
    frontier, depth = roots, 0
    while True:
        children = np.concatenate([left[frontier], right[frontier]])
        children = children[children >= 0]
        if children.size == 0:
            return depth
        frontier, depth = children, depth + 1


def evaluate(forest: ForestArrays, x: np.ndarray) -> np.ndarray:
    """(rows, labels) probabilities of the positive class for features ``x``.

    Every cell takes the same steps: read the row's value of the node's feature,
    compare, jump to a child. Leaves point to themselves; cells that have reached
    one drop out. Each label's trees are summed in order, so a row's scores do not
    depend on the rows beside it.
    """
    n, n_cuts = len(x), len(forest.cuts)
    out = np.zeros((n, forest.n_labels))
    rows = min(ROWS_PER_CHUNK, CELLS_PER_CHUNK)
    for lo in range(0, n, rows):
        # Thresholds below each value; NaN is above all, as in MLlib, and goes right.
        below = np.stack([np.searchsorted(c, x[lo : lo + rows, f]) for f, c in enumerate(forest.cuts)], axis=1).astype(np.uint16)
        m = len(below)
        trees = max(1, CELLS_PER_CHUNK // m)
        sums = np.zeros((forest.n_labels, m))
        for first in range(0, len(forest.roots), trees):
            roots = forest.roots[first : first + trees]
            leaves = _leaves(forest, below.ravel(), np.repeat(roots, m), np.tile(np.arange(m) * n_cuts, len(roots)))
            shares = forest.positive.take(leaves).reshape(-1, m)
            for label, share in zip(forest.tree_label[first : first + trees], shares):
                sums[label] += share
        out[lo : lo + m] = sums.T
    return out / np.maximum(forest.trees_per_label, 1)


def _leaves(forest: ForestArrays, below: np.ndarray, node: np.ndarray, base: np.ndarray) -> np.ndarray:
    """Index of the leaf that each cell reaches from ``node``; its row starts at
    ``base`` in ``below``."""
    found, cell = node.copy(), np.arange(len(node))
    while len(cell):
        for _ in range(STEPS_PER_CHECK):
            value = node >> FIELD_BITS
            value &= LEAF
            value += base
            # x <= threshold goes left: no more thresholds lie below x than below it.
            child = node >> 2 * FIELD_BITS
            child += below.take(value) > node.astype(np.uint16)
            before, node = node, forest.next_nodes.take(child)
        found[cell] = node
        moving = np.flatnonzero(node != before)
        cell, base, node = cell.take(moving), base.take(moving), node.take(moving)
    return found >> (2 * FIELD_BITS + 1)


def scores_column(spark: SparkSession, forest: ForestArrays, features: Column) -> tuple[Column, object]:
    """``array<double>`` scores of an ``array<double>`` features column, and
    the broadcast that carries the forest (unpersist it when done)."""
    ship_code()
    # Plain arrays and numbers: a broadcast is unpickled without this package.
    shared = spark.sparkContext.broadcast(dict(vars(forest)))

    @F.pandas_udf(ArrayType(DoubleType()))
    def forest_scores(feats: pd.Series) -> pd.Series:
        arrays = ForestArrays(**shared.value)
        if len(feats) == 0:
            return pd.Series([], dtype=object)
        x = np.stack(feats.to_numpy()).astype(np.float64)
        probs = evaluate(arrays, x)
        return pd.Series(list(probs))

    # Else the optimizer copies the scoring into filters on its results, which then
    # walk all trees once more, and before the rows are spread.
    return forest_scores.asNondeterministic()(features), shared

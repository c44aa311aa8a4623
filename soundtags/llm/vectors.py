"""Near-duplicate vectors through a pivot-permutation index.

Reference points (pivots) are drawn from the data so that they lie apart; which
of several near copies is nearest would be chance. Directions are taken from the
middle of the data, so vectors that all lean one way still differ. A vector is
described by its nearest pivots in order, and listed under the pairs of them that
stand high in that order. Vectors that share such a pair are candidates, and are
verified by their exact cosine. The number of pivots follows the number of
vectors, so lists keep their length as a table grows. Lists that are long all the
same are cut into blocks, and pairs of blocks are compared as one task each. A
task returns sums and roots for its vectors, not pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundtags.llm.batches import sample_by_hash, written
from soundtags.llm.components import components
from soundtags.session import ship_code

PIVOTS = (16, 4_096)  # fewest and most reference points
LIST = 220  # vectors of a list, on average
APART = 0.7  # cosine that two pivots stay below
NEAREST = 6  # pivots that describe a vector
PLACES = [(i, j) for i, j in combinations(range(NEAREST), 2) if i + j < NEAREST]  # pairs that make lists
BLOCK = 1_500  # vectors of a list compared at a time


def unit_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """vec_id, label and ``unit`` (length 1, double) of all rows; ``unit`` is
    null where a vector is null, zero, or holds a null or non-finite component,
    and where the label is null."""
    ship_code()

    @F.pandas_udf("array<double>")
    def unit(vectors: pd.Series) -> pd.Series:
        return vectors.map(unit_length)

    vectors = F.when(F.col("label").isNotNull(), F.col(vector).cast("array<double>"))
    return table.select("vec_id", "label", unit(vectors).alias("unit"))


def unit_length(vector: np.ndarray | None) -> np.ndarray | None:
    """A vector scaled to length 1, or None where it has no direction."""
    x = np.array([] if vector is None else vector, float)
    most = np.abs(x).max(initial=0)
    if not np.isfinite(most) or not most:  # a null component reads as NaN
        return None
    x = x / most  # first scaled, so that squares stay finite
    return x / np.sqrt((x * x).sum())


def near_duplicates(table: DataFrame, least: float = 0.98, vector: str = "embedding") -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``table``.

    Two vectors with the same label link when found and alike by a cosine of
    ``least`` or more. ``n_links`` counts the other vectors that a vector links
    to; ``component_id`` is the smallest vec_id that a chain of links reaches,
    and only that row is kept. Vectors that cannot be compared (see
    :func:`unit_vectors`) or have another number of components link with none.
    Equal vectors are one point with a weight, so copies cost nothing.
    """
    rows = unit_vectors(table, vector)
    rows = written(rows.withColumn("point", F.xxhash64("label", F.size("unit"), "unit")))
    points = written(rows.where("unit is not null").groupBy("point").agg(F.first("label").alias("label"), F.first("unit").alias("unit"), F.count("*").alias("weight")))
    found = written(_compare(_listed(points), least))

    counts = found.groupBy("point").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("point").alias("a"), F.col("root").alias("b")))
    named = points.select("point", "weight").join(counts, "point", "left").join(roots.withColumnRenamed("node", "point"), "point", "left")
    named = written(named.select("point", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("root", "point").alias("root")))
    rows = written(rows.withColumn("point", F.when(F.col("unit").isNotNull(), F.col("point"))).select("vec_id", "point").join(named, "point", "left"))
    first = written(rows.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("component_id")))
    return (
        rows.join(first, "root", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def pivots_for(points: int) -> int:
    """How many pivots keep lists near their length: each point is in one list
    for each pair of places, and lists are as many as pairs of pivots."""
    return int(np.clip(np.sqrt(2 * len(PLACES) * points / LIST), *PIVOTS))


def spread_pivots(units: np.ndarray, most: int) -> np.ndarray:
    """The first ``most`` directions that are not alike to one taken before."""
    taken: list[int] = []
    free = np.ones(len(units), bool)
    while free.any() and len(taken) < most:
        taken.append(int(free.argmax()))
        free &= units @ units[taken[-1]] < APART
        free[taken[-1]] = False
    return units[taken]


def directions(units: np.ndarray, middle: np.ndarray) -> np.ndarray:
    """Directions of vectors as seen from ``middle``."""
    moved = units - middle
    return moved / np.maximum(np.linalg.norm(moved, axis=1, keepdims=True), 1e-12)


def lists(seen: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The lists that each direction belongs to, in ascending order. With no more
    pivots than describe a vector, all are in one list."""
    if len(pivots) <= NEAREST:
        return np.zeros((len(seen), 1), np.int64)
    near = -(seen @ pivots.T)
    top = np.argpartition(near, NEAREST, axis=1)[:, :NEAREST]
    order = np.take_along_axis(top, np.argsort(np.take_along_axis(near, top, 1), axis=1, kind="stable"), 1).astype(np.int64)
    first, second = (order[:, list(places)] for places in zip(*PLACES))
    return np.sort(np.minimum(first, second) * len(pivots) + np.maximum(first, second), axis=1)


def _listed(points: DataFrame) -> DataFrame:
    """Each point in its lists (``list``; ``lists`` holds all of them), with the
    blocks of the list that it is compared in."""
    most = pivots_for(points.count())
    # Some more are drawn than needed, as near copies give one pivot together.
    sample = sample_by_hash(points.select("point", "unit"), F.col("point"), 4 * most).collect()
    width = max((len(r.unit) for r in sample), default=0)
    units = [r.unit for r in sample if len(r.unit) == width]
    units = np.array(units, float).reshape(len(units), width)
    middle = units.mean(0) if len(units) else np.zeros(width)
    shared = points.sparkSession.sparkContext.broadcast((middle, spread_pivots(directions(units, middle), most)))
    ship_code()

    @F.pandas_udf("array<long>")
    def listing(units: pd.Series) -> pd.Series:
        middle, pivots = shared.value
        padded = np.zeros((len(units), max(width, units.map(len).max())))
        for row, unit in zip(padded, units):
            row[: len(unit)] = unit
        return pd.Series(list(lists(directions(padded[:, :width], middle), pivots)))

    key = ["label", "size", "list"]
    listed = written(points.withColumn("lists", listing("unit")).withColumn("size", F.size("unit")))
    listed = listed.withColumn("list", F.explode("lists"))
    blocks = F.ceil(F.count("*") / BLOCK).cast("int")
    long = written(listed.groupBy(key).agg(blocks.alias("blocks")).where("blocks > 1"))  # few: the others need no cut
    listed = listed.join(long, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    listed = listed.withColumn("own", F.pmod(F.xxhash64("point", "list"), F.col("blocks")).cast("int"))
    return listed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))


def _compare(listed: DataFrame, least: float) -> DataFrame:
    """For each point and task with links: the weight of the points it links to,
    and the smallest point that links in the task lead to."""
    ship_code()

    def compare(group: pa.Table) -> pa.Table:
        # Most lists are short, so what each costs besides its cosines counts.
        own, other, point, weight = (group[c].to_numpy() for c in ("own", "other", "point", "weight"))
        units = pc.list_flatten(group["unit"]).to_numpy().reshape(len(point), -1)
        linked = units @ units.T >= least
        if (own != other).any():  # of two blocks, only pairs between them
            linked &= own[:, None] != own
        np.fill_diagonal(linked, False)
        used = np.flatnonzero(linked.any(1))
        linked, point = linked[np.ix_(used, used)], point[used]
        if len(used):
            lists = pc.list_flatten(group["lists"]).to_numpy().reshape(len(own), -1)
            linked &= ~_met_before(lists[used], group["list"][0].as_py())
        root = point.copy()
        while len(used):
            lower = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(1))
            if (lower == root).all():
                break
            root = lower
        links = linked @ weight[used]
        some = links > 0
        return pa.table({"point": point[some], "links": links[some], "root": root[some]})

    pair = [F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    return listed.groupBy("label", "size", "list", *pair).applyInArrow(compare, "point long, links long, root long")


def _met_before(lists: np.ndarray, current: int) -> np.ndarray:
    """Which pairs of rows share a list before the current one, where they were
    counted."""
    met = np.zeros((len(lists),) * 2, bool)
    values, counts = np.unique(lists[lists < current], return_counts=True)
    for value in values[counts > 1]:
        rows = np.flatnonzero((lists == value).any(1))
        met[np.ix_(rows, rows)] = True
    return met

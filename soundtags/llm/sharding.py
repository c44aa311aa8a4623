"""Shards of near-equal bytes by histogram sort.

Documents are ordered by a key that puts equal texts side by side and spreads
the copies of one text by their id. Candidate boundaries in key order are probed
by counting the exact bytes below each over all partitions; the probes close in
until every boundary meets its tolerance. Then the documents are exchanged once,
into ranges of bounded size that make up the shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundtags.llm.batches import map_batches, written
from soundtags.session import ship_code

PROBES = 32  # candidates for each open boundary in a pass
RANGE_BYTES = 128 * 1024 * 1024  # most bytes of a range, so also of a task
OVERHEAD = 16  # bytes that a row costs beside its text
_TOP = 1 << 62


def row_bytes() -> Column:
    """UTF-8 bytes of the text (null: none) and the fixed cost of a row."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + OVERHEAD).cast("long")


def text_crc32() -> Column:
    return F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))


def shard_documents(documents: DataFrame, shards: int, tolerance: float = 0.0) -> DataFrame:
    """All rows and columns of ``documents`` with shard and slot.

    Shards hold near-equal bytes: every boundary lies within ``tolerance`` of a
    shard's mean size from its ideal place, or where that is finer than one row,
    at the nearest row. ``slot`` numbers a shard's rows from 0 in key order.
    Needs text and doc_id; columns named shard or slot are replaced. Rows that
    share both text and id cannot be told apart and stay together. Only a
    boundary for each range reaches the driver.
    """
    documents = documents.drop("shard", "slot")
    # 32 bits of the text's checksum, then 30 bits of the id's hash.
    key = F.shiftleft(text_crc32(), 30) + F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 30) - 1))
    sizes = written(documents.select(key.alias("key"), row_bytes().alias("size")))
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("n")).first().n
    pieces = max(1, -(-total // (shards * RANGE_BYTES)))  # ranges in each shard
    bounds, rows_below = _boundaries(sizes, total, shards * pieces, pieces, tolerance * total / shards)

    shard_start = np.repeat(rows_below[::pieces], pieces)
    places = documents.sparkSession.sparkContext.broadcast((bounds, rows_below - shard_start))
    ship_code()

    @F.pandas_udf("part int, before long")
    def place(keys: pd.Series) -> pd.DataFrame:
        cuts, before = places.value
        part = np.searchsorted(cuts, keys.to_numpy(), "right")
        return pd.DataFrame({"part": part.astype(np.int32), "before": before[part]})

    order = Window.partitionBy("place.part").orderBy("key", "row.doc_id")
    return (
        documents.select(F.struct("*").alias("row"), key.alias("key"))  # so that columns may have any name
        .withColumn("place", place("key"))
        .select(
            "row.*",
            (F.row_number().over(order) - 1 + F.col("place.before")).alias("slot"),
            F.floor(F.col("place.part") / pieces).cast("int").alias("shard"),
        )
    )


def _boundaries(sizes: DataFrame, total: int, ranges: int, pieces: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """First keys of all ranges but the first, and the rows before each range."""
    target = np.arange(1, ranges) * (total / ranges)
    # Boundaries inside a shard only bound the work of a task.
    near = np.where(np.arange(1, ranges) % pieces == 0, slack, 0.1 * total / ranges)
    low, high = np.zeros(ranges - 1, np.int64), np.full(ranges - 1, _TOP)
    below = {0: (0, 0), _TOP: (total, 0)}
    best = low.copy()
    while True:
        for ends in (low, high):
            closer = np.abs([below[k][0] for k in ends] - target) < np.abs([below[k][0] for k in best] - target)
            best = np.where(closer, ends, best)
        off = np.abs(np.array([below[k][0] for k in best]) - target)
        open_ = (off > near) & (high - low > 1) & (np.array([below[k][0] for k in high]) > [below[k][0] for k in low])
        if not open_.any():
            break
        steps = np.arange(1, PROBES + 1)
        probes = np.unique(np.concatenate([a + ((b - a) // (PROBES + 1)) * steps if b - a > PROBES else np.arange(a + 1, b)
                                           for a, b in zip(low[open_], high[open_])]))
        below.update(_count_below(sizes, probes))
        counted = np.array([below[k][0] for k in probes])
        under = np.searchsorted(counted, target, "right")  # probes with at most the target below them
        low = np.maximum(low, np.where(under > 0, probes[np.maximum(under, 1) - 1], low))
        high = np.minimum(high, np.where(under < len(probes), probes[np.minimum(under, len(probes) - 1)], high))
    best = np.maximum.accumulate(best) if len(best) else best
    counts = _count_below(sizes, np.unique(best))
    return best, np.array([0, *(counts[k][1] for k in best)], np.int64)


def _count_below(sizes: DataFrame, probes: np.ndarray) -> dict[int, tuple[int, int]]:
    """Exact bytes and rows with keys below each probe."""
    if not len(probes):
        return {}
    shared = sizes.sparkSession.sparkContext.broadcast(probes)

    def make():
        def count(batch):
            at = np.searchsorted(shared.value, batch["key"].to_numpy(), "right")
            rows = np.bincount(at)
            used = np.flatnonzero(rows)
            sums = np.zeros(len(rows), np.int64)
            np.add.at(sums, at, batch["size"].to_numpy())
            return [pa.array(used, pa.int64()), pa.array(sums[used], pa.int64()), pa.array(rows[used], pa.int64())]

        return count

    found = map_batches(sizes, make, "at long, bytes long, n long").groupBy("at").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
    sums = np.zeros((len(probes) + 1, 2), np.int64)
    for row in found.collect():  # at most one row for each probe and one more
        sums[row.at] = row.bytes, row.n
    return {int(k): (int(b), int(n)) for k, (b, n) in zip(probes, sums.cumsum(0))}

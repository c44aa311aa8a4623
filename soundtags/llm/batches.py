"""Helpers shared by the text operators: Arrow batch mapping, stable word
hashes and tables written to the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from soundtags.session import fresh_path, ship_code


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_batches(df: DataFrame, make: Callable[[], Callable], schema: str, rows: int = 10_000) -> DataFrame:
    """Run a function over Arrow batches of ``df``.

    ``make`` is called once per task and returns the function that turns one
    batch (a dict of column name to Arrow array) into columns in the order of
    ``schema``, so tables it prepares are built once per task. It gets at most
    ``rows`` rows at a time; fewer hold less memory where results are large.
    """
    names = StructType.fromDDL(schema).fieldNames()
    ship_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                columns = work(dict(zip(batch.schema.names, batch.slice(start, rows).columns)))
                yield pa.RecordBatch.from_arrays([_arrow(c) for c in columns], names=names)

    return df.mapInArrow(run, schema)


def _arrow(column) -> pa.Array:
    return column if isinstance(column, (pa.Array, pa.ChunkedArray)) else pa.array(column)


def texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text, one at a time; null reads as empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word: runs of bytes between ASCII white space."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def join_windows(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two windows read one after the other (or overlapping)."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, by doubling shorter runs."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    size = 1
    while size * 2 <= length:
        hashes = join_windows(hashes[:-size], hashes[size:])
        size *= 2
    if size < length:
        hashes = join_windows(hashes[:n], hashes[length - size : length - size + n])
    return hashes


def written(df: DataFrame) -> DataFrame:
    """``df`` stored as Parquet in the shared folder and read back: later steps
    read the stored rows, also after an executor is lost. The shuffle files that
    led to them are removed at once, as nothing reads them again."""
    spark = df.sparkSession
    path = fresh_path(spark, "llm")
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def sample_by_hash(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """At most ``rows`` rows, those whose hashed key is smallest: a repeatable
    uniform sample of bounded size."""
    from pyspark.sql import functions as F

    return df.orderBy(F.xxhash64(key), key).limit(rows)

"""A feature table that follows a growing folder of recordings.

Each run reads only the files that no earlier run has handled; the stream's
checkpoint remembers them. Features and errors are written together, so a run
that stops half-way loses and repeats nothing. Files should be moved into the
folder when they are complete: one that is seen is not looked at again.
"""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtags.operators import audio
from soundtags.operators.mfcc import N_MFCC
from soundtags.schema import KEY
from soundtags.sources.audio import read_upload_folder, stream_upload_folder
from soundtags.streaming.jobs import FILES_PER_BATCH, append_to_table


def update_features(spark: SparkSession, folder: str, out_path: str) -> None:
    """Featurise the ``.wav`` files that are new in ``folder`` and add them to the
    tables below ``out_path``. Without new files nothing changes."""
    found = audio.extract_features(stream_upload_folder(spark, folder, FILES_PER_BATCH))
    rows = found.select(
        _below(folder, F.col("path")).alias("path"), KEY, *audio.mfcc_columns(found), "error",
        F.when(F.col("error").isNull(), "features").otherwise("errors").alias("kind"),
    )
    append_to_table(rows, f"{out_path}/files", f"{out_path}/checkpoint", partition="kind").awaitTermination()

    # Spark's file sources list files without content but give no rows for them.
    listing = read_upload_folder(spark, folder)
    names = [(_local(name),) for name in listing.inputFiles() if name.lower().endswith(".wav")]
    listed = spark.createDataFrame(names, "path string").select(_below(folder, F.col("path")).alias("path"))
    empty = listed.join(listing.select(_below(folder, F.col("path")).alias("path")), "path", "left_anti")
    known = _empty_files(spark, out_path)
    empty = empty if known is None else empty.join(known, "path", "left_anti")
    if not empty.isEmpty():
        empty.write.mode("append").parquet(f"{out_path}/empty")


def folder_features(spark: SparkSession, out_path: str) -> DataFrame:
    """(path, audio_filename, mfcc_0, ...) of every file that could be decoded;
    ``path`` is the file's place below the folder."""
    return _rows(spark, out_path, "features").drop("error")


def folder_errors(spark: SparkSession, out_path: str) -> DataFrame:
    """(path, reason) of every file that could not be decoded."""
    bad = _rows(spark, out_path, "errors").select("path", F.col("error").alias("reason"))
    empty = _empty_files(spark, out_path)
    return bad if empty is None else bad.union(empty.select("path", F.lit("empty file")))


def _rows(spark: SparkSession, out_path: str, kind: str) -> DataFrame:
    values = ", ".join(f"mfcc_{i} double" for i in range(N_MFCC))
    table = spark.read.schema(f"path string, {KEY} string, {values}, error string, kind string").parquet(f"{out_path}/files")
    return table.where(F.col("kind") == kind).drop("kind")


def _empty_files(spark: SparkSession, out_path: str) -> DataFrame | None:
    try:
        return spark.read.schema("path string").parquet(f"{out_path}/empty")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _local(address: str) -> str:
    return unquote(urlsplit(address).path)


def _below(folder: str, path: Column) -> Column:
    """``path`` without the part up to and with ``folder``."""
    root = urlsplit(folder).path.rstrip("/")
    return F.substring(path, F.locate(root, path) + F.lit(len(root)), F.length(path))

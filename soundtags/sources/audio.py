"""Audio sources: an upload folder read as binary files.

``read_upload_folder`` lists every file under a folder (recursively) with its
bytes, using Spark's ``binaryFile`` source, and returns the columns the audio
jobs expect: ``path``, ``modification_time``, ``length``, ``content``. Tables
that already hold such a listing (for example an archived copy of the upload
folder) can be used as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

LISTING_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("modification_time", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)


# The columns Spark's binaryFile source produces.
BINARY_FILE_SCHEMA = StructType(
    [
        StructField("path", StringType(), False),
        StructField("modificationTime", TimestampType(), False),
        StructField("length", LongType(), False),
        StructField("content", BinaryType(), True),
    ]
)


def _normalise(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length"),
        F.col("content"),
    )


def read_upload_folder(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Every file under ``folder`` with its bytes. ``glob`` filters file
    names (for example ``*.wav``); Spark skips zero-byte files here."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return _normalise(reader.load(folder))


def stream_upload_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same listing as a stream: new files as they arrive, oldest first."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("latestFirst", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _normalise(reader.load(folder))

"""Structured Streaming jobs for the live paths.

- ``score_request_stream``: sensor feature requests in, one scored row out
  per request, appended to a Parquet table.
- ``live_label_counts``: a running count of predicted labels over the
  scored requests, kept in the stream's state store and rewritten as a small
  table after every micro-batch.
- ``featurize_upload_stream`` / ``score_upload_stream``: new audio files in,
  features or per-label decisions out.

Every job writes through a checkpoint folder under the shared folder: a
restart resumes from the last committed batch, so rows are neither lost nor
repeated. Scoring is stateless (late or repeated deliveries score like any
other row), and a bad row becomes an error row, never a failed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from soundtags.operators import audio
from soundtags.operators import model as forest
from soundtags.operators.requests import score_requests
from soundtags.plans.audio import UPLOAD_SECONDS, score_uploads

FILES_PER_BATCH = 100  # files that one micro-batch takes at most


def append_to_table(
    stream: DataFrame,
    out_path: str,
    checkpoint: str,
    once: bool = True,
    name: str | None = None,
    partition: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once file commits, in
    folders by the column ``partition`` if one is named.

    ``once`` processes what is available now and stops; otherwise the query
    keeps running on a processing-time trigger.
    """
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        writer = writer.queryName(name)
    if partition:
        writer = writer.partitionBy(partition)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start(out_path)


def request_results(model: forest.MultiLabelModel, requests: DataFrame) -> DataFrame:
    """The scored request stream (or table)."""
    return score_requests(model, requests)


def label_counts_of(scored: DataFrame) -> DataFrame:
    """(label, count) over the predicted lists of valid scored rows."""
    labels = scored.where(F.col("error").isNull()).select(
        F.explode(F.col("predicted")).alias("p")
    )
    return labels.groupBy(F.col("p.label").alias("label")).agg(F.count(F.lit(1)).alias("count"))


def write_running_counts(counts: DataFrame, out_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep running counts in the state store; after every micro-batch write
    the full current table (bounded by the label vocabulary) to a folder of
    its own below ``out_path``, so readers always find a complete one. A
    replayed batch writes the same rows to the same folder."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{out_path}/version={batch_id}")

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_running_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest table that ``write_running_counts`` has written. Each is a
    single file, which appears only when it is complete."""
    versions = spark.read.parquet(out_path)
    latest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == latest).drop("version")


def upload_features(listing: DataFrame, seconds: float | None = UPLOAD_SECONDS) -> DataFrame:
    """Features of newly uploaded ``.wav`` files, first ``seconds`` only."""
    return audio.extract_features(listing, duration=seconds)


def upload_predictions(model: forest.MultiLabelModel, listing: DataFrame) -> DataFrame:
    """Per-label decisions for newly uploaded ``.wav`` files."""
    return score_uploads(model, listing)


def read_table_stream(spark: SparkSession, path: str, schema, files: int = FILES_PER_BATCH, kind: str = "parquet") -> DataFrame:
    """A Parquet or JSON table (folder, file or glob) as a stream of its files,
    oldest first. A backlog is read ``files`` files at a time."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false").option("maxFilesPerTrigger", files)
    return reader.format(kind).load(path)

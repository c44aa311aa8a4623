"""The live paths over a folder of tables: sensor feature requests and
uploaded clips, scored in batch or as a stream.

The stream jobs read the archived table as a stream of its files, append
results through a checkpoint under the shared folder, wait until everything
available is processed, and return the output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from soundtags.operators import model as forest
from soundtags.operators import requests
from soundtags.plans import training
from soundtags.session import fresh_path
from soundtags.sources.tables import read_table
from soundtags.streaming import health, jobs


def _stream_of(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = read_table(spark, folder, name).schema
    return jobs.read_table_stream(spark, f"{folder.rstrip('/')}/{name}.parquet*", schema)


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests with defaults filled and an error for unusable ones."""
    return requests.validate_requests(read_table(spark, folder, "sensor_requests")).select(
        "request_id", "mfcc", "threshold", "top_k", "error"
    )


def predict_feature_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Score every sensor request with the saved model."""
    model = training.saved_multilabel_model(spark, folder)
    return requests.score_requests(model, read_table(spark, folder, "sensor_requests"))


def score_request_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Score the request feed as a stream, appending to a table."""
    model = training.saved_multilabel_model(spark, folder)
    base = out_dir or fresh_path(spark, "streams", "requests")
    scored = jobs.request_results(model, _stream_of(spark, folder, "sensor_requests"))
    jobs.append_to_table(scored, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/table")


def live_label_counts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Running counts of predicted labels over the scored request feed."""
    model = training.saved_multilabel_model(spark, folder)
    base = out_dir or fresh_path(spark, "streams", "label_counts")
    scored = jobs.request_results(model, _stream_of(spark, folder, "sensor_requests"))
    jobs.write_running_counts(jobs.label_counts_of(scored), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return jobs.read_running_counts(spark, f"{base}/table")


def featurize_upload_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Features of the first five seconds of each uploaded clip, as a stream."""
    base = out_dir or fresh_path(spark, "streams", "upload_features")
    feats = jobs.upload_features(_stream_of(spark, folder, "recordings"))
    jobs.append_to_table(feats, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/table")


def score_upload_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per-label decisions for each uploaded clip, as a stream."""
    model = training.saved_multilabel_model(spark, folder)
    base = out_dir or fresh_path(spark, "streams", "upload_scores")
    preds = jobs.upload_predictions(model, _stream_of(spark, folder, "recordings"))
    jobs.append_to_table(preds, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/table")


def live_sensor_health(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Deliveries, distinct and malformed requests and the longest delay of every
    sensor and day, kept up to date over the request feed."""
    base = out_dir or fresh_path(spark, "streams", "sensor_health")
    days = health.sensor_days(_stream_of(spark, folder, "sensor_requests"))
    health.publish_days(days, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return health.read_days(spark, f"{base}/table")


def answer_request_lines(spark: SparkSession, model: forest.MultiLabelModel, lines_path: str, out_dir: str) -> DataFrame:
    """Answer a folder of JSON lines as a stream. A further run with the same
    ``out_dir`` answers only the files that are new; all answers are returned."""
    lines = jobs.read_table_stream(spark, lines_path, "value string", kind="text")
    jobs.append_to_table(requests.answer_lines(model, lines), f"{out_dir}/table", f"{out_dir}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out_dir}/table")


# ------------------------------------------------------------ reference SQL

LIVE_SENSOR_HEALTH_SQL = """
WITH r AS (
  SELECT *, epoch_us(sent_at) AS sent, epoch_us(received_at) AS received,
    mfcc IS NULL OR len(mfcc) <> 40 OR list_bool_or(list_transform(mfcc, lambda x: x IS NULL OR isnan(x))) AS bad
  FROM sensor_requests
)
SELECT sensor_id, CAST(make_timestamp(sent) AS DATE) AS day, count(*) AS deliveries, count(DISTINCT request_id) AS requests,
  count(DISTINCT request_id) FILTER (WHERE bad) AS malformed, max((received - sent) / 1e6) AS max_delay
FROM r GROUP BY ALL
"""

VALIDATE_REQUESTS_SQL = """
SELECT request_id, mfcc, coalesce(threshold, 0.2) AS threshold, CAST(coalesce(top_k, 5) AS INTEGER) AS top_k,
  CASE
    WHEN mfcc IS NULL THEN 'mfcc is missing'
    WHEN len(mfcc) <> 40 THEN 'Expected 40 MFCC values, got ' || CAST(len(mfcc) AS VARCHAR)
    WHEN list_bool_or(list_transform(mfcc, lambda x: x IS NULL)) THEN 'mfcc holds a missing value'
    WHEN list_bool_or(list_transform(mfcc, lambda x: CAST(x AS VARCHAR) ILIKE '%nan%')) THEN 'mfcc holds NaN'
    WHEN coalesce(top_k, 5) < 0 THEN 'top_k must not be negative'
  END AS error
FROM sensor_requests
"""

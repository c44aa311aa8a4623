"""Health of sensors by day, kept up to date while their requests arrive.

Counts per sensor and day live in the stream's state store, with the ids of the
requests seen, so repeats count once and late requests still reach their day.
After every micro-batch only the days that changed are published.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from soundtags.operators.requests import request_error

DAY = ["sensor_id", "day"]
WHOLE_EVERY = 20  # batches after which all days are written together


def sensor_days(requests: DataFrame, n_features: int = 40) -> DataFrame:
    """(sensor_id, day, deliveries, requests, malformed, max_delay) of a table or
    stream of requests. ``day`` is the UTC date of sending; ``requests`` counts
    distinct ids and ``malformed`` those with an unusable vector in any delivery;
    ``max_delay`` is in seconds, negative where the device's clock runs ahead."""
    sent, received = (F.unix_micros(F.col(c).cast("timestamp")) for c in ("sent_at", "received_at"))
    bad = request_error(F.col("mfcc"), F.lit(0), n_features).isNotNull()
    return (
        requests.select(
            "sensor_id",
            F.date_from_unix_date(F.floor(sent / 86_400_000_000).cast("int")).alias("day"),
            "request_id",
            F.when(bad, F.col("request_id")).alias("bad_id"),
            ((received - sent) / 1_000_000).alias("delay"),
        )
        .groupBy(*DAY)
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.size(F.collect_set("request_id")).cast("long").alias("requests"),
            F.size(F.collect_set("bad_id")).cast("long").alias("malformed"),
            F.max("delay").alias("max_delay"),
        )
    )


def publish_days(requests: DataFrame, out_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep ``sensor_days`` of a stream and publish the changed ones after every
    micro-batch. A replayed batch writes the same rows to the same folder."""

    def publish(batch: DataFrame, number: int) -> None:
        if number % WHOLE_EVERY == WHOLE_EVERY - 1:
            earlier = _published(batch.sparkSession, out_path, number)
            whole = batch if earlier is None else _latest(earlier.unionByName(batch.withColumn("version", F.lit(number))))
            whole.write.mode("overwrite").parquet(f"{out_path}/whole/version={number}")
        else:
            batch.write.mode("overwrite").parquet(f"{out_path}/changed/version={number}")

    writer = requests.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")).start()


def read_days(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest published row of every sensor and day."""
    days = _published(spark, out_path)
    if days is None:
        raise FileNotFoundError(f"nothing is published at {out_path}")
    return _latest(days)


def _latest(days: DataFrame) -> DataFrame:
    values = [c for c in days.columns if c not in (*DAY, "version")]
    latest = days.groupBy(*DAY).agg(F.max_by(F.struct(*values), "version").alias("latest"))
    return latest.select(*DAY, "latest.*")


def _published(spark: SparkSession, out_path: str, before: int | None = None) -> DataFrame | None:
    """The last whole table and all changes since, up to version ``before``."""

    def versions(kind: str) -> DataFrame | None:
        try:
            found = spark.read.parquet(f"{out_path}/{kind}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return found if before is None else found.where(F.col("version") < before)

    whole, changed = versions("whole"), versions("changed")
    if whole is None:
        return changed
    last = whole.agg(F.max("version")).first()[0]
    if last is None:
        return changed
    whole = whole.where(F.col("version") == last)
    return whole if changed is None else whole.unionByName(changed.where(F.col("version") > last))

"""Jobs that watch the sensors: where archived predictions were heard, which
microphones drift from the training archive, and how good uploaded audio is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtags.functions.tokens import label_tokens
from soundtags.operators import audio
from soundtags.schema import KEY, col
from soundtags.session import fresh_path
from soundtags.sources.tables import read_table, stored

TAGS = ("sensor_id", "district", "latitude", "longitude", "recorded_at")


def geotag_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived prediction with its clip's sensor, place and recording
    time, for sound maps. Each tag is the first one that the clip's annotations
    name, oldest first; clips never annotated stay, untagged.

    Annotations shrink to one row per clip before they meet the predictions.
    """
    order = ("annotated_at", "annotator_id")
    first = [F.min(F.when(col(c).isNotNull(), F.struct(*order, c)))[c].alias(c) for c in TAGS]
    places = read_table(spark, folder, "annotations").groupBy(KEY).agg(*first)
    labels = label_tokens(F.col("predicted_labels")).alias("labels")
    return read_table(spark, folder, "predictions").select(KEY, labels).join(places, KEY, "left").select(KEY, *TAGS, "labels")


def sensor_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """(sensor_id, feature, n, live_mean, shift): how far the mean of what a
    sensor sends lies from the training archive, in the archive's standard
    deviations. A large shift means that the sensor's scores can't be trusted.

    A request counts once, by its earliest delivery; only finite values count.
    Sums combine before the shuffle, so a busy sensor does not skew it.
    """
    archive = read_table(spark, folder, "clip_features")
    names = [c for c in archive.columns if c.startswith("mfcc_")]
    finite = F.abs("value") < float("inf")  # also false for NaN and NULL
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), col(c).alias("value")) for c in names]))
    usual = archive.select(cells).where(finite).groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation"))

    deliveries = read_table(spark, folder, "sensor_requests")
    requests = deliveries.groupBy("request_id").agg(F.min_by(F.struct("sensor_id", "mfcc"), "received_at").alias("first")).select("first.*")
    sent = requests.where(F.size("mfcc") == len(names)).select("sensor_id", F.posexplode("mfcc").alias("at", "value")).where(finite)
    live = sent.groupBy("sensor_id", F.concat(F.lit("mfcc_"), F.col("at").cast("string")).alias("feature")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("live_mean")
    )
    shift = (F.col("live_mean") - F.col("mean")) / F.nullif("deviation", F.lit(0.0))
    return live.join(usual, "feature", "left").select("sensor_id", "feature", "n", "live_mean", shift.alias("shift"))


def audit_audio_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Format, completeness, length, loudness and clipping of every uploaded
    ``.wav`` file, and how many uploads hold the same bytes.

    Files are read once; copies are counted by the digest of their bytes.
    """
    found = stored(audio.audio_quality(read_table(spark, folder, "recordings")), fresh_path(spark, "audio_quality"))
    copies = found.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"))
    return found.join(copies, "digest").drop("digest")


# ------------------------------------------------------------ reference SQL

_FIRST = ", ".join(f"first({c} ORDER BY annotated_at, annotator_id) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in TAGS)

GEOTAG_PREDICTIONS_SQL = f"""
WITH places AS (SELECT audio_filename, {_FIRST} FROM annotations GROUP BY audio_filename)
SELECT audio_filename, {", ".join(TAGS)},
  coalesce(list_filter(string_split(predicted_labels, ','), lambda x: x <> ''), []) AS labels
FROM predictions LEFT JOIN places USING (audio_filename)
"""

SENSOR_FEATURE_DRIFT_SQL = """
WITH requests AS (
  SELECT first(sensor_id ORDER BY received_at) AS sensor_id, first(mfcc ORDER BY received_at) AS mfcc
  FROM sensor_requests GROUP BY request_id
),
live AS (
  SELECT sensor_id, 'mfcc_' || (i - 1) AS feature, mfcc[i] AS value
  FROM requests, range(1, 41) AS places(i) WHERE len(mfcc) = 40
),
archive AS (UNPIVOT (SELECT COLUMNS('mfcc_.*') FROM clip_features) ON COLUMNS(*) INTO NAME feature VALUE value),
usual AS (SELECT feature, avg(value) AS mean, stddev_pop(value) AS deviation FROM archive WHERE isfinite(value) GROUP BY feature)
SELECT sensor_id, feature, count(*) AS n, avg(value) AS live_mean, (avg(value) - mean) / nullif(deviation, 0) AS shift
FROM live LEFT JOIN usual USING (feature) WHERE isfinite(value) GROUP BY sensor_id, feature, mean, deviation
"""

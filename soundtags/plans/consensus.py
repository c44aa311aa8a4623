"""Jobs over the annotation table: vote cleaning, consensus labels and the
consensus reports (label frequency, labels per clip, co-occurring pairs).

Each job takes ``(spark, folder)``, where ``folder`` holds the tables as
Parquet, and returns a DataFrame. The ``*_SQL`` constants state the same
results in plain SQL over the tables, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtags.functions import decide
from soundtags.functions.coerce import coerce_labels as _coerce_label_cols
from soundtags.operators import consensus, reports
from soundtags.plans.vocabulary import SOUND_LABELS, sql_list
from soundtags.schema import KEY, col, label_columns
from soundtags.sources.tables import read_table


def _annotations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "annotations")


def binarize_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Each annotation's votes as presence flags: only a positive vote is 1."""
    return consensus.binarize_votes(_annotations(spark, folder))


def select_label_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The annotation table's label columns (names ending ``_presence``)."""
    ann = _annotations(spark, folder)
    return ann.select(*[col(c) for c in label_columns(ann)])


def coerce_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each annotation's votes as integers: missing or unparseable -> 0."""
    ann = _annotations(spark, folder)
    labels = label_columns(ann)
    return ann.select(
        col(KEY), F.col("annotator_id"), F.array(*_coerce_label_cols(ann, labels)).alias("votes")
    )


def majority_vote(spark: SparkSession, folder: str) -> DataFrame:
    """One consensus 0/1 flag per clip and label."""
    return consensus.majority_vote(_annotations(spark, folder))


def _consensus(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    ann = _annotations(spark, folder)
    labels = label_columns(ann)
    return consensus.majority_vote(ann, labels), labels


def consensus_label_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Clips holding each label by consensus; labels with none are absent."""
    mv, labels = _consensus(spark, folder)
    return reports.flag_frequency(mv, labels)


def consensus_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Clips per number of consensus labels."""
    mv, labels = _consensus(spark, folder)
    return reports.flag_count_distribution(mv, labels)


def consensus_cooccurrence(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Which sounds occur together: the most frequent consensus label pairs."""
    mv, labels = _consensus(spark, folder)
    return reports.ranked_top(reports.flag_pair_frequency(mv, labels), "pair", limit)


def annotator_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per annotator: annotation rows, distinct clips, and the share of
    label cells where the annotator's presence flag equals the clip's
    consensus. Low agreement points at unreliable volunteers.

    Busy annotators do much of the work, so the per-annotator sums rely on
    partial aggregation: each partition ships one row per annotator.
    """
    ann = _annotations(spark, folder)
    labels = label_columns(ann)
    mv = consensus.majority_vote(ann, labels)
    truth = mv.select(col(KEY), *[col(c).alias(f"_c{i}") for i, c in enumerate(labels)])
    flags = consensus.binarize_votes(ann, labels).where(col(KEY).isNotNull())
    joined = flags.join(truth, on=KEY, how="inner")
    agree = F.lit(0)
    for i in range(len(labels)):
        agree = agree + F.when(F.col("present")[i] == F.col(f"_c{i}"), 1).otherwise(0)
    return joined.groupBy("annotator_id").agg(
        F.count(F.lit(1)).alias("n_annotations"),
        F.count_distinct(col(KEY)).alias("n_clips"),
        (F.sum(agree) / (F.count(F.lit(1)) * F.lit(len(labels)))).cast("double").alias("agreement"),
    )


def sensor_label_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and label: clips whose consensus holds the label. Shows
    which sounds each street hears; labels a sensor never hears are absent.

    The vote aggregation carries each clip's sensor, and the per-sensor sums
    are partially aggregated, so a busy sensor does not skew the shuffle.
    """
    ann = _annotations(spark, folder)
    labels = label_columns(ann)
    dtypes = {f.name: f.dataType for f in ann.schema.fields}
    from soundtags.functions.coerce import presence_flag

    per_clip = (
        ann.where(col(KEY).isNotNull())
        .groupBy(col(KEY))
        .agg(
            F.min("sensor_id").alias("sensor_id"),
            F.count(F.lit(1)).alias("n"),
            *[F.sum(presence_flag(col(c), dtypes[c])).alias(f"_s{i}") for i, c in enumerate(labels)],
        )
    )
    held = per_clip.select(
        "sensor_id", *[F.when(F.col(f"_s{i}") * 2 > F.col("n"), 1).otherwise(0).alias(f"_h{i}") for i in range(len(labels))]
    )
    sums = held.groupBy("sensor_id").agg(*[F.sum(f"_h{i}").alias(f"_h{i}") for i in range(len(labels))])
    rows = F.array(
        *[F.struct(F.lit(c).alias("label"), F.col(f"_h{i}").cast("long").alias("count")) for i, c in enumerate(labels)]
    )
    return sums.select("sensor_id", F.inline(rows)).where(F.col("count") > 0)


def late_vote_share(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    """Per clip: votes, votes given more than ``days`` after the clip's first
    vote, and their share. Late votes can still flip a consensus, so a high
    share marks labels that are not settled yet.

    The first vote time is a per-clip minimum (partially aggregated), joined
    back on the clip key; the counts are a second per-clip aggregate.
    """
    ann = _annotations(spark, folder).where(col(KEY).isNotNull())
    first = ann.groupBy(col(KEY)).agg(F.min("annotated_at").alias("_first"))
    late = F.col("annotated_at") > F.col("_first") + F.make_dt_interval(F.lit(days))
    return (
        ann.select(col(KEY), "annotated_at")
        .join(first, on=KEY, how="inner")
        .groupBy(col(KEY))
        .agg(
            F.count(F.lit(1)).alias("n_votes"),
            F.count_if(late).alias("n_late"),
        )
        .select(col(KEY), "n_votes", "n_late", (F.col("n_late") / F.col("n_votes")).alias("late_share"))
    )


def resubmission_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per annotator and clip judged at more than one time: the number of
    distinct submission times and the labels whose vote differs between the
    first and the last submission (votes compared as stored, NULL equal to
    NULL). Audits edited judgements.

    Groups are (annotator, clip) pairs, a handful of rows each, so a busy
    annotator spreads over many groups.
    """
    ann = _annotations(spark, folder).where(col(KEY).isNotNull())
    labels = label_columns(ann)
    votes = F.array(*[col(c) for c in labels])
    per_pair = ann.groupBy("annotator_id", col(KEY)).agg(
        F.count_distinct("annotated_at").alias("n_submissions"),
        F.min_by(votes, "annotated_at").alias("_first"),
        F.max_by(votes, "annotated_at").alias("_last"),
    )
    names = F.array(*[F.lit(c) for c in labels])
    changed = F.filter(
        F.transform(
            F.arrays_zip(names.alias("n"), F.col("_first").alias("a"), F.col("_last").alias("b")),
            lambda x: F.when(~x["a"].eqNullSafe(x["b"]), x["n"]),
        ),
        lambda x: x.isNotNull(),
    )
    return per_pair.where(F.col("n_submissions") > 1).select(
        "annotator_id", col(KEY), "n_submissions", changed.alias("changed_labels")
    )


# Rankings of each clip's labels by annotator agreement (the vote share).


def _shares(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    ann = _annotations(spark, folder)
    labels = label_columns(ann)
    return consensus.vote_shares(ann, labels), labels


def threshold_labels(spark: SparkSession, folder: str, threshold: float = 0.2) -> DataFrame:
    """Per clip, the labels whose vote share reaches ``threshold``."""
    shares, labels = _shares(spark, folder)
    kept = decide.above_threshold(F.col("scores"), labels, threshold)
    return shares.select(
        col(KEY), kept.alias("predicted_labels"), F.size(kept).cast("int").alias("predicted_count")
    )


def top_k_labels(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per clip, the ``k`` labels with the highest vote share."""
    shares, labels = _shares(spark, folder)
    names, scores = decide.top_k(F.col("scores"), labels, k)
    return shares.select(col(KEY), names.alias("top_labels"), scores.alias("top_scores"))


def ranked_labels(spark: SparkSession, folder: str, threshold: float = 0.2, k: int = 5) -> DataFrame:
    """Per clip, labels with vote share >= threshold, best first, cut to k."""
    if k < 0:
        raise ValueError(f"k must not be negative, got {k}")
    shares, labels = _shares(spark, folder)
    predicted, count = decide.ranked(F.col("scores"), labels, threshold, k, decimals=None)
    return shares.select(
        col(KEY), predicted.alias("predicted"), count.cast("int").alias("predicted_count")
    )


def district_noise_profile(spark: SparkSession, folder: str) -> DataFrame:
    """(district, month, label, clips, share): the share of a district's clips
    that hold each sound by consensus, month by month (UTC).

    A clip counts once in every district and month that one of its rows names;
    clips that name no district count under NULL.
    """
    ann = _annotations(spark, folder)
    labels = label_columns(ann)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("recorded_at") / 86400).cast("int"))
    place = F.struct("district", F.trunc(day, "month").alias("month"))
    # Districts and months are few, so a clip's set of places stays small.
    clips = ann.where(col(KEY).isNotNull()).groupBy(KEY).agg(
        F.collect_set(place).alias("places"),
        *[(F.avg(F.when(col(c) == 1, 1.0).otherwise(0.0)) > 0.5).cast("int").alias(c) for c in labels],
    )
    named = F.filter("places", lambda p: p["district"].isNotNull())
    clips = clips.withColumn("place", F.explode(F.when(F.size(named) > 0, named).otherwise(F.col("places"))))
    sums = clips.groupBy("place.district", "place.month").agg(
        F.count(F.lit(1)).alias("clips"), *[F.avg(col(c)).alias(c) for c in labels]
    )
    shares = F.array(*[F.struct(F.lit(c).alias("label"), col(c).alias("share")) for c in labels])
    return sums.select("district", "month", "clips", F.inline(shares)).select("district", "month", "label", "clips", "share")


# ------------------------------------------------------------ reference SQL

_L = SOUND_LABELS

BINARIZE_VOTES_SQL = f"""
SELECT audio_filename, annotator_id,
  CAST([{sql_list(_L, 'CASE WHEN "{c}" > 0 THEN 1 ELSE 0 END', ', ')}] AS INTEGER[]) AS present
FROM annotations
"""

SELECT_LABEL_COLUMNS_SQL = f"""
SELECT {sql_list(_L, '"{c}"', ', ')} FROM annotations
"""

COERCE_LABELS_SQL = f"""
SELECT audio_filename, annotator_id,
  CAST([{sql_list(_L, 'coalesce("{c}", 0)', ', ')}] AS INTEGER[]) AS votes
FROM annotations
"""

MAJORITY_VOTE_SQL = f"""
SELECT audio_filename,
  {sql_list(_L, 'CAST(CASE WHEN 2 * sum(CASE WHEN "{c}" = 1 THEN 1 ELSE 0 END) > count(*) THEN 1 ELSE 0 END AS INTEGER) AS "{c}"')}
FROM annotations
WHERE audio_filename IS NOT NULL
GROUP BY audio_filename
"""

_CONSENSUS_LABEL_ROWS = sql_list(
    _L, "SELECT audio_filename, {lit} AS label FROM mv WHERE \"{c}\" = 1".replace("{lit}", "'{c}'"), "\n  UNION ALL "
)

CONSENSUS_LABEL_FREQUENCY_SQL = f"""
WITH mv AS ({MAJORITY_VOTE_SQL}),
lab AS ({_CONSENSUS_LABEL_ROWS})
SELECT label, count(*) AS count FROM lab GROUP BY label
"""

CONSENSUS_COUNT_DISTRIBUTION_SQL = f"""
WITH mv AS ({MAJORITY_VOTE_SQL})
SELECT CAST({sql_list(_L, '"{c}"', ' + ')} AS INTEGER) AS n_labels, count(*) AS count
FROM mv GROUP BY 1
"""

CONSENSUS_COOCCURRENCE_SQL = f"""
WITH mv AS ({MAJORITY_VOTE_SQL}),
lab AS ({_CONSENSUS_LABEL_ROWS}),
pairs AS (
  SELECT a.label || ' + ' || b.label AS pair
  FROM lab a JOIN lab b ON a.audio_filename = b.audio_filename AND a.label < b.label
),
cnt AS (SELECT pair, count(*) AS count FROM pairs GROUP BY pair)
SELECT CAST(row_number() OVER (ORDER BY count DESC, pair) AS INTEGER) AS rank, pair, count
FROM cnt ORDER BY count DESC, pair LIMIT 10
"""

_SHARE_ROWS = sql_list(
    _L,
    "SELECT audio_filename, {i} AS idx, " + "'{c}'" + " AS label, "
    "sum(CASE WHEN \"{c}\" = 1 THEN 1 ELSE 0 END) / count(*) AS score "
    "FROM annotations WHERE audio_filename IS NOT NULL GROUP BY audio_filename",
    "\n  UNION ALL ",
)

THRESHOLD_LABELS_SQL = f"""
WITH s AS ({_SHARE_ROWS}),
clips AS (SELECT DISTINCT audio_filename FROM s)
SELECT c.audio_filename,
  coalesce(list(s.label ORDER BY s.idx) FILTER (WHERE s.label IS NOT NULL), CAST([] AS VARCHAR[])) AS predicted_labels,
  CAST(count(s.label) AS INTEGER) AS predicted_count
FROM clips c LEFT JOIN s ON s.audio_filename = c.audio_filename AND s.score >= 0.2
GROUP BY c.audio_filename
"""

TOP_K_LABELS_SQL = f"""
WITH s AS ({_SHARE_ROWS}),
r AS (SELECT *, row_number() OVER (PARTITION BY audio_filename ORDER BY score DESC, idx) AS rn FROM s)
SELECT audio_filename, list(label ORDER BY rn) AS top_labels, list(score ORDER BY rn) AS top_scores
FROM r WHERE rn <= 5 GROUP BY audio_filename
"""

RANKED_LABELS_SQL = f"""
WITH s AS ({_SHARE_ROWS}),
clips AS (SELECT DISTINCT audio_filename FROM s),
r AS (
  SELECT *, row_number() OVER (PARTITION BY audio_filename ORDER BY score DESC, idx) AS rn
  FROM s WHERE score >= 0.2
)
SELECT c.audio_filename,
  coalesce(list({{'label': r.label, 'confidence': r.score}} ORDER BY r.rn) FILTER (WHERE r.rn <= 5),
           []) AS predicted,
  CAST(count(r.label) AS INTEGER) AS predicted_count
FROM clips c LEFT JOIN r ON r.audio_filename = c.audio_filename
GROUP BY c.audio_filename
"""

ANNOTATOR_AGREEMENT_SQL = f"""
WITH mv AS ({MAJORITY_VOTE_SQL}),
r AS (
  SELECT a.annotator_id, a.audio_filename,
    ({sql_list(_L, '(CASE WHEN (CASE WHEN a."{c}" > 0 THEN 1 ELSE 0 END) = mv."{c}" THEN 1 ELSE 0 END)', ' + ')}) AS agree
  FROM annotations a JOIN mv ON a.audio_filename = mv.audio_filename
)
SELECT annotator_id, count(*) AS n_annotations, count(DISTINCT audio_filename) AS n_clips,
  CAST(sum(agree) AS DOUBLE) / (count(*) * 14) AS agreement
FROM r GROUP BY annotator_id
"""

_SENSOR_ROWS = "\n  UNION ALL ".join(
    f"SELECT sensor_id, '{c}' AS label, CAST(sum(\"{c}\") AS BIGINT) AS count FROM held GROUP BY sensor_id"
    for c in _L
)

SENSOR_LABEL_FREQUENCY_SQL = f"""
WITH held AS (
  SELECT min(sensor_id) AS sensor_id,
    {sql_list(_L, 'CASE WHEN 2 * sum(CASE WHEN "{c}" = 1 THEN 1 ELSE 0 END) > count(*) THEN 1 ELSE 0 END AS "{c}"')}
  FROM annotations WHERE audio_filename IS NOT NULL GROUP BY audio_filename
),
s AS ({_SENSOR_ROWS})
SELECT * FROM s WHERE count > 0
"""

LATE_VOTE_SHARE_SQL = """
WITH a AS (SELECT audio_filename, annotated_at FROM annotations WHERE audio_filename IS NOT NULL),
f AS (SELECT audio_filename, min(annotated_at) AS first_at FROM a GROUP BY audio_filename)
SELECT a.audio_filename, count(*) AS n_votes,
  count(*) FILTER (WHERE a.annotated_at > f.first_at + INTERVAL 90 DAY) AS n_late,
  count(*) FILTER (WHERE a.annotated_at > f.first_at + INTERVAL 90 DAY) / count(*) AS late_share
FROM a JOIN f ON a.audio_filename = f.audio_filename
GROUP BY a.audio_filename
"""

RESUBMISSION_CHANGES_SQL = f"""
WITH g AS (
  SELECT annotator_id, audio_filename, count(DISTINCT annotated_at) AS n_submissions,
    arg_min([{sql_list(_L, '"{c}"', ', ')}], annotated_at) AS f,
    arg_max([{sql_list(_L, '"{c}"', ', ')}], annotated_at) AS l
  FROM annotations WHERE audio_filename IS NOT NULL
  GROUP BY annotator_id, audio_filename
)
SELECT annotator_id, audio_filename, n_submissions,
  list_filter([{sql_list(_L, "CASE WHEN f[{i} + 1] IS DISTINCT FROM l[{i} + 1] THEN '{c}' END", ', ')}], lambda x: x IS NOT NULL) AS changed_labels
FROM g WHERE n_submissions > 1
"""

DISTRICT_NOISE_PROFILE_SQL = f"""
WITH votes AS ({MAJORITY_VOTE_SQL}),
rows AS (SELECT DISTINCT audio_filename, district, CAST(date_trunc('month', recorded_at AT TIME ZONE 'UTC') AS DATE) AS month
  FROM annotations WHERE audio_filename IS NOT NULL),
places AS (SELECT * FROM rows WHERE district IS NOT NULL OR audio_filename NOT IN
  (SELECT audio_filename FROM rows WHERE district IS NOT NULL)),
held AS (UNPIVOT votes ON {sql_list(SOUND_LABELS, '"{c}"', ', ')} INTO NAME label VALUE flag)
SELECT district, month, label, count(*) AS clips, avg(flag) AS share
FROM places JOIN held USING (audio_filename) GROUP BY district, month, label
"""

"""Jobs over the archived feature table (``clip_features``): projections,
coercion, missing values, class distribution, feature quality and a CSV
round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtags.functions.coerce import ensure_key as _ensure_key
from soundtags.functions.coerce import feature_array
from soundtags.operators import profile
from soundtags.plans.vocabulary import FEATURES, sql_list
from soundtags.schema import CLASS_COLUMN, KEY, col, feature_columns
from soundtags.session import fresh_path
from soundtags.sources.tables import read_csv, read_table, write_csv


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "clip_features")


def select_feature_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The feature columns by the naming rule: not the key, not a label,
    not ``class``."""
    df = _features(spark, folder)
    return df.select(*[col(c) for c in feature_columns(df)])


def split_single_label_target(spark: SparkSession, folder: str) -> DataFrame:
    """Key, the features as one array (values unchanged) and the ``class``
    target."""
    df = _features(spark, folder)
    feats = feature_columns(df)
    key = col(KEY) if KEY in df.columns else F.lit(None).cast("string")
    return df.select(
        key.alias(KEY),
        F.array(*[col(c).cast("double") for c in feats]).alias("features"),
        col(CLASS_COLUMN).alias("target"),
    )


def coerce_features(spark: SparkSession, folder: str) -> DataFrame:
    """Key and the features as ``array<double>``: NULL and NaN -> 0.0."""
    df = _features(spark, folder)
    return df.select(col(KEY), feature_array(df, feature_columns(df)).alias("features"))


def ensure_key(spark: SparkSession, folder: str) -> DataFrame:
    """The clip key of every feature row; '' where NULL."""
    df = _features(spark, folder)
    return df.select(_ensure_key(df).alias(KEY))


def missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing (NULL or empty) cells per column of the feature table."""
    return profile.missing_counts(_features(spark, folder))


def most_missing_columns(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The n columns of the feature table with the most missing values."""
    return profile.most_missing(_features(spark, folder), n)


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per exact single-label class value."""
    return profile.class_distribution(_features(spark, folder))


def distinct_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct class values with and without NULL."""
    return profile.distinct_classes(_features(spark, folder))


def feature_quality(spark: SparkSession, folder: str) -> DataFrame:
    """NaN and infinity flags and the value range over all feature cells."""
    df = _features(spark, folder)
    return profile.feature_quality(df, feature_columns(df))


def csv_round_trip(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the feature table as header CSV (overwriting), read it back as
    strings and with inferred types, and return the typed read.

    The string read must parse back to the same values; the typed read is
    what later jobs consume.
    """
    df = _features(spark, folder)
    path = out_path or fresh_path(spark, "csv_round_trip")
    write_csv(df, path)
    as_text = read_csv(spark, path)
    typed = read_csv(spark, path, infer=True)
    if as_text.columns != df.columns:
        raise ValueError("CSV header does not match the written columns")
    return typed.select(
        *[col(c).cast(df.schema[c].dataType).alias(c) if c in typed.columns else col(c) for c in df.columns]
    )


# ------------------------------------------------------------ reference SQL

_F = FEATURES

SELECT_FEATURE_COLUMNS_SQL = f"SELECT {sql_list(_F, '{c}', ', ')} FROM clip_features"

SPLIT_SINGLE_LABEL_TARGET_SQL = f"""
SELECT audio_filename, [{sql_list(_F, '{c}', ', ')}] AS features, "class" AS target FROM clip_features
"""

COERCE_FEATURES_SQL = f"""
SELECT audio_filename,
  [{sql_list(_F, "CASE WHEN {c} IS NULL OR CAST({c} AS VARCHAR) ILIKE '%nan%' THEN 0.0 ELSE {c} END", ', ')}] AS features
FROM clip_features
"""

ENSURE_KEY_SQL = "SELECT coalesce(audio_filename, '') AS audio_filename FROM clip_features"

_MISSING_ROWS = "\n  UNION ALL ".join(
    [
        "SELECT 'audio_filename' AS \"column\", 1 AS position, "
        "count(*) FILTER (WHERE audio_filename IS NULL OR audio_filename = '') AS missing FROM clip_features"
    ]
    + [
        f"SELECT '{c}', {i + 2}, count(*) FILTER (WHERE {c} IS NULL) FROM clip_features"
        for i, c in enumerate(_F)
    ]
    + [
        "SELECT 'class', 42, count(*) FILTER (WHERE \"class\" IS NULL OR \"class\" = '') FROM clip_features"
    ]
)

MISSING_COUNTS_SQL = f"""
SELECT "column", CAST(position AS INTEGER) AS position, CAST(missing AS BIGINT) AS missing
FROM ({_MISSING_ROWS})
"""

MOST_MISSING_COLUMNS_SQL = f"""
WITH m AS ({MISSING_COUNTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY missing DESC, position) AS INTEGER) AS rank, "column", missing
FROM m ORDER BY missing DESC, position LIMIT 20
"""

CLASS_DISTRIBUTION_SQL = 'SELECT "class", count(*) AS count FROM clip_features GROUP BY "class"'

DISTINCT_CLASSES_SQL = """
SELECT CAST(count(DISTINCT "class") + max(CASE WHEN "class" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_with_null,
       CAST(count(DISTINCT "class") AS BIGINT) AS n_without_null
FROM clip_features
"""

_CELLS = f"SELECT unnest([{sql_list(_F, '{c}', ', ')}]) AS v FROM clip_features"

FEATURE_QUALITY_SQL = f"""
WITH cells AS ({_CELLS})
SELECT coalesce(bool_or(v IS NULL OR CAST(v AS VARCHAR) ILIKE '%nan%'), false) AS any_nan,
       coalesce(bool_or(v = 'inf'::DOUBLE), false) AS any_pos_inf,
       coalesce(bool_or(v = '-inf'::DOUBLE), false) AS any_neg_inf,
       min(v) FILTER (WHERE NOT CAST(v AS VARCHAR) ILIKE '%nan%') AS min_value,
       max(v) FILTER (WHERE NOT CAST(v AS VARCHAR) ILIKE '%nan%') AS max_value
FROM cells
"""

CSV_ROUND_TRIP_SQL = "SELECT * FROM clip_features"

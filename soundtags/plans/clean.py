"""The clean training table and the jobs that describe it.

The clean table joins each archived feature row with its clip's consensus
labels. Its profile jobs (shape, prevalence, cardinality, label counts,
summary) and the hold-out split read it lazily: Spark fuses the vote, the
join and the profile aggregate into one plan, so nothing is materialised in
between unless a job writes the table out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtags.operators import consensus, dataset, profile
from soundtags.plans.consensus import MAJORITY_VOTE_SQL
from soundtags.plans.vocabulary import FEATURES, SOUND_LABELS, sql_list
from soundtags.schema import CLASS_COLUMN, KEY, label_columns
from soundtags.session import fresh_path
from soundtags.sources.tables import read_table, stored


def clean_table(features: DataFrame, annotations: DataFrame) -> DataFrame:
    """Feature rows joined with consensus labels; ``class`` dropped."""
    return dataset.build_training_table(features, consensus.majority_vote(annotations))


def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The clean training table from ``clip_features`` and ``annotations``."""
    return clean_table(read_table(spark, folder, "clip_features"), read_table(spark, folder, "annotations"))


def build_clean_dataset(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the clean training table as Parquet, overwriting, and return it.
    Without ``out_path`` it goes to a new folder under the shared one."""
    return stored(clean_rows(spark, folder), out_path or fresh_path(spark, "clean"))


def dataset_shape(spark: SparkSession, folder: str) -> DataFrame:
    return profile.dataset_shape(clean_rows(spark, folder)).select(
        "n_rows", "n_columns", "n_features", "n_labels"
    )


def label_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    return profile.label_prevalence(clean_rows(spark, folder))


def label_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return profile.label_cardinality(clean_rows(spark, folder))


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.label_counts(clean_rows(spark, folder))


def most_common_labels(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return profile.common_labels(clean_rows(spark, folder), n)


def rarest_labels(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return profile.rare_labels(clean_rows(spark, folder), n)


def check_clean_dataset(spark: SparkSession, folder: str, counts_path: str | None = None) -> DataFrame:
    """Size, feature and label counts, NaN and infinity flags and the value
    range of the clean table, in one row. The clips holding each label are
    written as a second table, to ``counts_path`` or a new folder."""
    clean = clean_rows(spark, folder)
    stored(profile.label_counts(clean), counts_path or fresh_path(spark, "label_counts"))
    return profile.dataset_summary(clean)


def holdout_split(spark: SparkSession, folder: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """(audio_filename, side) for every clean-table row."""
    clean = clean_rows(spark, folder)
    return dataset.holdout_split(clean, test_size, seed).select(KEY, "side")


def align_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Row i of the feature table (ordered by clip name, then values) next
    to row i of the annotation table (ordered by time of vote, clip and
    annotator), cut to the shorter table. This pairs rows by position only;
    the clean table pairs them by clip name and should be preferred."""
    from soundtags.session import shared_root

    shared_root(spark)
    feats = read_table(spark, folder, "clip_features")
    ann = read_table(spark, folder, "annotations")
    labels = label_columns(ann)
    left = feats.drop("class") if "class" in feats.columns else feats
    right = ann.select(KEY, "annotated_at", "annotator_id", *labels)
    aligned = dataset.align_by_position(
        left,
        right,
        left_order=list(left.columns),
        right_order=["annotated_at", KEY, "annotator_id", *labels],
    )
    return aligned.select("position", *left.columns, F.col(f"right_{KEY}"), *labels).orderBy("position")


def profile_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The profile of the clean table as a string read sees it, in long form:
    (section, item, value). Sections: shape, missing, prevalence, rate,
    cardinality; a table without labels gives class sections instead."""
    clean = clean_rows(spark, folder)
    as_text = clean.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in clean.columns])
    return profile_table(as_text)


def profile_table(df: DataFrame, key: str = KEY) -> DataFrame:
    """Long-form profile of any table: (section, item, value double).

    With label columns, shape, missing counts, prevalence and cardinality
    come from one global aggregate, a single pass over the table. Without
    labels, the class sections add one grouped count.
    """
    from soundtags.functions.coerce import vote_value

    labels = label_columns(df)
    fields = df.schema.fields
    n_features = len([c for c in df.columns if c != key and c not in labels])
    dtypes = {f.name: f.dataType for f in fields}
    votes = [vote_value(F.col(f"`{c}`"), dtypes[c]) for c in labels]
    row_total = F.lit(0)
    for v in votes:
        row_total = row_total + v
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.count_if(profile._is_missing(F.col(f"`{f.name}`"), f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)]
    aggs += [F.coalesce(F.sum(v), F.lit(0)).cast("long").alias(f"s{j}") for j, v in enumerate(votes)]
    aggs += [F.sum(row_total).alias("card")] if labels else []
    one = df.agg(*aggs)

    def row(section: str, item: str, value) -> F.Column:
        return F.struct(F.lit(section).alias("section"), F.lit(item).alias("item"), value.cast("double").alias("value"))

    rows = [
        row("shape", "n_rows", F.col("n")),
        row("shape", "n_columns", F.lit(len(fields))),
        row("shape", "n_features", F.lit(n_features)),
        row("shape", "n_labels", F.lit(len(labels))),
    ]
    rows += [row("missing", f.name, F.col(f"m{i}")) for i, f in enumerate(fields)]
    for j, c in enumerate(labels):
        rows.append(row("prevalence", c, F.col(f"s{j}")))
        rows.append(row("rate", c, F.try_divide(F.col(f"s{j}").cast("double"), F.col("n"))))
    if labels:
        rows.append(row("cardinality", "avg_positive_labels", F.try_divide(F.col("card").cast("double"), F.col("n"))))
    result = one.select(F.inline(F.array(*rows)))
    if not labels and CLASS_COLUMN in df.columns:
        classes = profile.class_distribution(df).select(
            F.lit("class").alias("section"),
            F.coalesce(F.col(CLASS_COLUMN), F.lit("<NULL>")).alias("item"),
            F.col("count").cast("double").alias("value"),
        )
        distinct = profile.distinct_classes(df).select(
            F.lit("distinct_classes").alias("section"),
            F.lit("n_with_null").alias("item"),
            F.col("n_with_null").cast("double").alias("value"),
        )
        result = result.unionByName(classes).unionByName(distinct)
    return result


# ------------------------------------------------------------ reference SQL

_CLEAN_COLUMNS = ", ".join(["f.audio_filename"] + [f"f.{c}" for c in FEATURES] + [f'mv."{c}"' for c in SOUND_LABELS])

BUILD_CLEAN_DATASET_SQL = f"""
WITH mv AS ({MAJORITY_VOTE_SQL})
SELECT {_CLEAN_COLUMNS}
FROM clip_features f JOIN mv ON f.audio_filename = mv.audio_filename
"""

DATASET_SHAPE_SQL = f"""
SELECT count(*) AS n_rows, CAST(55 AS INTEGER) AS n_columns, CAST(40 AS INTEGER) AS n_features,
       CAST(14 AS INTEGER) AS n_labels
FROM ({BUILD_CLEAN_DATASET_SQL})
"""

_PREV_ROWS = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS label, CAST(coalesce(sum(\"{c}\"), 0) AS BIGINT) AS positive_count, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE coalesce(sum(\"{c}\"), 0) / count(*) END AS positive_rate FROM clean"
    for c in SOUND_LABELS
)

LABEL_PREVALENCE_SQL = f"""
WITH clean AS ({BUILD_CLEAN_DATASET_SQL})
{_PREV_ROWS}
"""

LABEL_CARDINALITY_SQL = f"""
WITH clean AS ({BUILD_CLEAN_DATASET_SQL})
SELECT avg({sql_list(SOUND_LABELS, '"{c}"', ' + ')}) AS avg_positive_labels FROM clean
"""

LABEL_COUNTS_SQL = f"""
WITH p AS ({LABEL_PREVALENCE_SQL})
SELECT CAST(row_number() OVER (ORDER BY positive_count, label) AS INTEGER) AS rank, label, positive_count AS count
FROM p
"""

MOST_COMMON_LABELS_SQL = f"""
WITH p AS ({LABEL_PREVALENCE_SQL})
SELECT CAST(row_number() OVER (ORDER BY positive_rate DESC, label) AS INTEGER) AS rank, label, positive_count, positive_rate
FROM p ORDER BY positive_rate DESC, label LIMIT 20
"""

RAREST_LABELS_SQL = f"""
WITH p AS ({LABEL_PREVALENCE_SQL})
SELECT CAST(row_number() OVER (ORDER BY positive_rate, label) AS INTEGER) AS rank, label, positive_count, positive_rate
FROM p ORDER BY positive_rate, label LIMIT 20
"""

CHECK_CLEAN_DATASET_SQL = f"""
WITH clean AS ({BUILD_CLEAN_DATASET_SQL}),
cells AS (SELECT unnest([{sql_list(FEATURES, '{c}', ', ')}]) AS v FROM clean)
SELECT (SELECT count(*) FROM clean) AS total_samples, CAST(40 AS INTEGER) AS n_features,
       CAST(14 AS INTEGER) AS n_labels,
       coalesce(bool_or(v IS NULL OR CAST(v AS VARCHAR) ILIKE '%nan%'), false) AS any_nan,
       coalesce(bool_or(v = 'inf'::DOUBLE), false) AS any_pos_inf,
       coalesce(bool_or(v = '-inf'::DOUBLE), false) AS any_neg_inf,
       min(v) FILTER (WHERE NOT CAST(v AS VARCHAR) ILIKE '%nan%') AS min_value,
       max(v) FILTER (WHERE NOT CAST(v AS VARCHAR) ILIKE '%nan%') AS max_value
FROM cells
"""

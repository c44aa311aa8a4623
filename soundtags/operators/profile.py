"""Dataset profiles: shape, missing values, label prevalence and cardinality,
class distribution and feature quality.

Every whole-table figure is one global aggregate: each partition folds its
rows into a single partial row and only those rows cross the network, however
large the table. Per-column results are unpacked from that one row with
``inline``, so a profile of n columns is one scan, not n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from soundtags.functions.coerce import vote_value
from soundtags.operators.reports import ranked_top
from soundtags.schema import CLASS_COLUMN, KEY, col, feature_columns, label_columns


def dataset_shape(df: DataFrame, key: str = KEY) -> DataFrame:
    """(n_rows, n_columns, n_features, n_labels); features are the columns
    that are neither the key nor labels."""
    labels = label_columns(df)
    n_features = len([c for c in df.columns if c != key and c not in labels])
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.lit(n_features).cast("int").alias("n_features"),
        F.lit(len(labels)).cast("int").alias("n_labels"),
    )


def _is_missing(c, dtype):
    if isinstance(dtype, StringType):
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


def missing_counts(df: DataFrame) -> DataFrame:
    """(column, position, missing): NULL or empty-text cells per column, with
    1-based table position. NaN and infinities are values, not missing."""
    fields = df.schema.fields
    sums = df.agg(
        *[F.count_if(_is_missing(col(f.name), f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column"),
                F.lit(i + 1).cast("int").alias("position"),
                F.col(f"m{i}").cast("long").alias("missing"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return sums.select(F.inline(rows))


def most_missing(df: DataFrame, n: int = 20) -> DataFrame:
    """The n columns with the most missing values, ties by table position."""
    counts = missing_counts(df)
    return ranked_top(counts, "position", n, count_col="missing").select("rank", "column", "missing")


def _label_sums(df: DataFrame, labels: list[str]) -> list:
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    return [F.sum(vote_value(col(c), dtypes[c])).cast("long").alias(f"s{i}") for i, c in enumerate(labels)]


def label_prevalence(df: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """(label, positive_count, positive_rate) per label column.

    Labels are coerced to integers first (missing or unparseable -> 0), then
    summed; the rate is the sum over the row count, NULL for an empty table.
    """
    labels = labels if labels is not None else label_columns(df)
    sums = df.agg(F.count(F.lit(1)).alias("n"), *_label_sums(df, labels))
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("label"),
                F.coalesce(F.col(f"s{i}"), F.lit(0)).cast("long").alias("positive_count"),
                F.try_divide(F.coalesce(F.col(f"s{i}"), F.lit(0)).cast("double"), F.col("n")).alias(
                    "positive_rate"
                ),
            )
            for i, c in enumerate(labels)
        ]
    )
    return sums.select(F.inline(rows))


def label_counts(df: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """(rank, label, count): positive count per label, smallest first."""
    prev = label_prevalence(df, labels).select("label", F.col("positive_count").alias("count"))
    n = len(labels if labels is not None else label_columns(df))
    return ranked_top(prev, "label", n, descending=False)


def common_labels(df: DataFrame, n: int = 20, labels: list[str] | None = None) -> DataFrame:
    """The n labels with the highest positive rate, ties by name."""
    return ranked_top(label_prevalence(df, labels), "label", n, count_col="positive_rate")


def rare_labels(df: DataFrame, n: int = 20, labels: list[str] | None = None) -> DataFrame:
    """The n labels with the lowest positive rate, ties by name."""
    return ranked_top(
        label_prevalence(df, labels), "label", n, count_col="positive_rate", descending=False
    )


def label_cardinality(df: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """(avg_positive_labels): mean of the per-row sum of coerced labels."""
    labels = labels if labels is not None else label_columns(df)
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    total = F.lit(0)
    for c in labels:
        total = total + vote_value(col(c), dtypes[c])
    return df.agg(F.avg(total).cast("double").alias("avg_positive_labels"))


def class_distribution(df: DataFrame, column: str = CLASS_COLUMN) -> DataFrame:
    """(class, count): rows per exact class value; NULL is its own class."""
    return df.groupBy(col(column).alias(column)).agg(F.count(F.lit(1)).alias("count"))


def distinct_classes(df: DataFrame, column: str = CLASS_COLUMN) -> DataFrame:
    """(n_with_null, n_without_null): distinct class values, NULL counted
    once in the first. The distinct values are deduplicated by a shuffle on
    the value, then counted."""
    values = df.select(col(column).alias("v")).distinct()
    return values.agg(
        F.count(F.lit(1)).cast("long").alias("n_with_null"),
        F.count("v").cast("long").alias("n_without_null"),
    )


def _quality_aggs(df: DataFrame, features: list[str]) -> list:
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    anynan, pos, neg, mins, maxs = [], [], [], [], []
    for name in features:
        c = col(name)
        if not isinstance(dtypes[name], (DoubleType, FloatType)):
            c = c.try_cast("double")
        finite_or_inf = F.when(~F.isnan(c), c)
        anynan.append(c.isNull() | F.isnan(c))
        pos.append(c == F.lit(float("inf")))
        neg.append(c == F.lit(float("-inf")))
        mins.append(F.min(finite_or_inf))
        maxs.append(F.max(finite_or_inf))

    def any_of(conds):
        out = F.lit(False)
        for x in conds:
            out = out | F.coalesce(x, F.lit(False))
        return F.bool_or(out)

    if not features:
        return [
            F.lit(False).alias("any_nan"),
            F.lit(False).alias("any_pos_inf"),
            F.lit(False).alias("any_neg_inf"),
            F.lit(None).cast("double").alias("min_value"),
            F.lit(None).cast("double").alias("max_value"),
        ]
    return [
        F.coalesce(any_of(anynan), F.lit(False)).alias("any_nan"),
        F.coalesce(any_of(pos), F.lit(False)).alias("any_pos_inf"),
        F.coalesce(any_of(neg), F.lit(False)).alias("any_neg_inf"),
        (F.least(*mins) if len(mins) > 1 else mins[0]).alias("min_value"),
        (F.greatest(*maxs) if len(maxs) > 1 else maxs[0]).alias("max_value"),
    ]


def feature_quality(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """(any_nan, any_pos_inf, any_neg_inf, min_value, max_value) over every
    feature cell. NULL counts as NaN for the flag; the range skips NaN and
    NULL and keeps infinities."""
    features = features if features is not None else feature_columns(df)
    return df.agg(*_quality_aggs(df, features))


def dataset_summary(df: DataFrame, key: str = KEY) -> DataFrame:
    """Size, feature and label counts and feature quality in one pass."""
    labels = label_columns(df)
    features = [c for c in df.columns if c != key and c not in labels]
    return df.agg(
        F.count(F.lit(1)).alias("total_samples"),
        F.lit(len(features)).cast("int").alias("n_features"),
        F.lit(len(labels)).cast("int").alias("n_labels"),
        *_quality_aggs(df, features),
    )


def profile(df: DataFrame, key: str = KEY, top_n: int = 20) -> dict[str, DataFrame]:
    """The profile of a table, as named DataFrames.

    Always ``shape``, ``missing`` and ``most_missing``. With label columns:
    ``prevalence``, ``common_labels``, ``rare_labels`` and ``cardinality``.
    Otherwise, with a ``class`` column: ``class_distribution`` and
    ``distinct_classes``.
    """
    out = {
        "shape": dataset_shape(df, key),
        "missing": missing_counts(df),
        "most_missing": most_missing(df, top_n),
    }
    labels = label_columns(df)
    if labels:
        out["prevalence"] = label_prevalence(df, labels)
        out["common_labels"] = common_labels(df, top_n, labels)
        out["rare_labels"] = rare_labels(df, top_n, labels)
        out["cardinality"] = label_cardinality(df, labels)
    elif CLASS_COLUMN in df.columns:
        out["class_distribution"] = class_distribution(df)
        out["distinct_classes"] = distinct_classes(df)
    return out

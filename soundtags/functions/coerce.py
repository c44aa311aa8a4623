"""Coercion of feature, vote and key columns.

All rules are column expressions, so they fuse into one projection with the
rest of a plan and stay inside whole-stage code generation. ANSI mode is on
in Spark 4, so every parse uses the ``try_`` form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from soundtags.schema import KEY, col

# A decimal literal with a Java type suffix ('1d', '2.5f'): Spark would read it
# as a number, a strict numeric parser does not.
_TYPED_LITERAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]\s*$"
# An integer literal, optionally signed and padded with blanks.
_INT_LITERAL = r"^\s*[+-]?\d+\s*$"


def _dtype(df: DataFrame, name: str):
    return df.schema[name].dataType


def feature_value(c: Column, dtype) -> Column:
    """A feature as a double: NULL, NaN and unparseable text become 0.0.

    Infinities stay. Text with a Java type suffix counts as unparseable.
    """
    if isinstance(dtype, StringType):
        parsed = F.when(c.rlike(_TYPED_LITERAL), F.lit(None)).otherwise(
            c.try_cast("double")
        )
    else:
        parsed = c.cast("double")
    return F.coalesce(F.nanvl(parsed, F.lit(0.0)), F.lit(0.0))


def coerce_features(df: DataFrame, features: list[str]) -> list[Column]:
    """One double expression per feature column, in the given order."""
    return [feature_value(col(f), _dtype(df, f)).alias(f) for f in features]


def feature_array(df: DataFrame, features: list[str]) -> Column:
    """The coerced features packed into one ``array<double>``."""
    return F.array(*[feature_value(col(f), _dtype(df, f)) for f in features])


def vote_value(c: Column, dtype) -> Column:
    """A vote as an int: NULL or anything but an integer literal becomes 0."""
    if isinstance(dtype, StringType):
        parsed = F.when(c.rlike(_INT_LITERAL), F.trim(c).try_cast("int"))
    elif isinstance(dtype, NumericType):
        parsed = c.cast("int") if not isinstance(dtype, (DoubleType, FloatType)) else F.when(
            ~F.isnan(c) & (c == F.floor(c)), c.try_cast("int")
        )
    else:
        parsed = c.try_cast("int")
    return F.coalesce(parsed, F.lit(0))


def coerce_labels(df: DataFrame, labels: list[str]) -> list[Column]:
    """One int expression per label column, in the given order."""
    return [vote_value(col(c), _dtype(df, c)).alias(c) for c in labels]


def presence_flag(c: Column, dtype) -> Column:
    """1 when the vote is above 0; -1, 0, NULL, NaN and text that is not a
    positive number give 0."""
    if isinstance(dtype, StringType):
        c = c.try_cast("double")
        dtype = DoubleType()
    cond = c > 0
    if isinstance(dtype, (DoubleType, FloatType)):
        cond = cond & ~F.isnan(c)
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def presence_flags(df: DataFrame, labels: list[str]) -> Column:
    """The presence flags of all label columns as one ``array<int>``."""
    return F.array(*[presence_flag(col(c), _dtype(df, c)) for c in labels])


def ensure_key(df: DataFrame, key: str = KEY) -> Column:
    """The clip key as a non-NULL string; '' when NULL or absent."""
    if key in df.columns:
        return F.coalesce(col(key).cast("string"), F.lit(""))
    return F.lit("")

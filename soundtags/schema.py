"""Column roles by name.

A clip table carries a key column, label columns whose names end in a fixed
suffix, and features: every other column, in table order. An optional
single-label ``class`` column is never a feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "audio_filename"
LABEL_SUFFIX = "_presence"
CLASS_COLUMN = "class"


def col(name: str) -> Column:
    """Reference a column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def label_columns(df: DataFrame, suffix: str = LABEL_SUFFIX) -> list[str]:
    """Names ending in ``suffix`` (case-sensitive), in table order."""
    return [c for c in df.columns if c.endswith(suffix)]


def feature_columns(
    df: DataFrame,
    key: str = KEY,
    suffix: str = LABEL_SUFFIX,
    exclude: tuple[str, ...] = (CLASS_COLUMN,),
) -> list[str]:
    """Every column that is not the key, a label or an excluded column."""
    return [
        c
        for c in df.columns
        if c != key and not c.endswith(suffix) and c not in exclude
    ]


def has_column(df: DataFrame, name: str) -> bool:
    return name in df.columns

"""Label lists stored as comma-joined strings, and label pairs.

Tokens are not trimmed or de-duplicated and case matters: a list is taken as
written. Pairs are built inside one row as an array, so a row with n labels
yields exactly the pairs with ``a < b`` instead of n² candidates to filter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAIR_SEPARATOR = " + "


def label_tokens(c: Column, sep: str = ",") -> Column:
    """Non-empty tokens of a comma-joined list; NULL gives an empty array."""
    parts = F.split(c, sep, -1)
    return F.coalesce(F.filter(parts, lambda x: x != F.lit("")), F.array().cast("array<string>"))


def label_pairs(labels: Column) -> Column:
    """Every pair of positions (i, j) with ``labels[i] < labels[j]`` in binary
    string order, named ``'a + b'``. Equal labels never pair; ``a,a,b`` gives
    ``a + b`` twice."""
    return F.flatten(
        F.transform(
            labels,
            lambda a: F.transform(
                F.filter(labels, lambda b: a < b),
                lambda b: F.concat(a, F.lit(PAIR_SEPARATOR), b),
            ),
        )
    )

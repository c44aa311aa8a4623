"""Decision rules over a ``scores`` array in vocabulary order.

The rules know nothing about the model: they take an ``array<double>`` column
and a label list, and run as array expressions in the JVM, one row at a time,
with no shuffle. Ties in score go to the earlier vocabulary label.

- ``top_k``: the k best labels, ignoring any threshold (batch scoring).
- ``above_threshold``: labels with score >= threshold, in vocabulary order.
- ``ranked``: labels with score >= threshold, best first, cut to k, with the
  count taken before the cut (request scoring).
- ``hard_labels``: 1 where the score is strictly above 0.5 (a forest's vote).
- ``label_decisions``: label -> (score >= cut, rounded score) (audio uploads).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONFIDENCE_DECIMALS = 4


def _lit_array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _entries(scores: Column, labels: list[str]) -> Column:
    """array<struct<neg:double, idx:int, label:string, score:double>>."""
    names = _lit_array(labels)
    return F.transform(
        scores,
        lambda s, i: F.struct(
            (-s).alias("neg"),
            i.alias("idx"),
            F.element_at(names, i + 1).alias("label"),
            s.alias("score"),
        ),
    )


def _best_first(entries: Column) -> Column:
    # Structs sort field by field: highest score first, then vocabulary order.
    return F.sort_array(entries, asc=True)


def top_k(scores: Column, labels: list[str], k: int | Column = 5) -> tuple[Column, Column]:
    """(top_labels array<string>, top_scores array<double>) of the k best."""
    k_col = k if isinstance(k, Column) else F.lit(int(k))
    best = F.slice(_best_first(_entries(scores, labels)), 1, k_col)
    return (
        F.transform(best, lambda e: e["label"]),
        F.transform(best, lambda e: e["score"]),
    )


def above_threshold(scores: Column, labels: list[str], threshold: float | Column = 0.2) -> Column:
    """Labels with score >= threshold, in vocabulary order."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    kept = F.filter(_entries(scores, labels), lambda e: e["score"] >= t)
    return F.transform(kept, lambda e: e["label"])


def ranked(
    scores: Column,
    labels: list[str],
    threshold: float | Column = 0.2,
    k: int | Column = 5,
    decimals: int | None = CONFIDENCE_DECIMALS,
) -> tuple[Column, Column]:
    """(predicted array<struct<label, confidence>>, predicted_count int).

    Labels at or above the threshold, best first, cut to the first k; the count
    is taken before the cut, so it may exceed k. A negative k gives NULL.
    ``decimals=None`` keeps the confidences unrounded.
    """
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    k_col = k if isinstance(k, Column) else F.lit(int(k))
    kept = _best_first(F.filter(_entries(scores, labels), lambda e: e["score"] >= t))

    def conf(e: Column) -> Column:
        return F.round(e["score"], decimals) if decimals is not None else e["score"]

    cut = F.slice(kept, 1, F.greatest(k_col, F.lit(0)))
    predicted = F.transform(
        cut, lambda e: F.struct(e["label"].alias("label"), conf(e).alias("confidence"))
    )
    valid = k_col >= 0
    return F.when(valid, predicted), F.when(valid, F.size(kept))


def hard_labels(scores: Column, cut: float = 0.5) -> Column:
    """``array<int>``: 1 where the score is strictly above ``cut``."""
    return F.transform(scores, lambda s: F.when(s > F.lit(cut), F.lit(1)).otherwise(F.lit(0)))


def label_decisions(
    scores: Column, labels: list[str], cut: float = 0.5, decimals: int = CONFIDENCE_DECIMALS
) -> Column:
    """``map<label, struct<prediction int, confidence double>>``: prediction 1
    when the score is at least ``cut``; confidence rounded to ``decimals``."""
    values = F.transform(
        scores,
        lambda s: F.struct(
            F.when(s >= F.lit(cut), F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
            F.round(s, decimals).alias("confidence"),
        ),
    )
    return F.map_from_arrays(_lit_array(labels), values)


def join_labels(labels: Column) -> Column:
    """Comma-joined labels, '' when none."""
    return F.coalesce(F.array_join(labels, ","), F.lit(""))


def join_scores(scores: Column, decimals: int = CONFIDENCE_DECIMALS) -> Column:
    """Comma-joined scores, each with exactly ``decimals`` decimals."""
    fmt = f"%.{decimals}f"
    return F.coalesce(
        F.array_join(F.transform(scores, lambda s: F.format_string(fmt, s)), ","), F.lit("")
    )

"""Annotator votes -> one consensus flag per clip and label.

Each annotation row votes on every label with 1 (present), 0 (absent), -1
(unsure or not asked) or NULL. Only a positive vote counts as "present"; the
other values stay in the denominator. A label is present by consensus when
strictly more than half of the clip's rows say so, so a tie gives 0.

The vote is one hash aggregation on the clip key with integer sums and a row
count. Partial aggregation runs before the shuffle, so only one small row per
clip and partition crosses the network, and busy sensors or annotators do not
skew it: a clip has a handful of rows at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundtags.functions.coerce import presence_flag, presence_flags
from soundtags.schema import KEY, col, label_columns


def binarize_votes(
    annotations: DataFrame, labels: list[str] | None = None, key: str = KEY
) -> DataFrame:
    """One row per annotation: key, ``annotator_id`` and ``present``, the
    label votes as 0/1 flags in table order."""
    labels = labels if labels is not None else label_columns(annotations)
    cols = [col(key)]
    if "annotator_id" in annotations.columns:
        cols.append(F.col("annotator_id"))
    return annotations.select(*cols, presence_flags(annotations, labels).alias("present"))


def vote_counts(
    annotations: DataFrame, labels: list[str] | None = None, key: str = KEY
) -> DataFrame:
    """Per clip: ``n_votes`` (rows, repeats included) and, per label, the
    number of positive votes under the label's own name. NULL keys give no
    row."""
    labels = labels if labels is not None else label_columns(annotations)
    dtypes = {f.name: f.dataType for f in annotations.schema.fields}
    return (
        annotations.where(col(key).isNotNull())
        .groupBy(col(key).alias(key))
        .agg(
            F.count(F.lit(1)).alias("n_votes"),
            *[F.sum(presence_flag(col(c), dtypes[c])).alias(c) for c in labels],
        )
    )


def majority_vote(
    annotations: DataFrame, labels: list[str] | None = None, key: str = KEY
) -> DataFrame:
    """Key plus one 0/1 consensus column per label, in table order."""
    labels = labels if labels is not None else label_columns(annotations)
    counts = vote_counts(annotations, labels, key)
    # mean > 0.5  <=>  2 * positives > rows, in exact integer arithmetic
    return counts.select(
        col(key),
        *[
            F.when(col(c) * 2 > F.col("n_votes"), F.lit(1)).otherwise(F.lit(0)).alias(c)
            for c in labels
        ],
    )


def vote_shares(
    annotations: DataFrame, labels: list[str] | None = None, key: str = KEY
) -> DataFrame:
    """Key plus ``scores``: per label, the share of the clip's rows that vote
    it present, in table order. It is the annotators' agreement on each label,
    the quantity the consensus thresholds at one half."""
    labels = labels if labels is not None else label_columns(annotations)
    counts = vote_counts(annotations, labels, key)
    return counts.select(
        col(key),
        F.array(*[col(c) / F.col("n_votes") for c in labels]).alias("scores"),
    )


def present_labels(consensus: DataFrame, labels: list[str]) -> F.Column:
    """The names of the labels a consensus row holds, in table order."""
    return F.filter(
        F.array(*[F.when(col(c) == 1, F.lit(c)) for c in labels]),
        lambda x: x.isNotNull(),
    )

"""Label reports: how many labels per clip, how often each label occurs, and
which labels occur together.

Two inputs carry labels:

- prediction tables, where each row lists its labels as a comma-joined
  string (``predicted_labels``) and their number (``predicted_count``);
- consensus tables, with one 0/1 column per label.

Prediction reports explode tokens and pairs inside the row and count them with
a partially aggregated ``groupBy``: each partition ships at most one row per
distinct item. Pairs of consensus labels are counted the same way; single labels
are column sums in one global aggregate, since the label set is the schema.

Every top-N report sorts by count descending and breaks ties by name in binary
order, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundtags.functions.tokens import label_pairs, label_tokens
from soundtags.schema import col

REPORT_COUNT_DISTRIBUTION = "predicted_count_distribution"
REPORT_TOP_LABELS = "top_labels"
REPORT_TOP_PAIRS = "top_pairs"
REPORT_NAMES = (REPORT_COUNT_DISTRIBUTION, REPORT_TOP_LABELS, REPORT_TOP_PAIRS)


def _check_range(name: str, value: int, lo: int, hi: int) -> int:
    if not isinstance(value, int) or isinstance(value, bool) or not lo <= value <= hi:
        raise ValueError(f"{name} must be an integer from {lo} to {hi}, got {value!r}")
    return value


def ranked_top(
    freq: DataFrame, name: str, n: int, count_col: str = "count", descending: bool = True
) -> DataFrame:
    """The first ``n`` rows by count (descending unless told otherwise), ties
    by ``name`` ascending, with ``rank`` 1, 2, ...

    The sort becomes a bounded top-n per partition (``TakeOrderedAndProject``);
    only the n survivors reach the single-partition rank window.
    """
    if n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    order = [F.desc(count_col) if descending else F.asc(count_col), F.asc(name)]
    top = freq.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *top.columns)


# ---------------------------------------------------------------- predictions


def explode_labels(predictions: DataFrame, column: str = "predicted_labels") -> DataFrame:
    """One row per non-empty token of each row's label list, with the key."""
    return predictions.select(
        F.col("audio_filename"), F.explode(label_tokens(col(column))).alias("label")
    )


def explode_pairs(predictions: DataFrame, column: str = "predicted_labels") -> DataFrame:
    """One row per co-occurring pair ``'a + b'`` (a < b) of each row."""
    return predictions.select(
        F.col("audio_filename"), F.explode(label_pairs(label_tokens(col(column)))).alias("pair")
    )


def count_distribution(predictions: DataFrame, column: str = "predicted_count") -> DataFrame:
    """Rows per label count (read as an integer), ascending; gaps absent."""
    return (
        predictions.groupBy(col(column).try_cast("int").alias("predicted_count"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("predicted_count")
    )


def cap_distribution(distribution: DataFrame, max_count: int = 30) -> DataFrame:
    """Keep label counts up to ``max_count`` (0 to 200), ascending."""
    _check_range("max_count", max_count, 0, 200)
    return distribution.where(F.col("predicted_count") <= max_count).orderBy("predicted_count")


def label_frequency(predictions: DataFrame, column: str = "predicted_labels") -> DataFrame:
    """Occurrences of each predicted label."""
    return explode_labels(predictions, column).groupBy("label").agg(
        F.count(F.lit(1)).alias("count")
    )


def pair_frequency(predictions: DataFrame, column: str = "predicted_labels") -> DataFrame:
    """Occurrences of each co-occurring label pair."""
    return explode_pairs(predictions, column).groupBy("pair").agg(
        F.count(F.lit(1)).alias("count")
    )


def top_labels(predictions: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` (1 to 100) most frequent predicted labels, ranked."""
    _check_range("limit", limit, 1, 100)
    return ranked_top(label_frequency(predictions), "label", limit)


def top_pairs(predictions: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` (1 to 100) most frequent co-occurring pairs, ranked."""
    _check_range("limit", limit, 1, 100)
    return ranked_top(pair_frequency(predictions), "pair", limit)


def dashboard_reports(
    predictions: DataFrame,
    labels_column: str = "predicted_labels",
    count_column: str = "predicted_count",
) -> DataFrame:
    """The three dashboard reports as one ``(report, item, count)`` table.

    Each row emits its count value, its tokens and its pairs as tagged items,
    and a single aggregation counts them all: one scan and one shuffle instead
    of three.
    """
    tokens = label_tokens(col(labels_column))

    def tagged(report: str, items):
        return F.transform(items, lambda x: F.struct(F.lit(report).alias("report"), x.alias("item")))

    count_item = F.array(col(count_column).try_cast("int").cast("string"))
    items = F.concat(
        tagged(REPORT_COUNT_DISTRIBUTION, count_item),
        tagged(REPORT_TOP_LABELS, tokens),
        tagged(REPORT_TOP_PAIRS, label_pairs(tokens)),
    )
    return (
        predictions.select(F.inline(items))
        .groupBy("report", "item")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def write_reports(reports: DataFrame, out_dir: str) -> dict[str, str]:
    """Write each report as one sorted header CSV file in its own folder.

    The aggregated reports are small (one row per distinct count, label and
    pair), so they are persisted once and gathered into one file each.
    """
    from soundtags.sources.tables import write_csv

    reports = reports.persist()
    paths = {}
    try:
        for name in REPORT_NAMES:
            part = reports.where(F.col("report") == name)
            if name == REPORT_COUNT_DISTRIBUTION:
                out = part.select(
                    F.col("item").cast("int").alias("predicted_count"), "count"
                ).orderBy("predicted_count")
            else:
                key = "label" if name == REPORT_TOP_LABELS else "pair"
                out = part.select(F.col("item").alias(key), "count").orderBy(
                    F.desc("count"), F.asc(key)
                )
            path = f"{out_dir.rstrip('/')}/{name}"
            write_csv(out, path, single_file=True)
            paths[name] = path
    finally:
        reports.unpersist()
    return paths


# ------------------------------------------------------------------ consensus


def flag_frequency(flags: DataFrame, labels: list[str]) -> DataFrame:
    """(label, count): rows with flag 1 per label, labels with none absent."""
    sums = flags.agg(*[F.sum(F.when(col(c) == 1, 1).otherwise(0)).alias(f"s{i}") for i, c in enumerate(labels)])
    rows = F.array(
        *[F.struct(F.lit(c).alias("label"), F.col(f"s{i}").cast("long").alias("count")) for i, c in enumerate(labels)]
    )
    return sums.select(F.inline(rows)).where(F.col("count") > 0)


def flag_count_distribution(flags: DataFrame, labels: list[str]) -> DataFrame:
    """(n_labels, count): rows per number of flags set."""
    n = F.lit(0)
    for c in labels:
        n = n + F.when(col(c) == 1, 1).otherwise(0)
    return flags.groupBy(n.cast("int").alias("n_labels")).agg(F.count(F.lit(1)).alias("count"))


def flag_pair_frequency(flags: DataFrame, labels: list[str]) -> DataFrame:
    """(pair, count): rows holding both labels of each pair, pairs with none
    absent. Each row gives only the pairs it holds, which are counted before
    they are exchanged, so a wide vocabulary costs nothing by itself."""
    held = F.array_compact(F.array(*[F.when(col(c) == 1, F.lit(c)) for c in labels]).cast("array<string>"))
    pairs = flags.select(F.explode(label_pairs(held)).alias("pair"))
    return pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("count"))

"""Multi-label and single-label evaluation from confusion counts.

Multi-label input: one row per evaluated sample with ``truth`` and ``pred``,
two ``array<int>`` of 0/1 flags in label order. A single global aggregate
collects, per label, true positives, false positives and false negatives,
plus the per-sample precision, recall and F1 sums; every metric is then
arithmetic on that one row. Any 0/0 counts as 0.

Single-label input: ``label`` and ``prediction`` strings; the confusion is a
``groupBy(label, prediction)`` count, one row per occurring pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion(df: DataFrame, n_labels: int, truth: str = "truth", pred: str = "pred") -> DataFrame:
    """One row: n_rows, and tp, fp, fn as ``array<long>`` in label order, and
    the sums of per-sample precision, recall and F1."""
    t, p = F.col(truth), F.col(pred)

    def flag(c: Column, i: int) -> Column:
        return F.coalesce(c[i], F.lit(0)) == 1

    tp = [F.sum(F.when(flag(t, i) & flag(p, i), 1).otherwise(0)).cast("long") for i in range(n_labels)]
    fp = [F.sum(F.when(~flag(t, i) & flag(p, i), 1).otherwise(0)).cast("long") for i in range(n_labels)]
    fn = [F.sum(F.when(flag(t, i) & ~flag(p, i), 1).otherwise(0)).cast("long") for i in range(n_labels)]

    def count_true(c: Column) -> Column:
        return F.aggregate(c, F.lit(0), lambda acc, x: acc + F.when(x == 1, 1).otherwise(0))

    both = F.aggregate(
        F.arrays_zip(t.alias("t"), p.alias("p")),
        F.lit(0),
        lambda acc, x: acc + F.when((x["t"] == 1) & (x["p"] == 1), 1).otherwise(0),
    )
    n_t, n_p = count_true(t), count_true(p)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array(*tp).alias("tp") if n_labels else F.array().cast("array<long>").alias("tp"),
        F.array(*fp).alias("fp") if n_labels else F.array().cast("array<long>").alias("fp"),
        F.array(*fn).alias("fn") if n_labels else F.array().cast("array<long>").alias("fn"),
        F.coalesce(F.sum(_ratio(both, n_p)), F.lit(0.0)).alias("sample_precision"),
        F.coalesce(F.sum(_ratio(both, n_t)), F.lit(0.0)).alias("sample_recall"),
        F.coalesce(F.sum(_ratio(2 * both, n_t + n_p)), F.lit(0.0)).alias("sample_f1"),
    )


def _total(arr: str) -> Column:
    return F.aggregate(F.col(arr), F.lit(0).cast("long"), lambda a, x: a + x)


def _label_f1(i: int) -> Column:
    tp, fp, fn = F.col("tp")[i], F.col("fp")[i], F.col("fn")[i]
    return _ratio(2 * tp, 2 * tp + fp + fn)


def hamming_loss(counts: DataFrame, n_labels: int) -> Column:
    """Wrong cells / (rows x labels); NULL when there are no cells."""
    wrong = _total("fp") + _total("fn")
    cells = F.col("n_rows") * F.lit(n_labels)
    return F.when(cells == 0, F.lit(None).cast("double")).otherwise(wrong.cast("double") / cells)


def micro_f1(counts: DataFrame) -> Column:
    tp, fp, fn = _total("tp"), _total("fp"), _total("fn")
    return _ratio(2 * tp, 2 * tp + fp + fn)


def macro_f1(counts: DataFrame, n_labels: int) -> Column:
    if n_labels == 0:
        return F.lit(0.0)
    total = F.lit(0.0)
    for i in range(n_labels):
        total = total + _label_f1(i)
    return total / F.lit(float(n_labels))


def summary(counts: DataFrame, n_labels: int) -> DataFrame:
    """(n_rows, hamming_loss, micro_f1, macro_f1) from confusion counts."""
    return counts.select(
        F.col("n_rows"),
        hamming_loss(counts, n_labels).alias("hamming_loss"),
        micro_f1(counts).alias("micro_f1"),
        macro_f1(counts, n_labels).alias("macro_f1"),
    )


def label_report(counts: DataFrame, labels: list[str]) -> DataFrame:
    """(name, precision, recall, f1, support): one row per label, then
    'micro avg', 'macro avg', 'weighted avg' and 'samples avg'. Every average
    row carries the total support."""
    n = len(labels)
    rows = []
    for i, name in enumerate(labels):
        tp, fp, fn = F.col("tp")[i], F.col("fp")[i], F.col("fn")[i]
        rows.append(
            F.struct(
                F.lit(name).alias("name"),
                _ratio(tp, tp + fp).alias("precision"),
                _ratio(tp, tp + fn).alias("recall"),
                _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
                (tp + fn).cast("long").alias("support"),
            )
        )
    per_label = counts.select(F.col("*"), F.array(*rows).alias("per_label")) if rows else counts.select(
        F.col("*"), F.array().cast("array<struct<name:string,precision:double,recall:double,f1:double,support:bigint>>").alias("per_label")
    )
    tp, fp, fn = _total("tp"), _total("fp"), _total("fn")
    support = tp + fn

    def mean(field: str) -> Column:
        s = F.aggregate(F.col("per_label"), F.lit(0.0), lambda a, x: a + x[field])
        return s / F.lit(float(n)) if n else F.lit(0.0)

    def weighted(field: str) -> Column:
        s = F.aggregate(
            F.col("per_label"), F.lit(0.0), lambda a, x: a + x[field] * x["support"].cast("double")
        )
        return _ratio(s, support)

    averages = F.array(
        F.struct(
            F.lit("micro avg").alias("name"),
            _ratio(tp, tp + fp).alias("precision"),
            _ratio(tp, tp + fn).alias("recall"),
            _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
            support.cast("long").alias("support"),
        ),
        F.struct(
            F.lit("macro avg").alias("name"),
            mean("precision").alias("precision"),
            mean("recall").alias("recall"),
            mean("f1").alias("f1"),
            support.cast("long").alias("support"),
        ),
        F.struct(
            F.lit("weighted avg").alias("name"),
            weighted("precision").alias("precision"),
            weighted("recall").alias("recall"),
            weighted("f1").alias("f1"),
            support.cast("long").alias("support"),
        ),
        F.struct(
            F.lit("samples avg").alias("name"),
            _ratio(F.col("sample_precision"), F.col("n_rows")).alias("precision"),
            _ratio(F.col("sample_recall"), F.col("n_rows")).alias("recall"),
            _ratio(F.col("sample_f1"), F.col("n_rows")).alias("f1"),
            support.cast("long").alias("support"),
        ),
    )
    return per_label.select(F.inline(F.concat(F.col("per_label"), averages)))


# ---------------------------------------------------------------- single label


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> Column:
    return F.avg(F.when(F.col(label) == F.col(prediction), 1.0).otherwise(0.0))


def class_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(name, precision, recall, f1, support) per class occurring in truth or
    predictions, then 'accuracy' (f1 holds it; precision and recall NULL;
    support = rows), 'macro avg' and 'weighted avg'.

    The confusion pairs are counted with one partially aggregated groupBy;
    marginals and averages are computed on that small table.
    """
    pairs = df.groupBy(F.col(label).alias("t"), F.col(prediction).alias("p")).agg(
        F.count(F.lit(1)).alias("n")
    )
    by_truth = pairs.groupBy(F.col("t").alias("name")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("t") == F.col("p"), F.col("n")).otherwise(0)).alias("tp")
    )
    by_pred = pairs.groupBy(F.col("p").alias("name")).agg(F.sum("n").alias("predicted"))
    per_class = (
        by_truth.join(by_pred, on="name", how="full_outer")
        .select(
            "name",
            F.coalesce("support", F.lit(0)).cast("long").alias("support"),
            F.coalesce("tp", F.lit(0)).cast("long").alias("tp"),
            F.coalesce("predicted", F.lit(0)).cast("long").alias("predicted"),
        )
        .select(
            "name",
            _ratio(F.col("tp"), F.col("predicted")).alias("precision"),
            _ratio(F.col("tp"), F.col("support")).alias("recall"),
            _ratio(2 * F.col("tp"), F.col("support") + F.col("predicted")).alias("f1"),
            "support",
            "tp",
        )
    )
    totals = per_class.agg(
        F.sum("support").cast("long").alias("rows"),
        F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    avg_rows = totals.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("accuracy").alias("name"),
                    F.lit(None).cast("double").alias("precision"),
                    F.lit(None).cast("double").alias("recall"),
                    _ratio(F.col("tp"), F.col("rows")).alias("f1"),
                    F.col("rows").alias("support"),
                ),
                F.struct(
                    F.lit("macro avg").alias("name"),
                    F.coalesce("mp", F.lit(0.0)).alias("precision"),
                    F.coalesce("mr", F.lit(0.0)).alias("recall"),
                    F.coalesce("mf", F.lit(0.0)).alias("f1"),
                    F.col("rows").alias("support"),
                ),
                F.struct(
                    F.lit("weighted avg").alias("name"),
                    _ratio(F.col("wp"), F.col("rows")).alias("precision"),
                    _ratio(F.col("wr"), F.col("rows")).alias("recall"),
                    _ratio(F.col("wf"), F.col("rows")).alias("f1"),
                    F.col("rows").alias("support"),
                ),
            )
        )
    ).select("name", "precision", "recall", "f1", F.coalesce("support", F.lit(0)).cast("long").alias("support"))
    return per_class.select("name", "precision", "recall", "f1", "support").unionByName(avg_rows)

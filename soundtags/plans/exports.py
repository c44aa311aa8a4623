"""The whole training path on header CSV exports.

A folder holds ``clip_features.csv`` and ``annotations.csv``. The job cleans and
profiles them, fits both kinds of model and reports how well each sound and each
class is recognised on clips kept out of training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtags.operators import dataset, metrics, profile
from soundtags.operators import model as forest
from soundtags.plans import training
from soundtags.plans.clean import clean_table
from soundtags.schema import KEY, col, feature_columns, label_columns
from soundtags.sources import model_store
from soundtags.sources.tables import read_csv, write_csv

REPORT = "model string, label string, positives long, f1 double"


def target_column(df: DataFrame, name: str | None = None) -> str:
    """The column that a single-class model predicts: the last one, unless named."""
    if name is not None and name not in df.columns:
        raise ValueError(f"there is no column {name}")
    return name or df.columns[-1]


def _filled(df: DataFrame, *names: str) -> DataFrame:
    """Empty texts in some columns read as missing."""
    return df.withColumns({n: F.when(col(n) != "", col(n)) for n in names if n in df.columns})


def train_models_from_csv(
    spark: SparkSession,
    folder: str,
    out_path: str,
    target: str | None = None,
    num_trees: int = training.NUM_TREES,
    baseline_trees: int = training.BASELINE_TREES,
) -> DataFrame:
    """(model, label, positives, f1): a row for every label of the model
    ``multilabel`` and every class of ``baseline``.

    ``positives`` counts usable rows with the label or class on both sides of the
    hold-out; F1 is measured on its test side. Below ``out_path`` lie the clean
    table (``clean``), its profile (``profile``, ``missing`` and ``labels``) and
    both models (``multilabel`` and ``baseline``).
    """
    features = read_csv(spark, f"{folder}/clip_features.csv", infer=True)
    target = target_column(features, target)
    features = _filled(features, KEY, target)
    annotations = _filled(read_csv(spark, f"{folder}/annotations.csv", infer=True), KEY)

    write_csv(clean_table(features.drop(target), annotations), f"{out_path}/clean")
    clean = read_csv(spark, f"{out_path}/clean", infer=True)
    write_csv(profile.dataset_summary(clean), f"{out_path}/profile", single_file=True)
    write_csv(profile.missing_counts(clean), f"{out_path}/missing", single_file=True)
    write_csv(profile.label_prevalence(clean), f"{out_path}/labels", single_file=True)
    rows = _label_quality(spark, clean, f"{out_path}/multilabel", num_trees)
    rows += _class_quality(spark, features, target, f"{out_path}/baseline", baseline_trees)
    return spark.createDataFrame(rows, REPORT)


def _sides(df: DataFrame, features: list[str]) -> DataFrame:
    return dataset.holdout_split(forest.finite_rows(df, features), training.TEST_SIZE, training.SEED, features=features).persist()


def _label_quality(spark: SparkSession, clean: DataFrame, path: str, trees: int) -> list[tuple]:
    labels = label_columns(clean)
    features = [c for c in clean.columns if c != KEY and c not in labels]
    rows = _sides(clean, features)
    try:
        model = forest.train_multilabel(rows.where(F.col("side") == dataset.TRAIN), labels, features, trees, training.MAX_DEPTH, training.SEED)
        model_store.save_model(spark, model, path)
        positives = rows.agg(*[F.count_if(col(c) == 1).alias(f"p{i}") for i, c in enumerate(labels)]).first()
        report = metrics.label_report(training.evaluate(model, rows.where(F.col("side") == dataset.TEST)), labels)
        f1 = {r["name"]: r.f1 for r in report.collect()}  # one row for each label, and the averages
    finally:
        rows.unpersist()
    return [("multilabel", c, positives[i], f1[c]) for i, c in enumerate(labels)]


def _class_quality(spark: SparkSession, features: DataFrame, target: str, path: str, trees: int) -> list[tuple]:
    names = [c for c in feature_columns(features) if c != target]
    rows = _sides(features.where(col(target).isNotNull()), names)
    try:
        model = forest.train_single_label(rows.where(F.col("side") == dataset.TRAIN), target, names, trees, 30, training.SEED)
        model_store.save_single_label(spark, model, path)
        decided = forest.predict_class(model, rows.where(F.col("side") == dataset.TEST))
        pairs = decided.groupBy(col(target).alias("truth"), F.col("predicted_class").alias("found")).count().collect()
        counts = rows.groupBy(col(target).alias("name")).count().collect()  # a row for each class
    finally:
        rows.unpersist()
    f1 = {}
    for name in (r["name"] for r in counts):
        right = sum(p["count"] for p in pairs if p.truth == p.found == name)
        either = sum(p["count"] * ((p.truth == name) + (p.found == name)) for p in pairs)
        f1[name] = 2 * right / either if either else 0.0
    return [("baseline", str(r["name"]), r["count"], f1[r["name"]]) for r in counts]

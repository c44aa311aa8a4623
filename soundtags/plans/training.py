"""Training, evaluating, saving and applying the forests.

``train_multilabel_model`` builds the clean table, drops rows with a missing
or non-finite feature, splits 80/20 by a hash of the clip key, fits one
forest per label on the training side, evaluates on the test side and saves
the model with its label and feature names.

The scoring jobs (``score_clips``, ``batch_predict``, ``predict_hard_labels``
and the request and upload paths) apply the saved model. Within one Spark
application a folder's model is trained once and then reused from the shared
folder.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtags.functions import decide
from soundtags.functions.coerce import ensure_key
from soundtags.operators import dataset, metrics
from soundtags.operators import model as forest
from soundtags.operators import reports
from soundtags.plans.clean import clean_rows
from soundtags.schema import CLASS_COLUMN, KEY, col, feature_columns, label_columns
from soundtags.session import fresh_path, shared_path
from soundtags.sources import model_store
from soundtags.sources.tables import read_csv, read_table, write_csv

NUM_TREES = 150
MAX_DEPTH = 20
BASELINE_TREES = 100
SEED = 42
TEST_SIZE = 0.2
THRESHOLD = 0.2
TOP_K = 5

_LOCK = threading.Lock()
_MODELS: dict[tuple[str, str], str] = {}
# Loaded models by path: loading hundreds of trees costs more than scoring.
_LOADED: dict[tuple[str, str], object] = {}


def slot(folder: str, kind: str) -> str:
    digest = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{kind}-v3-{digest}"


# ------------------------------------------------------------- multi-label


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table without rows holding a missing or non-finite feature,
    with its hold-out ``side``."""
    clean = clean_rows(spark, folder)
    feats = [c for c in clean.columns if c != KEY and c not in label_columns(clean)]
    usable = forest.finite_rows(clean, feats)
    return dataset.holdout_split(usable, TEST_SIZE, SEED, features=feats)


def evaluate(model: forest.MultiLabelModel, rows: DataFrame) -> DataFrame:
    """Confusion counts of the model's hard decisions (probability > 0.5)
    against the rows' own label columns."""
    scored = forest.score(model, rows)
    decided = scored.select(
        F.array(*[col(c).cast("int") for c in model.labels]).alias("truth"),
        decide.hard_labels(F.col("scores")).alias("pred"),
    )
    return metrics.confusion(decided, len(model.labels))


def train_multilabel_model(
    spark: SparkSession,
    folder: str,
    model_path: str | None = None,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> DataFrame:
    """Train, evaluate and save; one row of (n_train, n_test, hamming_loss,
    micro_f1, macro_f1)."""
    table = training_table(spark, folder).persist()
    try:
        labels = label_columns(table)
        feats = [c for c in table.columns if c not in (KEY, "side") and c not in labels]
        train = table.where(F.col("side") == dataset.TRAIN)
        test = table.where(F.col("side") == dataset.TEST)
        model = forest.train_multilabel(train, labels, feats, num_trees, max_depth, seed)
        path = model_path or shared_path(spark, "models", slot(folder, "multilabel"))
        model_store.save_model(spark, model, path)
        with _LOCK:
            _MODELS[(spark.sparkContext.applicationId, folder)] = path
            _LOADED[(spark.sparkContext.applicationId, path)] = model
        counts = evaluate(model, test)
        n_train = train.count()
        result = metrics.summary(counts, len(labels)).select(
            F.lit(n_train).cast("long").alias("n_train"),
            F.col("n_rows").cast("long").alias("n_test"),
            "hamming_loss",
            "micro_f1",
            "macro_f1",
        )
        return spark.createDataFrame(result.collect(), result.schema)
    finally:
        table.unpersist()


def multilabel_model_path(spark: SparkSession, folder: str) -> str:
    """The folder's saved multi-label model, trained on first use."""
    key = (spark.sparkContext.applicationId, folder)
    with _LOCK:
        if key in _MODELS:
            return _MODELS[key]
    path = shared_path(spark, "models", slot(folder, "multilabel"))
    try:
        model = model_store.load_model(spark, path)
        with _LOCK:
            _LOADED[(spark.sparkContext.applicationId, path)] = model
    except FileNotFoundError:
        train_multilabel_model(spark, folder, path)
    with _LOCK:
        _MODELS[key] = path
    return path


def saved_multilabel_model(spark: SparkSession, folder: str) -> forest.MultiLabelModel:
    """The folder's saved multi-label model, loaded once per application."""
    path = multilabel_model_path(spark, folder)
    with _LOCK:
        if (spark.sparkContext.applicationId, path) in _LOADED:
            return _LOADED[(spark.sparkContext.applicationId, path)]
    model = model_store.load_model(spark, path)
    with _LOCK:
        _LOADED[(spark.sparkContext.applicationId, path)] = model
    return model


def score_clips(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature row: the key as stored and ``scores``, the probability of
    each label in vocabulary order."""
    model = saved_multilabel_model(spark, folder)
    feats = read_table(spark, folder, "clip_features")
    return forest.score(model, feats).select(col(KEY), "scores")


def predict_hard_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature row: 1 for each label scoring strictly above 0.5."""
    model = saved_multilabel_model(spark, folder)
    feats = read_table(spark, folder, "clip_features")
    return forest.score(model, feats).select(col(KEY), decide.hard_labels(F.col("scores")).alias("predicted"))


def prediction_table(model: forest.MultiLabelModel, df: DataFrame, threshold: float = THRESHOLD, top_k: int = TOP_K) -> DataFrame:
    """The five-column prediction table, one row per input row: key ('' for
    NULL), top-k labels and 4-decimal scores (ignoring the threshold), labels
    at or above the threshold in vocabulary order, and their count."""
    if top_k < 0:
        raise ValueError(f"top_k must not be negative, got {top_k}")
    scored = forest.score(model, df.select(ensure_key(df).alias("_key"), *[col(c) for c in model.features if c in df.columns]))
    names, scores = decide.top_k(F.col("scores"), model.labels, top_k)
    kept = decide.above_threshold(F.col("scores"), model.labels, threshold)
    return scored.select(
        F.col("_key").alias(KEY),
        decide.join_labels(names).alias("top_labels"),
        decide.join_scores(scores).alias("top_scores"),
        decide.join_labels(kept).alias("predicted_labels"),
        F.size(kept).cast("int").alias("predicted_count"),
    )


def run_batch_predict(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    labels_path: str | None = None,
    threshold: float = THRESHOLD,
    top_k: int = TOP_K,
) -> str:
    """The batch scoring job: read header CSV as strings, score with the
    saved model (labels from ``labels_path`` if given), write the prediction
    table as header CSV, overwriting."""
    model = model_store.load_model(spark, model_path, labels_path)
    if any("," in name for name in model.labels):
        raise ValueError("label names must not contain commas in a comma-joined list")
    df = read_csv(spark, input_path)
    missing = [c for c in model.features if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks model features: {missing[:5]}")
    write_csv(prediction_table(model, df, threshold, top_k), output_path)
    return output_path


def batch_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Score every archived feature row and write the prediction table.

    The feature table goes through the same path as a CSV input: written as
    header CSV, read back as strings, scored, written as CSV; the result is
    the written prediction table.
    """
    model_path = multilabel_model_path(spark, folder)
    base = fresh_path(spark, "batch_predict")
    src = f"{base}/input"
    out = f"{base}/predictions"
    write_csv(read_table(spark, folder, "clip_features"), src)
    run_batch_predict(spark, src, model_path, out)
    return read_csv(spark, out).select(
        F.coalesce(col(KEY), F.lit("")).alias(KEY),
        F.coalesce(col("top_labels"), F.lit("")).alias("top_labels"),
        F.coalesce(col("top_scores"), F.lit("")).alias("top_scores"),
        F.coalesce(col("predicted_labels"), F.lit("")).alias("predicted_labels"),
        col("predicted_count").cast("int").alias("predicted_count"),
    )


def score_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score all feature rows and build the three dashboard reports from
    those fresh predictions in one plan, writing one file per report."""
    from soundtags.plans.predictions import write_and_read_reports

    model = saved_multilabel_model(spark, folder)
    preds = prediction_table(model, read_table(spark, folder, "clip_features"))
    return write_and_read_reports(spark, reports.dashboard_reports(preds), fresh_path(spark, "dashboard"))


def save_load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save the trained model, load it back, and compare the scores of both over
    every feature row: (labels, n_features, max_score_difference). The original
    keeps the trees it had before, so a copy that differs shows."""
    original = saved_multilabel_model(spark, folder)
    path = fresh_path(spark, "models", "copy")
    model_store.save_model(spark, original, path)
    restored = model_store.load_model(spark, path)
    feats = read_table(spark, folder, "clip_features")
    scored = forest.score(original, feats).withColumnRenamed("scores", "a")
    both = forest.score(restored, scored).withColumnRenamed("scores", "b")
    diff = both.agg(
        F.coalesce(
            F.max(F.array_max(F.zip_with("a", "b", lambda x, y: F.abs(x - y)))), F.lit(0.0)
        ).alias("max_score_difference")
    )
    return diff.select(
        F.array(*[F.lit(c) for c in restored.labels]).alias("labels"),
        F.lit(len(restored.features)).cast("int").alias("n_features"),
        "max_score_difference",
    )


# ------------------------------------------------------------- single label


def baseline_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """Feature rows with a class and finite features, with their side."""
    df = read_table(spark, folder, "clip_features")
    feats = feature_columns(df)
    usable = forest.finite_rows(df.where(col(CLASS_COLUMN).isNotNull()), feats)
    return dataset.holdout_split(usable, TEST_SIZE, SEED, features=feats), feats


def _baseline(spark: SparkSession, folder: str):
    rows, feats = baseline_rows(spark, folder)
    rows = rows.persist()
    train = rows.where(F.col("side") == dataset.TRAIN)
    test = rows.where(F.col("side") == dataset.TEST)
    model = forest.train_single_label(train, CLASS_COLUMN, feats, BASELINE_TREES, 30, SEED)
    return rows, train, test, model


def single_label_model_path(spark: SparkSession, folder: str) -> str:
    key = (spark.sparkContext.applicationId, "single:" + folder)
    with _LOCK:
        if key in _MODELS:
            return _MODELS[key]
    path = shared_path(spark, "models", slot(folder, "single"))
    try:
        model = model_store.load_single_label(spark, path)
    except FileNotFoundError:
        rows, _, _, model = _baseline(spark, folder)
        model_store.save_single_label(spark, model, path)
        rows.unpersist()
    with _LOCK:
        _LOADED[(spark.sparkContext.applicationId, path)] = model
    with _LOCK:
        _MODELS[key] = path
    return path


def train_baseline_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train the single-label forest, save it with its class names, and
    report (n_train, n_test, n_classes, accuracy) on the hold-out rows. The
    report by class is written beside the model, in ``report``."""
    rows, train, test, model = _baseline(spark, folder)
    try:
        path = shared_path(spark, "models", slot(folder, "single"))
        model_store.save_single_label(spark, model, path)
        with _LOCK:
            _MODELS[(spark.sparkContext.applicationId, "single:" + folder)] = path
            _LOADED[(spark.sparkContext.applicationId, path)] = model
        decided = forest.predict_class(model, test)
        write_csv(metrics.class_report(decided, CLASS_COLUMN, "predicted_class"), f"{path}/report", single_file=True)
        train_stats = train.agg(
            F.count(F.lit(1)).alias("n_train"), F.count_distinct(col(CLASS_COLUMN)).alias("n_classes")
        ).collect()[0]
        test_stats = decided.agg(
            F.count(F.lit(1)).alias("n_test"),
            metrics.accuracy(decided, CLASS_COLUMN, "predicted_class").alias("accuracy"),
        ).collect()[0]
        schema = "n_train bigint, n_test bigint, n_classes bigint, accuracy double"
        row = (
            int(train_stats.n_train),
            int(test_stats.n_test),
            int(train_stats.n_classes),
            float(test_stats.accuracy) if test_stats.accuracy is not None else 0.0,
        )
        return spark.createDataFrame([row], schema)
    finally:
        rows.unpersist()


def saved_single_label_model(spark: SparkSession, folder: str) -> forest.SingleLabelModel:
    path = single_label_model_path(spark, folder)
    with _LOCK:
        if (spark.sparkContext.applicationId, path) in _LOADED:
            return _LOADED[(spark.sparkContext.applicationId, path)]
    model = model_store.load_single_label(spark, path)
    with _LOCK:
        _LOADED[(spark.sparkContext.applicationId, path)] = model
    return model


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the single-label
    forest on its hold-out rows, with accuracy, macro and weighted rows."""
    model = saved_single_label_model(spark, folder)
    rows, _ = baseline_rows(spark, folder)
    decided = forest.predict_class(model, rows.where(F.col("side") == dataset.TEST))
    return metrics.class_report(decided, CLASS_COLUMN, "predicted_class")


def predict_single_class(spark: SparkSession, folder: str) -> DataFrame:
    """One class per archived feature row (NULL and NaN features as 0)."""
    model = saved_single_label_model(spark, folder)
    feats = read_table(spark, folder, "clip_features")
    return forest.predict_class(model, feats).select(col(KEY), "predicted_class")

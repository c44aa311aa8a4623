"""Forests on rows built here: learnable labels are learned, constant labels
score their constant, and a saved model scores exactly as the original."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from soundtags.functions import decide
from soundtags.operators import forest_arrays, metrics
from soundtags.operators import model as forest
from soundtags.operators.requests import score_requests
from soundtags.session import fresh_path
from soundtags.sources import model_store
from soundtags.streaming.jobs import label_counts_of

FEATS = [f"mfcc_{i}" for i in range(4)]
LABELS = ["p_presence", "q_presence", "never_presence", "always_presence"]


@pytest.fixture(scope="module")
def learnable(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(600, 4))
    rows = []
    for i, v in enumerate(x):
        rows.append(
            (f"clip_{i}.wav", *[float(a) for a in v], int(v[0] > 0), int(v[1] + v[2] > 0), 0, 1)
        )
    schema = "audio_filename string, " + ", ".join(f"{c} double" for c in FEATS) + ", " + ", ".join(f"{c} int" for c in LABELS)
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def fitted(learnable):
    train = learnable.where(F.substring("audio_filename", -5, 1) != "7")
    return forest.train_multilabel(train, LABELS, FEATS, num_trees=10, max_depth=5, seed=42)


def test_learns_and_handles_constant_labels(learnable, fitted):
    test = learnable.where(F.substring("audio_filename", -5, 1) == "7")
    scored = forest.score(fitted, test)
    rows = scored.select("scores").collect()
    assert all(r.scores[2] == 0.0 and r.scores[3] == 1.0 for r in rows)
    decided = scored.select(
        F.array(*[F.col(c) for c in LABELS]).alias("truth"), decide.hard_labels(F.col("scores")).alias("pred")
    )
    s = metrics.summary(metrics.confusion(decided, len(LABELS)), len(LABELS)).collect()[0]
    assert s.hamming_loss < 0.15 and s.micro_f1 > 0.8


def test_save_load_scores_identically(spark, learnable, fitted):
    path = fresh_path(spark, "test-models")
    model_store.save_model(spark, fitted, path)
    back = model_store.load_model(spark, path)
    assert back.labels == LABELS and back.features == FEATS
    a = forest.score(fitted, learnable).select("audio_filename", F.col("scores").alias("a"))
    b = forest.score(back, learnable).select("audio_filename", F.col("scores").alias("b"))
    diff = a.join(b, "audio_filename").select(F.max(F.array_max(F.zip_with("a", "b", lambda x, y: F.abs(x - y))))).collect()[0][0]
    assert diff == 0.0


def test_missing_model_and_empty_labels_fail(spark, fitted):
    with pytest.raises(FileNotFoundError):
        model_store.load_model(spark, fresh_path(spark, "nothing-here"))
    path = fresh_path(spark, "test-models")
    model_store.save_model(spark, fitted, path)
    empty = fresh_path(spark, "empty-labels")
    spark.createDataFrame([("  ",)], "value string").write.text(empty)
    with pytest.raises(ValueError):
        model_store.load_model(spark, path, labels_path=empty)


def test_requests_use_their_own_threshold_and_k(spark, fitted):
    rows = [
        (1, [2.0, 0.0, 0.0, 0.0], 0.2, 1),
        (2, [2.0, 0.0, 0.0, 0.0], 0.0, 10),
        (3, [2.0, 0.0, 0.0], None, None),
        (4, [float("nan"), 0.0, 0.0, 0.0], None, None),
        (5, None, None, None),
    ]
    df = spark.createDataFrame(rows, "request_id long, mfcc array<double>, threshold double, top_k int")
    out = {r.request_id: r for r in score_requests(fitted, df).collect()}
    assert len(out[1].predicted) == 1 and out[1].predicted_count >= 2
    assert out[2].predicted_count == 4 and len(out[2].predicted) == 4
    confs = [p.confidence for p in out[2].predicted]
    assert confs == sorted(confs, reverse=True)
    assert out[3].error == "Expected 4 MFCC values, got 3" and out[3].predicted is None
    assert out[4].error and out[5].error and out[5].predicted_count is None


def test_single_label_forest(spark, learnable):
    df = learnable.withColumn("class", F.when(F.col("mfcc_0") > 0, "up").otherwise("down"))
    m = forest.train_single_label(df, "class", FEATS, num_trees=10, max_depth=5)
    assert sorted(m.classes) == ["down", "up"]
    acc = forest.predict_class(m, df).select(F.avg((F.col("class") == F.col("predicted_class")).cast("double"))).collect()[0][0]
    assert acc > 0.9


def test_flattened_forests_score_like_mllib(spark, learnable, fitted):
    model_store.save_model(spark, fitted, fresh_path(spark, "test-models"))
    a = forest.score(fitted, learnable).select("audio_filename", F.col("scores").alias("a"))
    b = forest.score_fitted(fitted, learnable).select("audio_filename", F.col("scores").alias("b"))
    diff = a.join(b, "audio_filename").select(F.max(F.array_max(F.zip_with("a", "b", lambda x, y: F.abs(x - y))))).collect()[0][0]
    assert diff < 1e-12


def test_saving_a_loaded_model_copies_it(spark, fitted):
    first = fresh_path(spark, "test-models")
    model_store.save_model(spark, fitted, first)
    loaded = model_store.load_model(spark, first)
    assert not loaded.has_fitted_forests()
    second = fresh_path(spark, "test-models")
    model_store.save_model(spark, loaded, second)
    again = model_store.load_model(spark, second)
    assert again.labels == loaded.labels and again.features == loaded.features
    assert np.array_equal(again.arrays.positive, loaded.arrays.positive)
    assert np.array_equal(again.arrays.children, loaded.arrays.children)


def test_training_rows_are_bounded_and_repeatable(learnable):
    sample = forest.bounded_sample(learnable, FEATS, 200)
    names = {r.audio_filename for r in sample.collect()}
    assert 140 <= len(names) <= 260
    assert names == {r.audio_filename for r in forest.bounded_sample(learnable.repartition(7), FEATS, 200).collect()}
    assert forest.bounded_sample(learnable, FEATS, 600).count() == 600


def test_fitting_takes_few_tasks_however_the_rows_are_spread(spark, learnable):
    tracker = spark.sparkContext.statusTracker()
    spread = learnable.repartition(60).persist()
    spread.count()
    earlier = set(tracker.getJobIdsForGroup(None))  # forests are fitted in threads, outside any group
    forest.train_multilabel(spread, LABELS[:1], FEATS, num_trees=2, max_depth=3, parallelism=1)
    stages = [tracker.getStageInfo(s) for j in set(tracker.getJobIdsForGroup(None)) - earlier for s in tracker.getJobInfo(j).stageIds]
    spread.unpersist()
    fits = [s.numTasks for s in stages if s and "RandomForest.scala" in s.name]
    assert fits and max(fits) <= forest.MAX_TRAINING_ROWS // forest.ROWS_PER_PARTITION


def test_scores_do_not_depend_on_the_rows_beside(spark, learnable, fitted, monkeypatch):
    model_store.save_model(spark, fitted, fresh_path(spark, "models"))  # flattens the forests
    x = np.array([[r[c] for c in FEATS] for r in learnable.limit(300).collect()])
    x[0, 0], x[1, 1] = np.nan, np.inf
    together = forest_arrays.evaluate(fitted.arrays, x)
    alone = np.concatenate([forest_arrays.evaluate(fitted.arrays, row[None]) for row in x])
    monkeypatch.setattr(forest_arrays, "CELLS_PER_CHUNK", 70)
    assert np.array_equal(together, alone) and np.array_equal(together, forest_arrays.evaluate(fitted.arrays, x))
    assert forest_arrays.evaluate(fitted.arrays, x[:0]).shape == (0, len(LABELS))


def test_values_on_a_threshold_go_left(spark, learnable, fitted):
    model_store.save_model(spark, fitted, fresh_path(spark, "models"))  # flattens the forests
    cuts = fitted.arrays.cuts
    values = [c for f in cuts for c in f] + [float("inf"), float("-inf"), 0.0, -0.0]
    rows = [(i, *[float(cuts[f][i % len(cuts[f])]) if i % 5 != f else float(v) for f in range(4)]) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "i int, " + ", ".join(f"{c} double" for c in FEATS))
    expected = [r.scores for r in forest.score_fitted(fitted, df).orderBy("i").collect()]
    x = np.array([r[1:] for r in rows])
    assert np.abs(forest_arrays.evaluate(fitted.arrays, x) - expected).max() < 1e-12


def test_a_step_through_a_tree_reads_one_number_of_its_node(spark, fitted):
    model_store.save_model(spark, fitted, fresh_path(spark, "models"))  # flattens the forests
    by_node = [k for k, v in vars(fitted.arrays).items() if isinstance(v, np.ndarray) and len(v) >= fitted.arrays.n_nodes]
    assert len(by_node) == 2  # the way on, and the share that a leaf ends with


def test_planning_scores_starts_no_job(spark, learnable, fitted):
    model_store.save_model(spark, fitted, fresh_path(spark, "models"))  # flattens the forests
    spark.sparkContext.setJobGroup("plan", "plan only")
    grouped = learnable.groupBy("audio_filename").agg(*[F.max(c).alias(c) for c in FEATS])
    forest.score(fitted, grouped)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("plan")
    spark.sparkContext.setJobGroup("", "")
    assert not jobs


def test_counting_labels_scores_each_request_once(spark, fitted, capsys):
    requests = spark.range(3).select("id", F.array(*[F.lit(2.0)] * 4), F.lit(0.2), F.lit(1)).toDF("request_id", "mfcc", "threshold", "top_k")
    path = fresh_path(spark, "requests")
    requests.write.parquet(path)
    counts = label_counts_of(score_requests(fitted, spark.read.parquet(path)))
    counts.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sum(r["count"] for r in counts.collect()) == 3


def test_damaged_model_is_not_reported_as_missing(spark):
    path = fresh_path(spark, "models")
    version = model_store.new_version(path)
    spark.createDataFrame([("a_presence",)], "value string").write.text(f"{version}/labels")
    with pytest.raises(FileNotFoundError):
        model_store.load_model(spark, path)  # not published yet
    model_store.publish(spark, version)
    with pytest.raises(Exception) as error:
        model_store.load_model(spark, path)
    assert not isinstance(error.value, FileNotFoundError)


def test_a_save_replaces_the_model_at_once(spark, fitted, monkeypatch):
    path = fresh_path(spark, "models")
    model_store.save_model(spark, fitted, path)
    monkeypatch.setattr(fitted, "labels", ["a", "b", "c", "d"])
    monkeypatch.setattr(fitted, "thresholds", [0.1, 0.25, 0.5, 0.95])
    publish, seen = model_store.publish, []

    def look_then_publish(session, version):  # everything but the last step is written
        seen.append(model_store.load_model(session, path))
        publish(session, version)

    monkeypatch.setattr(model_store, "publish", look_then_publish)
    model_store.save_model(spark, fitted, path)
    now = model_store.load_model(spark, path)
    assert (seen[0].labels, seen[0].thresholds) == (LABELS, None)
    assert (now.labels, now.thresholds) == (["a", "b", "c", "d"], [0.1, 0.25, 0.5, 0.95])


def test_a_changed_copy_shows(spark, learnable, fitted):
    path = fresh_path(spark, "models")
    model_store.save_model(spark, fitted, path)
    copy = model_store.load_model(spark, path)
    copy.arrays.positive[copy.arrays.children[::2] == np.arange(copy.arrays.n_nodes)] += 1e-9
    rows = forest.score(copy, forest.score(fitted, learnable).withColumnRenamed("scores", "a"))
    assert rows.where(F.exists(F.zip_with("a", "scores", lambda x, y: x != y), lambda d: d)).count() > 0

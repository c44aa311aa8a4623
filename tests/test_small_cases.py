"""Hand-worked cases for the operators, on rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from soundtags.functions import decide
from soundtags.functions.coerce import coerce_labels, feature_array, presence_flags
from soundtags.operators import consensus, dataset, metrics, profile, reports
from soundtags.operators.requests import validate_requests


def test_majority_vote_strict_half(spark):
    rows = [
        ("a", 1), ("a", 1), ("a", 0),
        ("b", 1), ("b", 0),
        ("c", 1), ("c", -1), ("c", -1),
        ("d", 1), ("d", None),
        ("e", 1),
        (None, 1),
    ]
    df = spark.createDataFrame(rows, "audio_filename string, x_presence int")
    got = {r.audio_filename: r.x_presence for r in consensus.majority_vote(df).collect()}
    assert got == {"a": 1, "b": 0, "c": 0, "d": 0, "e": 1}


def test_binarize_votes_only_positive(spark):
    df = spark.createDataFrame([("a", 1, -1, 0, None)], "audio_filename string, annotator_id long, p_presence int, q_presence int, r_presence int")
    df = df.withColumn("s_presence", F.lit(1))
    row = consensus.binarize_votes(df).collect()[0]
    assert row.present == [0, 0, 0, 1]


def test_odd_column_names_resolve(spark):
    df = spark.createDataFrame(
        [("a", 1, 0), ("a", 1, 1)], "audio_filename string, `1-1_small-engine_presence` int, `a.b_presence` int"
    )
    row = consensus.majority_vote(df).collect()[0]
    assert row["1-1_small-engine_presence"] == 1 and row["a.b_presence"] == 0


def test_training_table_join_keeps_repeats(spark):
    feats = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 2.0)], "audio_filename string, mfcc_0 double")
    labels = spark.createDataFrame([("a", 1), ("c", 0)], "audio_filename string, x_presence int")
    out = dataset.build_training_table(feats, labels).collect()
    assert [r.audio_filename for r in out] == ["a", "a"]


def test_coerce_features_text(spark):
    df = spark.createDataFrame([("1.5",), ("",), ("x",), ("NaN",), (None,), ("1d",), ("Infinity",)], "f string")
    got = [r[0][0] for r in df.select(feature_array(df, ["f"])).collect()]
    assert got[:6] == [1.5, 0.0, 0.0, 0.0, 0.0, 0.0]
    assert got[6] == math.inf


def test_coerce_labels_text(spark):
    df = spark.createDataFrame([("1",), ("-1",), ("1.0",), ("x",), (None,), ("",)], "v string")
    got = [r[0] for r in df.select(*coerce_labels(df, ["v"])).collect()]
    assert got == [1, -1, 0, 0, 0, 0]


def test_presence_flags_guard_nan(spark):
    df = spark.createDataFrame([(float("nan"), 1.0, -1.0)], "a double, b double, c double")
    assert df.select(presence_flags(df, ["a", "b", "c"])).collect()[0][0] == [0, 1, 0]


def test_feature_quality_flags_and_range(spark):
    df = spark.createDataFrame([(float("-inf"), 1.0, float("nan"))], "f0 double, f1 double, f2 double")
    r = profile.feature_quality(df, ["f0", "f1", "f2"]).collect()[0]
    assert (r.any_nan, r.any_pos_inf, r.any_neg_inf) == (True, False, True)
    assert r.min_value == -math.inf and r.max_value == 1.0


def _scores(spark):
    return spark.createDataFrame([([0.2, 0.5, 0.2, 0.0],)], "scores array<double>")


def test_top_k_and_threshold(spark):
    labels = ["a", "b", "c", "d"]
    names, scores = decide.top_k(F.col("scores"), labels, 3)
    kept = decide.above_threshold(F.col("scores"), labels, 0.2)
    r = _scores(spark).select(
        decide.join_labels(names).alias("top"),
        decide.join_scores(scores).alias("scores"),
        decide.join_labels(kept).alias("pred"),
        F.size(kept).alias("n"),
    ).collect()[0]
    assert (r.top, r.scores, r.pred, r.n) == ("b,a,c", "0.5000,0.2000,0.2000", "a,b,c", 3)


def test_ranked_counts_before_cut(spark):
    predicted, count = decide.ranked(F.col("scores"), ["a", "b", "c", "d"], 0.2, 1)
    r = _scores(spark).select(predicted.alias("p"), count.alias("n")).collect()[0]
    assert [(x.label, x.confidence) for x in r.p] == [("b", 0.5)] and r.n == 3


def test_ranked_rejects_negative_k(spark):
    predicted, count = decide.ranked(F.col("scores"), ["a", "b", "c", "d"], 0.2, -1)
    r = _scores(spark).select(predicted.alias("p"), count.alias("n")).collect()[0]
    assert r.p is None and r.n is None


def test_half_score_rules(spark):
    df = spark.createDataFrame([([0.5],)], "scores array<double>")
    hard = df.select(decide.hard_labels(F.col("scores"))).collect()[0][0]
    upload = df.select(decide.label_decisions(F.col("scores"), ["a"])).collect()[0][0]
    assert hard == [0] and upload["a"].prediction == 1


def test_request_length_error(spark):
    df = spark.createDataFrame([(1, [0.0] * 39, None, None), (2, [0.0] * 40, None, -1)], "request_id long, mfcc array<double>, threshold double, top_k int")
    rows = {r.request_id: r for r in validate_requests(df).collect()}
    assert rows[1].error == "Expected 40 MFCC values, got 39"
    assert rows[1].threshold == 0.2 and rows[1].top_k == 5
    assert rows[2].error


def _predictions(spark):
    rows = [("p1", "a,b,c", "3"), ("p2", "b,a", "2"), ("p3", "a", "1"), ("p4", "", "0"), ("p5", None, "0")]
    return spark.createDataFrame(rows, "audio_filename string, predicted_labels string, predicted_count string")


def test_label_and_pair_frequency(spark):
    preds = _predictions(spark)
    labels = {r.label: r["count"] for r in reports.label_frequency(preds).collect()}
    pairs = {r.pair: r["count"] for r in reports.pair_frequency(preds).collect()}
    assert labels == {"a": 3, "b": 2, "c": 1}
    assert pairs == {"a + b": 2, "a + c": 1, "b + c": 1}


def test_pairs_keep_multiplicity(spark):
    preds = spark.createDataFrame([("p", "a,a,b")], "audio_filename string, predicted_labels string")
    pairs = [r.pair for r in reports.pair_frequency(preds).collect()]
    assert pairs == ["a + b"] and reports.pair_frequency(preds).collect()[0]["count"] == 2


def test_dashboard_reports_laws(spark):
    preds = _predictions(spark)
    got = {(r.report, r.item): r["count"] for r in reports.dashboard_reports(preds).collect()}
    dist = {k[1]: v for k, v in got.items() if k[0] == "predicted_count_distribution"}
    assert dist == {"3": 1, "2": 1, "1": 1, "0": 2}
    assert sum(v for k, v in got.items() if k[0] == "top_labels") == 6


def test_multilabel_metrics_hand_case(spark):
    rows = [([1, 0, 0], [1, 0, 1]), ([1, 1, 0], [0, 1, 0]), ([0, 0, 0], [0, 0, 0])]
    df = spark.createDataFrame(rows, "truth array<int>, pred array<int>")
    counts = metrics.confusion(df, 3)
    r = metrics.summary(counts, 3).collect()[0]
    assert r.hamming_loss == pytest.approx(2 / 9)
    assert r.micro_f1 == pytest.approx(2 / 3)
    assert r.macro_f1 == pytest.approx(5 / 9)
    rep = {x.name: x for x in metrics.label_report(counts, ["a", "b", "c"]).collect()}
    assert rep["a"].recall == pytest.approx(0.5) and rep["c"].precision == 0.0
    assert rep["micro avg"].support == 3
    # per-sample F1: 2/3, 2/3, 0/0 -> 0
    assert rep["samples avg"].f1 == pytest.approx((2 / 3 + 2 / 3 + 0) / 3)


def test_class_report_rows(spark):
    rows = [("x", "x"), ("x", "y"), ("y", "y"), ("z", "y")]
    df = spark.createDataFrame(rows, "label string, prediction string")
    rep = {r.name: r for r in metrics.class_report(df).collect()}
    assert rep["accuracy"].f1 == pytest.approx(0.5) and rep["accuracy"].precision is None
    assert rep["y"].precision == pytest.approx(1 / 3) and rep["z"].f1 == 0.0
    assert sum(rep[c].support for c in "xyz") == 4


def test_holdout_is_per_clip_and_repeatable(spark):
    rows = [(f"c{i % 700}", float(i)) for i in range(7000)]
    df = spark.createDataFrame(rows, "audio_filename string, mfcc_0 double")
    a = dataset.holdout_split(df.repartition(3), 0.2, 42).groupBy("audio_filename").agg(F.collect_set("side").alias("s"))
    assert a.where(F.size("s") > 1).count() == 0
    sides = {r.audio_filename: r.s[0] for r in a.collect()}
    b = {r.audio_filename: r.side for r in dataset.holdout_split(df.repartition(7), 0.2, 42).collect()}
    assert sides == b
    share = sum(1 for v in b.values() if v == "test") / len(b)
    assert abs(share - 0.2) < 0.05

"""Positional alignment against a brute-force pairing, and laws of the
reports that hold for any input (checked with generated rows)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from soundtags.functions import decide
from soundtags.operators import dataset, reports


def test_align_by_position_matches_brute_force(spark):
    left_rows = [(f"k{(i * 37) % 101:03d}", float(i)) for i in range(101)]
    right_rows = [(i * 13 % 60, f"v{i}") for i in range(60)]
    left = spark.createDataFrame(left_rows, "key string, x double").repartition(5)
    right = spark.createDataFrame(right_rows, "t int, key string").repartition(3)
    got = dataset.align_by_position(left, right, ["key"], ["t"]).orderBy("position").collect()
    ls = sorted(left_rows)
    rs = sorted(right_rows)
    assert len(got) == 60
    for i, r in enumerate(got):
        assert r.position == i
        assert (r.key, r.x) == ls[i]
        assert (r.t, r.right_key) == rs[i]


labels_st = st.lists(st.sampled_from(["a", "b", "c", "A", "", "b "]), max_size=5)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.one_of(st.none(), labels_st), min_size=1, max_size=12))
def test_report_laws(spark, rows):
    data = [(f"r{i}", None if r is None else ",".join(r), str(0 if r is None else len([t for t in r if t]))) for i, r in enumerate(rows)]
    preds = spark.createDataFrame(data, "audio_filename string, predicted_labels string, predicted_count string")
    got = reports.dashboard_reports(preds).collect()
    by = {}
    for r in got:
        by.setdefault(r.report, 0)
        by[r.report] += r["count"]
    tokens = [[t for t in (r or []) if t] for r in rows]
    assert by.get("predicted_count_distribution", 0) == len(rows)
    assert by.get("top_labels", 0) == sum(len(t) for t in tokens)
    n_pairs = sum(sum(1 for i in range(len(t)) for j in range(len(t)) if t[i] < t[j]) for t in tokens)
    assert by.get("top_pairs", 0) == n_pairs


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(scores=st.lists(st.floats(0, 1), min_size=3, max_size=3), t1=st.floats(0, 1), t2=st.floats(0, 1))
def test_raising_threshold_never_adds_a_label(spark, scores, t1, t2):
    lo, hi = min(t1, t2), max(t1, t2)
    df = spark.createDataFrame([(scores,)], "scores array<double>")
    r = df.select(
        decide.above_threshold(F.col("scores"), ["a", "b", "c"], lo).alias("lo"),
        decide.above_threshold(F.col("scores"), ["a", "b", "c"], hi).alias("hi"),
    ).collect()[0]
    assert set(r.hi) <= set(r.lo)

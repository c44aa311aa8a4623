"""Stream jobs equal their batch counterparts, and a restart on the same
checkpoint neither loses nor repeats rows. Requests are made up here."""

from __future__ import annotations

import datetime
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from soundtags.operators import model as forest
from soundtags.operators.requests import score_requests
from soundtags.plans import live
from soundtags.session import fresh_path
from soundtags.streaming import health, jobs

FEATS = [f"mfcc_{i}" for i in range(4)]
LABELS = ["p_presence", "q_presence"]
SCHEMA = "request_id long, sensor_id long, mfcc array<double>, threshold double, top_k int"


@pytest.fixture(scope="module")
def small_model(spark):
    rng = np.random.default_rng(5)
    rows = [(f"c{i}", *[float(a) for a in v], int(v[0] > 0), int(v[1] > 0)) for i, v in enumerate(rng.normal(size=(300, 4)))]
    schema = "audio_filename string, " + ", ".join(f"{c} double" for c in FEATS) + ", p_presence int, q_presence int"
    return forest.train_multilabel(spark.createDataFrame(rows, schema), LABELS, FEATS, num_trees=5, max_depth=4)


def _requests(spark, start, n):
    rng = np.random.default_rng(start)
    rows = []
    for i in range(start, start + n):
        v = [float(a) for a in rng.normal(size=4)]
        if i % 7 == 0:
            v = v[:3]
        rows.append((i, i % 3, v, None if i % 2 else 0.3, None if i % 5 else 1))
    return spark.createDataFrame(rows, SCHEMA)


def _key(rows):
    return sorted((r.request_id, str(r.predicted), r.predicted_count, r.error) for r in rows)


def test_request_stream_equals_batch_and_restarts_cleanly(spark, small_model):
    src = fresh_path(spark, "test-stream-src")
    out = fresh_path(spark, "test-stream-out")
    _requests(spark, 0, 40).write.parquet(f"{src}/part1")
    stream = jobs.read_table_stream(spark, f"{src}/*", _requests(spark, 0, 1).schema)
    jobs.append_to_table(jobs.request_results(small_model, stream), f"{out}/t", f"{out}/c").awaitTermination()
    first = spark.read.parquet(f"{out}/t").collect()
    assert _key(first) == _key(score_requests(small_model, _requests(spark, 0, 40)).collect())

    _requests(spark, 40, 25).write.parquet(f"{src}/part2")
    stream = jobs.read_table_stream(spark, f"{src}/*", _requests(spark, 0, 1).schema)
    jobs.append_to_table(jobs.request_results(small_model, stream), f"{out}/t", f"{out}/c").awaitTermination()
    both = spark.read.parquet(f"{out}/t").collect()
    batch = score_requests(small_model, _requests(spark, 0, 40).unionByName(_requests(spark, 40, 25))).collect()
    assert len(both) == 65 and _key(both) == _key(batch)


def test_running_label_counts(spark, small_model):
    src = fresh_path(spark, "test-counts-src")
    out = fresh_path(spark, "test-counts-out")
    _requests(spark, 0, 30).write.parquet(f"{src}/a")
    schema = _requests(spark, 0, 1).schema
    for part, start in (("b", 30), (None, None)):
        stream = jobs.read_table_stream(spark, f"{src}/*", schema)
        q = jobs.write_running_counts(jobs.label_counts_of(jobs.request_results(small_model, stream)), f"{out}/t", f"{out}/c")
        q.awaitTermination()
        if part:
            _requests(spark, start, 20).write.parquet(f"{src}/{part}")
    got = {r.label: r["count"] for r in jobs.read_running_counts(spark, f"{out}/t").collect()}
    batch = score_requests(small_model, _requests(spark, 0, 30).unionByName(_requests(spark, 30, 20)))
    want = {
        r.label: r["count"]
        for r in batch.where(F.col("error").isNull())
        .select(F.explode("predicted").alias("p"))
        .groupBy(F.col("p.label").alias("label"))
        .count()
        .collect()
    }
    assert got == want


def _deliveries():
    """(request, sensor, sent, received, vector): repeats, retries, late rows and
    unusable vectors over three sensors and some days."""
    rng = np.random.default_rng(8)
    start = datetime.datetime(2025, 3, 1, 22, tzinfo=datetime.timezone.utc)
    good, bad = [0.5] * 40, [None, [], [0.5] * 39, [0.5] * 39 + [None], [0.5] * 39 + [float("nan")]]
    rows = []
    for k in range(240):
        sent = start + datetime.timedelta(minutes=int(rng.integers(0, 5_000)))
        vector = bad[k % 5] if k % 6 == 0 else good
        for again in range(1 + (k % 9 == 0)):
            received = sent + datetime.timedelta(seconds=float(rng.integers(-2, 90_000)) + 0.25 * again)
            rows.append((k // 2 * 2 if k % 20 == 1 else k, k % 3, sent, received, good if again else vector))
    return [rows[i] for i in rng.permutation(len(rows))]


@pytest.mark.parametrize("whole_every", [3, 20])
def test_sensor_days_over_many_batches_equal_one_count(spark, monkeypatch, whole_every):
    monkeypatch.setattr(health, "WHOLE_EVERY", whole_every)
    schema = "request_id long, sensor_id long, sent_at timestamp, received_at timestamp, mfcc array<double>"
    rows, src, out = _deliveries(), fresh_path(spark, "test-health-src"), fresh_path(spark, "test-health-out")
    want: dict = {}
    for request, sensor, sent, received, vector in rows:
        day = want.setdefault((sensor, sent.date()), [0, set(), set(), -1e9])
        day[0] += 1
        day[1].add(request)
        if vector is None or len(vector) != 40 or any(x is None or x != x for x in vector):
            day[2].add(request)
        day[3] = max(day[3], (received - sent).total_seconds())
    for start in range(0, len(rows), 60):  # each run goes on where the one before stopped
        for part in (rows[start : start + 30], rows[start + 30 : start + 60]):
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(src)
        stream = jobs.read_table_stream(spark, src, schema, files=1)
        health.publish_days(health.sensor_days(stream), f"{out}/t", f"{out}/c").awaitTermination()
    found = {(r.sensor_id, r.day): [r.deliveries, r.requests, r.malformed, r.max_delay] for r in health.read_days(spark, f"{out}/t").collect()}
    assert found == {k: [n, len(ids), len(bad), delay] for k, (n, ids, bad, delay) in want.items()}
    assert sum(v[0] for v in found.values()) == len(rows)


def test_json_lines_are_answered_whatever_they_hold(spark, small_model):
    """Lines are made up; some are broken on purpose."""
    lines = [
        '{"request_id": 9007199254740993, "mfcc": [2.0, -1, 0, 0], "threshold": 0, "top_k": 1}',
        '{"mfcc": [2.0, -1.0, 0.0, 0.0], "request_id": 2}',
        '{"request_id": 3, "mfcc": [1.0, 2.0, 3.0]}', '{"request_id": 4, "mfcc": [1.0, null, 3.0, 4.0]}',
        '{"request_id": 5}', '{"request_id": 6, "mfcc": [1, 2, 3, 4], "top_k": -1}',
        '{"request_id": 7, "mfcc": [1.0, 2.', '{"reque', "", "null", "[1, 2]", "17", "no JSON", '{"request_id": 8, "mfcc": "loud"}',
    ]
    src, out = fresh_path(spark, "test-lines-src"), fresh_path(spark, "test-lines-out")
    spark.createDataFrame([(x,) for x in lines[:8]], "value string").write.text(src)
    assert live.answer_request_lines(spark, small_model, src, out).count() == 8
    spark.createDataFrame([(x,) for x in lines[8:]], "value string").write.mode("append").text(src)
    rows = live.answer_request_lines(spark, small_model, src, out).collect()
    assert len(rows) == len(lines)
    by_id = {r.request_id: (r.ok, json.loads(r.response)) for r in rows if r.request_id is not None}
    assert set(by_id) == {9007199254740993, 2, 3, 4, 5, 6}
    ok, answer = by_id[9007199254740993]
    assert ok and (answer["threshold"], answer["top_k"], answer["predicted_count"], len(answer["predicted"])) == (0.0, 1, 2, 1)
    assert set(answer["predicted"][0]) == {"label", "confidence"}
    assert (by_id[2][1]["threshold"], by_id[2][1]["top_k"]) == (0.2, 5)
    assert by_id[3] == (False, {"error": "Expected 4 MFCC values, got 3"})
    assert all(not by_id[k][0] and by_id[k][1]["error"] for k in (4, 5, 6))
    broken = [r for r in rows if r.request_id is None]
    assert len(broken) == 8 and all(not r.ok and "error" in json.loads(r.response) for r in broken)

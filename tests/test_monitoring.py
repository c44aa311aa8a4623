"""Audio quality, features at a clip's own rate, and true labels, on small
inputs made up for the tests."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_mfcc import wav_bytes

from soundtags.operators import audio
from soundtags.plans import reliability


def test_quality_of_half_scale_clipped_silent_and_cut_clips():
    half = audio.measure_quality(wav_bytes(np.full(800, 0.5), 8000))
    assert half[:5] == (True, 8000, 1, False, 0.1)
    assert half[5] == pytest.approx(20 * math.log10(0.5), abs=0.01) and half[6] == 0
    full = audio.measure_quality(wav_bytes(np.array([-1.0, 0.0, 0.0, 0.0] * 100), 8000))
    assert full[6] in (0, 0.25)  # a writer may scale -1 to one step above the lowest value
    assert audio.measure_quality(wav_bytes(np.zeros(800), 8000))[5] is None
    cut = audio.measure_quality(wav_bytes(np.full(800, 0.5), 8000)[:-401])
    assert cut[3] is True and cut[4] == 599 / 8000
    for bad in (None, b"", b"no audio at all"):
        assert audio.measure_quality(bad) == (False, *[None] * 6)


def test_features_at_own_rate_match_those_of_decoded_samples(spark, sf0001):
    files = spark.read.parquet(f"{sf0001}/recordings.parquet")
    waves = audio.decode_waveforms(files).where("error is null")
    want = {r.path: r.mfcc for r in waves.select("path", audio.featurize_waveforms(waves).alias("mfcc")).collect()}
    got = {r.path: r.mfcc for r in audio.native_features(files).collect()}
    assert got.keys() == want.keys() and got
    for path, mfcc in got.items():
        assert np.allclose(mfcc, want[path], atol=1e-3)


def test_true_labels_follow_the_turns_worked_in_plain_python(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(reliability, "ROUNDS", 3)
    start = datetime.datetime(2025, 3, 1)
    rows = []
    for clip in range(12):
        for who in range(5):
            truth = clip % 3 == 0
            rows.append((f"c{clip}", who, start, int(truth != (who == 4 or (clip + who) % 7 == 0)), -1 if who % 2 else 1))
    rows += rows[:9]  # copies
    rows += [("c1", 0, start + datetime.timedelta(days=1), None, 0)]  # a later row takes the vote back
    spark.createDataFrame(rows, "audio_filename string, annotator_id long, annotated_at timestamp, a_presence int, b_presence int").write.parquet(
        str(tmp_path / "annotations.parquet")
    )
    out = str(tmp_path / "out")
    got = {(r.audio_filename, r.label): (r.votes, r.probability) for r in reliability.estimate_true_labels(spark, str(tmp_path), out).collect()}

    latest = {}
    for clip, who, at, *votes in sorted(rows, key=lambda r: r[2]):
        latest[clip, who] = votes
    want = {}
    for i, label in enumerate(("a_presence", "b_presence")):
        votes = {k: v[i] for k, v in latest.items() if v[i] in (0, 1)}
        clips, people = {c for c, _ in votes}, {w for _, w in votes}
        of = {c: [(w, v) for (d, w), v in votes.items() if d == c] for c in clips}
        p = {c: sum(v for _, v in of[c]) / len(of[c]) for c in clips}
        for _ in range(3):
            m = sum(p.values()) / len(p)
            h, r = {}, {}
            for w in people:
                own = [(p[c], v) for (c, x), v in votes.items() if x == w]
                h[w] = (1 + sum(q for q, v in own if v)) / (2 + sum(q for q, _ in own))
                r[w] = (1 + sum(1 - q for q, v in own if not v)) / (2 + sum(1 - q for q, _ in own))
            for c in clips:
                a = m * math.prod(h[w] if v else 1 - h[w] for w, v in of[c])
                b = (1 - m) * math.prod(1 - r[w] if v else r[w] for w, v in of[c])
                p[c] = a / (a + b)
        want |= {(c, label): (len(of[c]), pytest.approx(p[c], abs=1e-9)) for c in clips}
    assert got == want
    assert spark.read.parquet(f"{out}_volunteers").where(F.col("hits") > 0).count() == 8


def test_a_round_of_estimates_leaves_the_votes_in_place(spark, monkeypatch):
    monkeypatch.setattr(reliability, "ROWS_PER_PARTITION", 5)
    rows = [(f"c{i % 7}", i % 3, datetime.datetime(2025, 3, 1), i % 2) for i in range(21)]
    annotations = spark.createDataFrame(rows, "audio_filename string, annotator_id long, annotated_at timestamp, a_presence int")
    votes = reliability.single_votes(annotations).persist()
    skill = reliability.volunteer_skill(reliability.vote_shares(votes, 1), 1).localCheckpoint()
    again = reliability.volunteer_skill(reliability.likely_labels(votes, skill, 1), 1)
    plan = again._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    votes.unpersist()
    assert "hashpartitioning(annotator_id" in plan and "hashpartitioning(audio_filename" not in plan
    assert "SortMergeJoin" not in plan

"""Tuned thresholds and training on CSV exports, on rows built here."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from soundtags.plans import exports
from soundtags.session import fresh_path
from soundtags.sources import model_store
from soundtags.sources.tables import read_csv, write_csv

LABELS = ["p_presence", "q_presence"]


@pytest.fixture(scope="module")
def tables(spark):
    """A folder with clips that are easy to learn; names and classes are odd."""
    rng = np.random.default_rng(2)
    folder = fresh_path(spark, "test-tables")
    at = datetime.datetime(2025, 3, 1, tzinfo=datetime.timezone.utc)
    features, votes = [], []
    for k, v in enumerate(rng.normal(size=(420, 3))):
        name = f'clip "{k}",\n{k}.wav' if k % 50 == 0 else f"clip{k}.wav"
        kind = "" if k % 40 == 3 else "up, and\naway" if v[0] > 0 else " up"
        features.append((name, *map(float, v), kind))
        side = ("train", "train", "validate", "test", "other")[k % 5]
        for judge in range(3):
            votes.append((name, judge, at, "test" if k % 60 == 0 and judge else side, int(v[0] > 0), int(v[1] > 0.5)))
    features += [(None, 1.0, 1.0, 1.0, " up"), ("clip1.wav", float("nan"), 1.0, 1.0, " up")]
    spark.createDataFrame(features, "audio_filename string, mfcc_0 double, mfcc_1 double, mfcc_2 double, class string").write.parquet(f"{folder}/clip_features.parquet")
    schema = "audio_filename string, annotator_id long, annotated_at timestamp, split string, p_presence int, q_presence int"
    spark.createDataFrame(votes, schema).write.parquet(f"{folder}/annotations.parquet")
    return folder, features


def test_training_on_csv_exports(spark, tables):
    folder, features = tables
    base = fresh_path(spark, "test-exports")
    for name in ("clip_features", "annotations"):
        write_csv(spark.read.parquet(f"{folder}/{name}.parquet"), f"{base}/{name}.csv")
    rows = exports.train_models_from_csv(spark, base, f"{base}/out", num_trees=10, baseline_trees=10).collect()
    found = {(r.model, r.label): (r.positives, r.f1) for r in rows}
    usable = [f for f in features if f[1] == f[1]]
    classes = {"up, and\naway", " up"}  # the last column is the target
    assert len(rows) == len(found) == 4 and {label for model, label in found if model == "baseline"} == classes
    assert all(found["baseline", c][0] == sum(f[4] == c for f in usable) for c in classes)
    assert found["multilabel", "p_presence"][0] == sum(f[1] > 0 for f in usable[:420])
    assert found["multilabel", "q_presence"][0] == sum(f[2] > 0.5 for f in usable[:420])
    assert all(f1 > 0.8 for _, f1 in found.values())
    assert read_csv(spark, f"{base}/out/clean").count() == 421
    assert model_store.load_model(spark, f"{base}/out/multilabel").labels == LABELS
    assert set(model_store.load_single_label(spark, f"{base}/out/baseline").classes) == classes


def test_the_target_is_the_last_column_unless_named(spark):
    table = spark.createDataFrame([(1, 2, "x")], "a int, b int, c string")
    assert exports.target_column(table) == "c" and exports.target_column(table, "a") == "a"
    with pytest.raises(ValueError):
        exports.target_column(table, "d")

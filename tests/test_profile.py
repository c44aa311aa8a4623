"""The one-pass profile agrees with the separate profile operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from soundtags.operators import profile
from soundtags.plans import clean


def test_one_pass_profile_matches_operators(spark, sf001):
    got = {(r.section, r.item): r.value for r in clean.profile_dataset(spark, sf001).collect()}
    table = clean.build_clean_dataset(spark, sf001)
    as_text = table.select(*[F.col(c).cast("string").alias(c) for c in table.columns])
    for r in profile.label_prevalence(as_text).collect():
        assert got[("prevalence", r.label)] == r.positive_count
        assert got[("rate", r.label)] == pytest.approx(r.positive_rate)
    for r in profile.missing_counts(as_text).collect():
        assert got[("missing", r.column)] == r.missing
    card = profile.label_cardinality(as_text).collect()[0][0]
    assert got[("cardinality", "avg_positive_labels")] == pytest.approx(card)
    shape = profile.dataset_shape(as_text).collect()[0]
    assert got[("shape", "n_rows")] == shape.n_rows and got[("shape", "n_labels")] == 14


def test_profile_without_labels_has_classes(spark, odd):
    df = spark.read.parquet(f"{odd}/clip_features.parquet")
    got = clean.profile_table(df).collect()
    classes = {r.item: r.value for r in got if r.section == "class"}
    assert sum(classes.values()) == df.count()
    assert "<NULL>" in classes

"""The command line runs the batch scoring and reporting jobs end to end on
a model and rows built here."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from soundtags.__main__ import main
from soundtags.operators import model as forest
from soundtags.session import fresh_path
from soundtags.sources import model_store
from soundtags.sources.tables import read_csv, write_csv


def test_batch_predict_then_reports(spark):
    rng = np.random.default_rng(2)
    rows = [(f"c{i}.wav", *[float(v) for v in rng.normal(size=3)]) for i in range(120)]
    df = spark.createDataFrame(rows, "audio_filename string, f0 double, f1 double, f2 double")
    df = df.withColumn("a_presence", (F.col("f0") > 0).cast("int")).withColumn("b_presence", (F.col("f1") > 0).cast("int"))
    model = forest.train_multilabel(df, ["a_presence", "b_presence"], ["f0", "f1", "f2"], num_trees=5, max_depth=3)
    base = fresh_path(spark, "test-cli")
    model_store.save_model(spark, model, f"{base}/model")
    write_csv(df.drop("a_presence", "b_presence"), f"{base}/input")
    main(["batch-predict", "--input", f"{base}/input", "--model", f"{base}/model", "--output", f"{base}/pred"])
    preds = read_csv(spark, f"{base}/pred")
    assert preds.count() == 120
    assert preds.columns == ["audio_filename", "top_labels", "top_scores", "predicted_labels", "predicted_count"]
    main(["reports", "--predictions", f"{base}/pred", "--out", f"{base}/reports"])
    dist = read_csv(spark, f"{base}/reports/predicted_count_distribution")
    assert sum(int(r["count"]) for r in dist.collect()) == 120

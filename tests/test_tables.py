"""Tables written as CSV come back as they were; written jobs return what they
wrote; CSV stands in where a folder has no Parquet table."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from soundtags.operators import dataset, reports
from soundtags.session import fresh_path
from soundtags.sources.tables import read_csv, read_table, write_csv

# Made up for the test: cells that CSV could spoil.
CELLS = [
    None, "", " ", " a ", "a\nb", "\r\n", "\\", "\\n", "\\\n", "\\\\n", "\\N", '"', '"a", b', 'a\\"', "'", "NaN", "a,b", "#x", "é\n", "\\r\\\\\r",
]


def test_csv_keeps_every_text(spark):
    path = fresh_path(spark, "test-csv")
    rows = [(i, text, text, float(i)) for i, text in enumerate(CELLS)]
    write_csv(spark.createDataFrame(rows, "i long, a string, b string, x double").repartition(3), path)
    as_text = {int(r.i): (r.a, r.b) for r in read_csv(spark, path).collect()}
    typed = {r.i: (r.a, r.b) for r in read_csv(spark, path, infer=True).collect()}
    assert as_text == typed == {i: (a, b) for i, a, b, _ in rows}


def test_csv_keeps_numbers(spark):
    path = fresh_path(spark, "test-csv")
    values = [None, math.nan, math.inf, -math.inf, 0.1, -1e-300]
    write_csv(spark.createDataFrame([(v, "x") for v in values], "v double, t string"), path)
    back = read_csv(spark, path, infer=True)
    assert dict(back.dtypes)["v"] == "double"
    assert sorted(map(str, (r.v for r in back.collect()))) == sorted(map(str, values))


def test_csv_stands_in_for_parquet(spark):
    folder = fresh_path(spark, "test-tables")
    write_csv(spark.createDataFrame([("a.wav", 1.5)], "audio_filename string, mfcc_0 double"), f"{folder}/clip_features.csv")
    assert [tuple(r) for r in read_table(spark, folder, "clip_features").collect()] == [("a.wav", 1.5)]


def test_empty_names_stay_on_one_side(spark):
    df = spark.createDataFrame([("", float(i)) for i in range(50)], "audio_filename string, f double")
    assert dataset.holdout_split(df, features=["f"]).select("side").distinct().count() == 1


def test_pairs_of_a_wide_vocabulary(spark):
    labels = [f"l{i:03d}_presence" for i in range(500)]
    df = spark.range(4).select(*[F.lit(int(i in (3, 7, 450))).alias(c) for i, c in enumerate(labels)])
    got = {r.pair: r["count"] for r in reports.flag_pair_frequency(df, labels).collect()}
    assert got == {f"{labels[a]} + {labels[b]}": 4 for a, b in ((3, 7), (3, 450), (7, 450))}

"""Jobs over archived predictions: label tokens and pairs, the three
dashboard reports, their top-N views, and evaluation against consensus.

A prediction row lists its labels as a comma-joined string. Reports count
every row, repeats included; tokens are taken as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtags.functions.tokens import label_tokens
from soundtags.operators import consensus, metrics, reports
from soundtags.plans.consensus import MAJORITY_VOTE_SQL
from soundtags.plans.vocabulary import SOUND_LABELS, sql_list
from soundtags.schema import KEY, col, label_columns
from soundtags.session import fresh_path
from soundtags.sources.tables import read_table


def _predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "predictions")


def explode_predicted_labels(spark: SparkSession, folder: str) -> DataFrame:
    return reports.explode_labels(_predictions(spark, folder))


def predicted_label_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return reports.explode_pairs(_predictions(spark, folder))


def analytics_count_distribution(spark: SparkSession, folder: str, max_count: int = 30) -> DataFrame:
    return reports.cap_distribution(reports.count_distribution(_predictions(spark, folder)), max_count)


def analytics_top_labels(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    return reports.top_labels(_predictions(spark, folder), limit)


def analytics_top_pairs(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    return reports.top_pairs(_predictions(spark, folder), limit)


def dashboard_reports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Count clips per label count, label occurrences and pair occurrences,
    write each report as one sorted header CSV under ``out_dir``, and return
    the three reports read back from those files as (report, item, count)."""
    out_dir = out_dir or fresh_path(spark, "dashboard")
    return write_and_read_reports(spark, reports.dashboard_reports(_predictions(spark, folder)), out_dir)


def reports_from_csv(spark: SparkSession, predictions_path: str, out_dir: str) -> DataFrame:
    """The reporting job over a prediction table written as header CSV (a
    file or a folder of parts), read as strings: write the three reports
    under ``out_dir`` and return them."""
    from soundtags.sources.tables import read_csv

    return write_and_read_reports(spark, reports.dashboard_reports(read_csv(spark, predictions_path)), out_dir)


def write_and_read_reports(spark: SparkSession, report_rows: DataFrame, out_dir: str) -> DataFrame:
    """Write the three reports and return what was written, as one table."""
    from soundtags.sources.tables import read_csv

    paths = reports.write_reports(report_rows, out_dir)
    parts = []
    for name, path in paths.items():
        df = read_csv(spark, path)
        item = "predicted_count" if name == reports.REPORT_COUNT_DISTRIBUTION else df.columns[0]
        parts.append(
            df.select(
                F.lit(name).alias("report"),
                col(item).alias("item"),
                col("count").cast("long").alias("count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ----------------------------------------------------------------- evaluation


def evaluation_rows(predictions: DataFrame, annotations: DataFrame) -> tuple[DataFrame, list[str]]:
    """Prediction rows whose clip has a consensus, with ``truth`` (the
    consensus flags) and ``pred`` (1 where the label's exact name is a token
    of ``predicted_labels``) in label order."""
    labels = label_columns(annotations)
    mv = consensus.majority_vote(annotations, labels)
    truth = mv.select(col(KEY), F.array(*[col(c) for c in labels]).alias("truth"))
    tokens = label_tokens(col("predicted_labels"))
    preds = predictions.select(
        col(KEY),
        F.array(*[F.when(F.array_contains(tokens, F.lit(c)), 1).otherwise(0) for c in labels]).alias("pred"),
    )
    return preds.join(truth, on=KEY, how="inner"), labels


def _counts(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    rows, labels = evaluation_rows(_predictions(spark, folder), read_table(spark, folder, "annotations"))
    return metrics.confusion(rows, len(labels)), labels


def hamming_loss(spark: SparkSession, folder: str) -> DataFrame:
    counts, labels = _counts(spark, folder)
    return counts.select("n_rows", metrics.hamming_loss(counts, len(labels)).alias("hamming_loss"))


def micro_f1(spark: SparkSession, folder: str) -> DataFrame:
    counts, _ = _counts(spark, folder)
    return counts.select(metrics.micro_f1(counts).alias("micro_f1"))


def macro_f1(spark: SparkSession, folder: str) -> DataFrame:
    counts, labels = _counts(spark, folder)
    return counts.select(metrics.macro_f1(counts, len(labels)).alias("macro_f1"))


def label_report(spark: SparkSession, folder: str) -> DataFrame:
    counts, labels = _counts(spark, folder)
    return metrics.label_report(counts, labels)


# ------------------------------------------------------------ reference SQL

_TOKENS = "list_filter(coalesce(string_split(predicted_labels, ','), []), lambda x: x <> '')"

EXPLODE_PREDICTED_LABELS_SQL = f"""
SELECT audio_filename, unnest({_TOKENS}) AS label FROM predictions
"""

PREDICTED_LABEL_PAIRS_SQL = f"""
WITH t AS (
  SELECT row_number() OVER () AS rid, audio_filename, {_TOKENS} AS tok FROM predictions
),
u AS (SELECT rid, audio_filename, unnest(tok) AS label, generate_subscripts(tok, 1) AS pos FROM t)
SELECT a.audio_filename, a.label || ' + ' || b.label AS pair
FROM u a JOIN u b ON a.rid = b.rid AND a.label < b.label
"""

ANALYTICS_COUNT_DISTRIBUTION_SQL = """
SELECT CAST(predicted_count AS INTEGER) AS predicted_count, count(*) AS count
FROM predictions WHERE CAST(predicted_count AS INTEGER) <= 30 GROUP BY 1
"""

_LABEL_COUNTS = f"SELECT label, count(*) AS count FROM ({EXPLODE_PREDICTED_LABELS_SQL}) GROUP BY label"
_PAIR_COUNTS = f"SELECT pair, count(*) AS count FROM ({PREDICTED_LABEL_PAIRS_SQL}) GROUP BY pair"

ANALYTICS_TOP_LABELS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, label) AS INTEGER) AS rank, label, count
FROM ({_LABEL_COUNTS}) ORDER BY count DESC, label LIMIT 10
"""

ANALYTICS_TOP_PAIRS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, pair) AS INTEGER) AS rank, pair, count
FROM ({_PAIR_COUNTS}) ORDER BY count DESC, pair LIMIT 10
"""

DASHBOARD_REPORTS_SQL = f"""
SELECT 'predicted_count_distribution' AS report, CAST(CAST(predicted_count AS INTEGER) AS VARCHAR) AS item,
       count(*) AS count
FROM predictions GROUP BY 2
UNION ALL SELECT 'top_labels', label, count FROM ({_LABEL_COUNTS})
UNION ALL SELECT 'top_pairs', pair, count FROM ({_PAIR_COUNTS})
"""

_EVAL_ROWS = f"""
WITH mv AS ({MAJORITY_VOTE_SQL}),
r AS (
  SELECT p.predicted_labels, {sql_list(SOUND_LABELS, 'mv."{c}" AS t{i}', ', ')},
    {sql_list(SOUND_LABELS, "CASE WHEN list_contains(coalesce(string_split(p.predicted_labels, ','), []), '{c}') THEN 1 ELSE 0 END AS p{i}", ', ')}
  FROM predictions p JOIN mv ON p.audio_filename = mv.audio_filename
),
c AS (
  SELECT count(*) AS n_rows,
    {sql_list(SOUND_LABELS, 'sum(CASE WHEN t{i} = 1 AND p{i} = 1 THEN 1 ELSE 0 END) AS tp{i}, sum(CASE WHEN t{i} = 0 AND p{i} = 1 THEN 1 ELSE 0 END) AS fp{i}, sum(CASE WHEN t{i} = 1 AND p{i} = 0 THEN 1 ELSE 0 END) AS fn{i}', ', ')}
  FROM r
)
"""

_SUM_TP = " + ".join(f"tp{i}" for i in range(len(SOUND_LABELS)))
_SUM_FP = " + ".join(f"fp{i}" for i in range(len(SOUND_LABELS)))
_SUM_FN = " + ".join(f"fn{i}" for i in range(len(SOUND_LABELS)))

HAMMING_LOSS_SQL = f"""{_EVAL_ROWS}
SELECT n_rows, CASE WHEN n_rows = 0 THEN NULL ELSE CAST(({_SUM_FP} + {_SUM_FN}) AS DOUBLE) / (n_rows * 14) END AS hamming_loss
FROM c
"""

MICRO_F1_SQL = f"""{_EVAL_ROWS}
SELECT CASE WHEN 2 * ({_SUM_TP}) + ({_SUM_FP}) + ({_SUM_FN}) = 0 THEN 0.0
  ELSE CAST(2 * ({_SUM_TP}) AS DOUBLE) / (2 * ({_SUM_TP}) + ({_SUM_FP}) + ({_SUM_FN})) END AS micro_f1
FROM c
"""

_LABEL_F1 = " + ".join(
    f"(CASE WHEN 2 * tp{i} + fp{i} + fn{i} = 0 THEN 0.0 ELSE CAST(2 * tp{i} AS DOUBLE) / (2 * tp{i} + fp{i} + fn{i}) END)"
    for i in range(len(SOUND_LABELS))
)

MACRO_F1_SQL = f"""{_EVAL_ROWS}
SELECT ({_LABEL_F1}) / 14.0 AS macro_f1 FROM c
"""

"""Feature requests from sensors: validation and scoring.

A request carries 40 MFCC values, an optional threshold (default 0.2) and an
optional top-k (default 5). Validation is a column expression, so a bad row
becomes an error row and never stops a batch or a stream. Invalid rows are
scored on a zero vector (a forest needs a vector on every row) and their
results are then nulled, keeping only the error.

The same functions serve a table and a stream: they are stateless
projections over rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundtags.functions import decide
from soundtags.operators import model as forest

DEFAULT_THRESHOLD = 0.2
DEFAULT_TOP_K = 5


def request_error(mfcc: Column, top_k: Column, n_features: int = 40) -> Column:
    """NULL for a usable request, else a message. A vector of the wrong
    length gives exactly ``Expected 40 MFCC values, got N``."""
    return (
        F.when(mfcc.isNull(), F.lit("mfcc is missing"))
        .when(
            F.size(mfcc) != n_features,
            F.format_string(f"Expected {n_features} MFCC values, got %d", F.size(mfcc)),
        )
        .when(F.exists(mfcc, lambda x: x.isNull()), F.lit("mfcc holds a missing value"))
        .when(F.exists(mfcc, lambda x: F.isnan(x)), F.lit("mfcc holds NaN"))
        .when(top_k < 0, F.lit("top_k must not be negative"))
    )


def validate_requests(
    requests: DataFrame,
    n_features: int = 40,
    threshold: float = DEFAULT_THRESHOLD,
    top_k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Adds defaults and an ``error`` column: (request_id, mfcc, threshold,
    top_k, error) plus any other input columns after them."""
    t = F.coalesce(F.col("threshold").cast("double"), F.lit(float(threshold)))
    k = F.coalesce(F.col("top_k").cast("int"), F.lit(int(top_k)))
    rest = [c for c in requests.columns if c not in ("request_id", "mfcc", "threshold", "top_k")]
    return requests.select(
        "request_id",
        "mfcc",
        t.alias("threshold"),
        k.alias("top_k"),
        request_error(F.col("mfcc"), k, n_features).alias("error"),
        *rest,
    )


def score_requests(model: forest.MultiLabelModel, requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(request_id, threshold, top_k, predicted, predicted_count, error):
    labels at or above each request's threshold, best first, cut to its
    top-k, with 4-decimal confidences; the count is taken before the cut.
    Further columns named in ``keep`` follow."""
    n = len(model.features)
    checked = validate_requests(requests, n)
    ok = F.col("error").isNull()
    zeros = F.array_repeat(F.lit(0.0), n)
    scored = forest.score(model, checked, features=F.when(ok, F.col("mfcc")).otherwise(zeros))
    predicted, count = decide.ranked(F.col("scores"), model.labels, F.col("threshold"), F.col("top_k"))
    return scored.select(
        "request_id",
        "threshold",
        "top_k",
        F.when(ok, predicted).alias("predicted"),
        F.when(ok, count).cast("int").alias("predicted_count"),
        "error",
        *keep,
    )


_LINE = "request_id long, mfcc array<double>, threshold double, top_k int, _corrupt_record string"


def answer_lines(model: forest.MultiLabelModel, lines: DataFrame, column: str = "value") -> DataFrame:
    """(request_id, ok, response) for every line of text, a JSON object of
    request_id, mfcc and optional threshold and top_k.

    ``response`` is JSON: the scores as in :func:`score_requests`, or the error.
    A line that is not such an object has no request_id, and its error says so.
    """
    parsed = F.from_json(F.col(column), _LINE)
    requests = lines.select(parsed.alias("r")).select(
        (F.col("r").isNull() | F.col("r._corrupt_record").isNotNull()).alias("broken"), "r.*"
    )
    fields = [F.when(~F.col("broken"), F.col(c)).alias(c) for c in ("request_id", "mfcc", "threshold", "top_k")]
    scored = score_requests(model, requests.select("broken", *fields), keep=("broken",))
    error = F.when(F.col("broken"), F.lit("the line is not a JSON request")).otherwise(F.col("error"))
    answer = F.to_json(F.struct("threshold", "top_k", "predicted", "predicted_count"))
    return scored.select(
        "request_id",
        error.isNull().alias("ok"),
        F.when(error.isNull(), answer).otherwise(F.to_json(F.struct(error.alias("error")))).alias("response"),
    )

"""Exact top-k search by inner product, a term at a time.

A vector's components are its terms. Blocks of queries travel to every
partition as sparse rows; each term's postings, the block's rows that hold it,
add their weighted values to a dense array of scores. Every partition keeps the
best of its rows for each query, and these are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundtags.session import fresh_path, ship_code

QUERY_BLOCK = 2_048  # queries sent at a time
_ROWS = 1_024  # rows scored at a time
_PICKING = 8  # cost of adding to a picked place, where adding to all costs 1 each


def integer_vectors(table: DataFrame, vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """vec_id and ``terms``: floor(scale * x) of every component, as long.

    Vectors that are null or hold a null, NaN or infinite component are left
    out; an empty vector stays and scores 0 against all.
    """
    x = F.transform(F.col(vector), lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return table.where(F.col(vector).isNotNull() & F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * scale)).alias("terms")
    )


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score: each query's ``k`` highest inner
    products over all other ids, ties to the smaller vec_id.

    Both tables hold vec_id and ``terms`` (see :func:`integer_vectors`). A row
    that repeats an id is a candidate of its own; of queries that share an id
    one is taken; rows without an id take no part. Any number of queries runs, in blocks of bounded size.
    """
    spark = vectors.sparkSession
    vectors = vectors.where("vec_id is not null")
    queries = queries.where("vec_id is not null").dropDuplicates(["vec_id"])
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    path = fresh_path(spark, "llm")
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        found = _best_of_partitions(vectors, rows["vec_id"].to_numpy(), _matrix(rows["terms"].combine_chunks()), k)
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        ranked.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path)
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(path)


def _matrix(terms: pa.Array) -> np.ndarray:
    """Rows of terms, filled up with zeros to the longest."""
    terms = terms.combine_chunks() if isinstance(terms, pa.ChunkedArray) else terms
    lengths = np.diff(terms.offsets.to_numpy())
    out = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = terms.flatten().to_numpy()
    return out


def _best_of_partitions(vectors: DataFrame, query_ids: np.ndarray, query_terms: np.ndarray, k: int) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast((query_ids, query_terms))
    ship_code()

    def run(batches):
        ids, terms = shared.value
        best_score = np.zeros((len(ids), 0), np.int64)
        best_id = np.zeros((len(ids), 0), np.int64)
        best_real = np.zeros((len(ids), 0), bool)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                own = part.column("vec_id").to_numpy()
                score = scatter(terms, _matrix(part.column("terms")))
                # The rows so far and the new ones, best first; a query's own row last.
                score = np.hstack([best_score, score])
                vec = np.hstack([best_id, np.broadcast_to(own, (len(ids), len(own)))])
                real = np.hstack([best_real, own != ids[:, None]])
                order = np.lexsort((vec, -score, ~real), axis=1)[:, :k]
                best_score, best_id, best_real = (np.take_along_axis(a, order, 1) for a in (score, vec, real))
        query = np.broadcast_to(ids[:, None], best_id.shape)[best_real]
        yield pa.RecordBatch.from_arrays(
            [pa.array(a, pa.int64()) for a in (query, best_id[best_real], best_score[best_real])],
            names=["query_id", "vec_id", "score"],
        )

    return vectors.select("vec_id", "terms").mapInArrow(run, "query_id long, vec_id long, score long")


def scatter(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Scores of every query for every row, added up term by term. A term that
    few hold is added in their places only; for others, adding zeros too costs
    less than picking places."""
    scores = np.zeros((len(queries), len(rows)), np.int64)
    weighted = np.empty_like(scores)
    for asked, held in zip(np.ascontiguousarray(queries.T), np.ascontiguousarray(rows.T)):
        asking, postings = np.flatnonzero(asked), np.flatnonzero(held)
        if len(asking) * len(postings) * _PICKING < scores.size:
            scores[np.ix_(asking, postings)] += np.multiply.outer(asked[asking], held[postings])
        else:
            scores += np.multiply.outer(asked, held, out=weighted)
    return scores

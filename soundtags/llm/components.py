"""Connected components of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundtags.llm.batches import written


def _ranked(node: str) -> Column:
    return F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("id"))


def components(links: DataFrame) -> DataFrame:
    """node and root for every node of ``links`` (columns a and b, long).

    Nodes with a path between them have the same root. Each round joins every
    node to the neighbour whose hashed id is smallest, which on average removes
    a fixed part of the nodes, so rounds grow with the logarithm of the longest
    path. Counts and minima combine before they are exchanged, and joins on a
    node with very many links are split by adaptive execution. Self links and
    repeated links do no harm; links with a null are passed over.
    """
    links = written(links.select(F.col("a").cast("long"), F.col("b").cast("long")).dropna().distinct())
    names = None
    while not names or not links.where("a <> b").isEmpty():
        ways = links.union(links.select("b", "a"))
        near = ways.groupBy("a").agg(F.min(_ranked("b")).alias("near"))
        roots = written(near.select(F.col("a").alias("node"), F.least("near", _ranked("a"))["id"].alias("root")))
        names = roots if names is None else written(
            names.join(roots.toDF("root", "next"), "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        )
        links = written(
            links.where("a <> b").join(roots.toDF("a", "x"), "a").join(roots.toDF("b", "y"), "b")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where("a <> b").distinct()
        )
    return names

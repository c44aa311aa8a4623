"""Toxicity by class-conditional Kneser-Ney models.

Each class, toxic and ordinary, has a model of the expressions (lower-cased
words) that a text uses. Expressions that occur about equally often in both
classes tell nothing and share one entry, ``OTHER``. A fixed discount, in
proportion to the class's size, is taken off every count of a class. Exactly the
discounted mass is dealt out by backoff counts that both classes have in common:
in how many contexts, which are preceding words anywhere in the corpus, an
expression occurs. So the probabilities of each class sum to 1, backoff favours
neither class, and a rare expression is never impossible.
A text's value is the difference of the two log-likelihoods by expression; a
logistic curve fitted on labelled texts kept out of the counts turns it into a
score.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundtags.llm.batches import map_batches, sample_by_hash, texts, written
from soundtags.session import ship_code

MAX_LABELLED = 20_000  # labelled texts used to fit
DISCOUNT = 0.75  # taken off each count of the smaller class
OTHER = b""  # stands for all expressions that tell nothing
# ASCII bytes that are not letters separate words.
_SPACES = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def expressions(text: bytes) -> list[bytes]:
    """The lower-cased words of a text."""
    return text.decode("utf-8", "replace").lower().encode().translate(_SPACES).split()


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", deviation: float = 3.0) -> tuple[dict, float, float]:
    """Log-likelihood ratios by expression, and the score curve's slope and offset.

    ``labels`` holds doc_id and the 0/1 ``label``; rows with a null in either,
    or without a document, are passed over. At most ``MAX_LABELLED`` labelled
    texts are used, which also bounds the expressions of the model; the shared
    backoff counts come from every document. An expression has an entry of its
    own if its count in the toxic class lies more than ``deviation`` standard
    errors from what its count in both classes lets expect. Without labels of
    both classes no expression is evidence, and all texts score alike.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    known = sample_by_hash(known, F.col("doc_id"), MAX_LABELLED)
    known = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    # Equal texts fall on the same side: they never count and calibrate at once.
    known = known.withColumn("counted", F.xxhash64(F.coalesce("text", F.lit(""))) % 4 != 0)

    split = written(_class_counts(known.where("counted")))
    totals = split.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("ordinary", "toxic"))).first()
    ratios = {}
    if totals.ordinary and totals.toxic:
        expected = (F.col("ordinary") + F.col("toxic")) * (totals.toxic / (totals.ordinary + totals.toxic))
        telling = split.where(F.abs(F.col("toxic") - expected) > deviation * F.sqrt(expected + 1)).collect()
        contexts = _contexts(documents, {bytes(r.expression) for r in telling})
        rate = DISCOUNT / min(totals)
        toxic, ordinary = (
            likelihoods({bytes(r.expression): r[c] for r in telling}, totals[c], contexts, rate * totals[c]) for c in ("toxic", "ordinary")
        )
        ratios = {w: math.log(toxic[w] / ordinary[w]) for w in contexts if toxic[w] and ordinary[w]}
    return ratios, *_curve(known.where("not counted"), ratios)


def likelihoods(counts: dict[bytes, int], total: int, contexts: dict[bytes, int], discount: float = DISCOUNT) -> dict[bytes, float]:
    """One class's probability of each expression in ``contexts``, which holds
    the shared backoff counts. What ``counts`` leaves of ``total`` is ``OTHER``."""
    counts = {**counts, OTHER: total - sum(counts.values())}
    backoff = sum(min(n, discount) for n in counts.values()) / total / max(1, sum(contexts.values()))
    return {w: max(0.0, counts.get(w, 0) - discount) / total + backoff * n for w, n in contexts.items()}


def score(documents: DataFrame, model: tuple[dict, float, float]) -> DataFrame:
    """doc_id and score (0 to 1) of every document; a null or empty text has
    no evidence and gets the score of a text with equal likelihoods."""
    _, slope, offset = model
    return _values(documents.select("doc_id", "text"), model[0]).select(
        "doc_id", (1 / (1 + F.exp(-(F.col("value") * slope + offset)))).alias("score")
    )


def without_toxic(documents: DataFrame, model: tuple[dict, float, float], threshold: float) -> DataFrame:
    """The rows of ``documents`` whose text scores below ``threshold``."""
    ratios, slope, offset = model
    shared = documents.sparkSession.sparkContext.broadcast(ratios)
    ship_code()

    @F.pandas_udf("double")
    def value(column: pd.Series) -> pd.Series:
        return pd.Series([evidence((text or "").encode(), shared.value) for text in column], dtype=float)

    return documents.where(1 / (1 + F.exp(-(value("text") * slope + offset))) < threshold)


def evidence(text: bytes, ratios: dict) -> float:
    """Difference of the two log-likelihoods of a text's distinct expressions,
    divided by their number."""
    words = set(expressions(text))
    telling = [ratios[w] for w in words if w in ratios]
    return (math.fsum(telling) + (len(words) - len(telling)) * ratios.get(OTHER, 0.0)) / max(1, len(words))


def _class_counts(known: DataFrame) -> DataFrame:
    """In how many texts of each class an expression occurs."""

    def make():
        def count(batch):
            classes = (Counter(), Counter())
            for text, label in zip(texts(batch["text"]), batch["label"].to_pylist()):
                classes[label > 0].update(set(expressions(text)))
            words = list(classes[0].keys() | classes[1].keys())
            return words, [classes[0][w] for w in words], [classes[1][w] for w in words]

        return lambda batch: [pa.array(c, t) for c, t in zip(count(batch), (pa.binary(), pa.int64(), pa.int64()))]

    parts = map_batches(known.select("text", "label"), make, "expression binary, ordinary long, toxic long")
    return parts.groupBy("expression").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def _contexts(documents: DataFrame, telling: set[bytes]) -> dict[bytes, int]:
    """After how many different words of the corpus each telling expression
    occurs, and any other (``OTHER``). A text's start counts as a word."""
    shared = documents.sparkSession.sparkContext.broadcast(telling)

    def make():
        def pairs(batch):
            after: dict[bytes, set[bytes]] = {OTHER: set()}
            for text in texts(batch["text"]):
                words = expressions(text)
                before = [b"", *words[:-1]]
                if shared.value.isdisjoint(words):
                    after[OTHER].update(before[: len(words)])
                else:
                    for context, word in zip(before, words):
                        after.setdefault(word if word in shared.value else OTHER, set()).add(context)
            owner = [w for w, found in after.items() for _ in found]
            return [pa.array(owner, pa.binary()), pa.array([_signed(c) for found in after.values() for c in found], pa.int64())]

        return pairs

    found = map_batches(documents.select("text"), make, "expression binary, context long").distinct()
    counts = {bytes(r.expression): r["n"] for r in found.groupBy("expression").agg(F.count("*").alias("n")).collect()}
    return {w: counts.get(w, 0) for w in (OTHER, *telling)}


def _signed(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def _values(documents: DataFrame, ratios: dict) -> DataFrame:
    """Adds ``value``: the evidence of each text."""
    shared = documents.sparkSession.sparkContext.broadcast(ratios)
    keep = [c for c in documents.columns if c != "text"]
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "text")

    def make():
        ratio = shared.value
        return lambda batch: [*(batch[c] for c in keep), pa.array([evidence(t, ratio) for t in texts(batch["text"])], pa.float64())]

    return map_batches(documents, make, f"{types}, value double")


def _curve(known: DataFrame, ratios: dict) -> tuple[float, float]:
    """Slope and offset of a logistic curve from value to label."""
    rows = _values(known.select("label", "text"), ratios).toPandas()
    x, y = rows["value"].to_numpy(float), (rows["label"].to_numpy() > 0).astype(float)
    scale = float(np.abs(x).mean()) if len(x) else 0.0
    if not scale or y.min() == y.max():
        return 100.0, -2.0  # too few labels to calibrate: about 2 % excess reads as even odds
    a = np.column_stack([x / scale, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(50):  # Newton steps with a small ridge, which also holds when classes separate
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.01 * np.eye(2), a.T @ (p - y) + 0.01 * w)
        w -= step
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0] / scale), float(w[1])

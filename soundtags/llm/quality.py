"""Text quality by nearest-neighbour voting in a latent-semantic space.

Terms are byte pairs and marks of repetition, weighted by TF-IDF and projected
on the leading singular directions of a bounded sample of labelled texts. The
sample's vectors and labels are broadcast; every document is compared with all
of them in blocks of exact cosine products, and its most similar neighbours
vote with their similarity as weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundtags.llm.batches import map_batches, sample_by_hash, texts

MAX_LABELLED = 4_000  # labelled texts that are fitted and vote
DIRECTIONS = 64  # length of a latent vector
NEIGHBOURS = 9  # votes for each document
SHARPNESS = 8  # power of the similarity that weights a vote
_PAIRS = 1 << 16
_REPEATS = 8  # terms that mark repeated words follow the byte pairs
_FEW = 8  # and then terms that mark few distinct words
_STRETCH = 50  # words among which distinct ones are counted, so that length has no part
_TERMS = 8_192  # terms that are held for all labelled texts at a time
_BLOCK = 256  # documents compared at a time


def term_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Term ids and their damped counts: byte pairs, then how much of the text
    repeats the word before and how few of its words are distinct."""
    data = np.frombuffer(text, np.uint8)
    pairs = np.bincount(data[:-1].astype(np.int64) * 256 + data[1:], minlength=1) if len(data) > 1 else np.zeros(1)
    ids = np.flatnonzero(pairs)
    values = np.log1p(pairs[ids])
    words = text.split()
    if len(words) > 1:
        norm = float(np.sqrt((values**2).sum()))
        repeated = sum(a == b for a, b in zip(words, words[1:])) / (len(words) - 1)
        step = int(np.ceil(repeated * (_REPEATS - 1)))  # 0: no word repeats the one before
        if repeated > 0.05:
            ids = np.append(ids, _PAIRS + np.arange(1, step + 1))
            values = np.append(values, np.full(step, norm / 2))
        distinct = sum(len(set(words[i : i + _STRETCH])) for i in range(0, len(words), _STRETCH)) / len(words)
        step = int(np.ceil((1 - 2 * distinct) * (_FEW - 1)))  # 0 and below: half of the words or more are distinct
        if step > 0:
            ids = np.append(ids, _PAIRS + _REPEATS + np.arange(1, step + 1))
            values = np.append(values, np.full(step, norm / 2))
    return ids, values


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality") -> dict:
    """The latent space and the labelled vectors in it.

    ``labels`` holds doc_id and the 0/1 ``label``; rows with a null in either,
    or without a document, are passed over. At most ``MAX_LABELLED`` texts are
    used, and only their term counts reach the driver.
    """
    known = labels.select("doc_id", F.col(label).cast("double").alias("label")).dropna()
    known = sample_by_hash(known, F.col("doc_id"), MAX_LABELLED)
    known = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")

    def make():
        def count(batch):
            rows = [term_counts(t) for t in texts(batch["text"])]
            return batch["doc_id"], batch["label"], [r[0].astype(np.int32) for r in rows], [r[1].astype(np.float32) for r in rows]

        return lambda batch: [
            c if isinstance(c, pa.Array) else pa.array(c, t)
            for c, t in zip(count(batch), (None, None, pa.list_(pa.int32()), pa.list_(pa.float32())))
        ]

    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, label double, ids array<int>, counts array<float>"
    rows = map_batches(known, make, schema).toArrow().sort_by("doc_id")
    ids, counts = (rows[c].combine_chunks() for c in ("ids", "counts"))
    n, terms = len(rows), _PAIRS + _REPEATS + _FEW
    row = np.repeat(np.arange(n), np.diff(ids.offsets.to_numpy()))
    ids, counts = ids.flatten().to_numpy(), counts.flatten().to_numpy()

    present = np.bincount(ids, minlength=terms)
    used = np.flatnonzero(present >= 2)
    weight = np.zeros(terms, np.float32)
    weight[used] = np.log((1 + n) / (1 + present[used])) + 1
    place = np.full(terms, -1, np.int32)
    place[used] = np.arange(len(used))
    own = place[ids] >= 0
    row, at, entries = row[own], place[ids[own]], counts[own] * weight[ids[own]]
    entries /= np.sqrt(np.bincount(row, entries**2, n))[row]

    def columns(start):
        table = np.zeros((n, min(_TERMS, len(used) - start)), np.float32)
        inside = (at >= start) & (at < start + _TERMS)
        table[row[inside], at[inside] - start] = entries[inside]
        return table

    products = np.zeros((n, n))
    for start in range(0, len(used), _TERMS):
        table = columns(start)
        products += table @ table.T
    # The left singular vectors of the smaller side give the directions.
    values, vectors = np.linalg.eigh(products) if n else (np.zeros(0), np.zeros((0, 0)))
    lead = np.flatnonzero(values > 1e-6)[-DIRECTIONS:]
    values, vectors = np.sqrt(values[lead]), vectors[:, lead]
    directions = np.zeros((len(used), len(lead)), np.float32)
    for start in range(0, len(used), _TERMS):
        directions[start : start + _TERMS] = columns(start).T @ (vectors / values).astype(np.float32)
    return {
        "place": place,
        "weight": weight,
        "directions": directions,
        "vectors": _unit((vectors * values).astype(np.float32)),
        "labels": rows["label"].to_numpy().astype(np.float32),
    }


def score(documents: DataFrame, model: dict) -> DataFrame:
    """doc_id and score of every document: the weighted share of neighbours
    labelled 1. A text without any term the model knows, so also a null or
    empty one, has no neighbours and gets 0, as does every text when there are
    no labels at all."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def make():
        m = shared.value

        def latent(text):
            ids, counts = term_counts(text)
            place = m["place"][ids]
            own = place >= 0
            return (counts[own] * m["weight"][ids[own]]) @ m["directions"][place[own]]

        def vote(batch):
            scores, block = [], []
            for text in texts(batch["text"]):
                block.append(latent(text))
                if len(block) == _BLOCK:
                    scores.append(neighbour_votes(np.array(block), m["vectors"], m["labels"]))
                    block = []
            if block:
                scores.append(neighbour_votes(np.array(block), m["vectors"], m["labels"]))
            return [batch["doc_id"], pa.array(np.concatenate(scores), pa.float64())]

        return vote

    return map_batches(documents.select("doc_id", "text"), make, f"doc_id {dict(documents.dtypes)['doc_id']}, score double")


def neighbour_votes(vectors: np.ndarray, known: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Similarity-weighted mean label of each vector's nearest labelled ones."""
    if not len(known):
        return np.zeros(len(vectors))
    cosine = _unit(vectors.astype(np.float32)) @ known.T
    k = min(NEIGHBOURS, len(known))
    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(cosine, near, 1), 0).astype(np.float64) ** SHARPNESS
    total = weight.sum(1)
    return np.divide((weight * labels[near]).sum(1), total, out=np.zeros(len(vectors)), where=total > 0)


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, length, out=np.zeros_like(rows), where=length > 0)

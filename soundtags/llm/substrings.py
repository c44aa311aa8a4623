"""Removal of long passages that repeat across documents, by level-wise doubling.

Short windows come first, and each level about doubles their length: 7, 13 and
25 words for full windows of 50. At a level, the short window with the smallest
hash stands for each full window. Where it occurs in one document alone, the full
window cannot repeat and drops out; only the survivors are extended to the next
level, until none are left or the full length is reached. Full windows in a row
that share their short window form a stretch; equal stretches are compared as
one, and window by window only where stretches with the same short window
differ, which is at the edges of passages.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundtags.llm.batches import map_batches, mix, texts, windows, word_hashes, written

SHORTEST = 7  # words of the first windows, or a little more
_STEP = np.uint64(0x9E3779B97F4A7C15)


def levels(length: int) -> list[int]:
    """Lengths of the short windows, each about twice the one before."""
    found = [-(-length // 2)]
    while found[0] >= 2 * SHORTEST - 1:
        found.insert(0, -(-found[0] // 2))
    return found


def stretches(hashes: np.ndarray, length: int, short: int, spans: list[dict] | None = None) -> tuple[np.ndarray, ...]:
    """Short-window hash, content hash, first window and number of windows of
    every stretch of a text, given its word hashes. ``spans`` (start, n) are the
    full windows still in question; by default all are."""
    full = windows(hashes, length)
    at = np.arange(len(full)) if spans is None else _places(spans, len(full))
    if not len(at):
        return (np.empty(0, np.int64),) * 4
    part = windows(hashes, short)
    reach = len(part) - len(full) + 1  # short windows in a full one
    size = 1
    while size * 2 <= reach:
        part = np.minimum(part[:-size], part[size:])
        size *= 2
    anchor = np.minimum(part[: len(full)], part[reach - size : reach - size + len(full)])[at]
    start = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (np.diff(at) > 1)))
    count = np.diff(np.append(start, len(at)))
    place = (np.arange(len(at)) - np.repeat(start, count)).astype(np.uint64)
    content = np.add.reduceat(mix(full[at] + place * _STEP), start)
    return anchor[start].view(np.int64), content.view(np.int64), at[start], count


def _places(spans: list[dict], windows: int) -> np.ndarray:
    """The windows that ``spans`` cover. Rows that share a doc_id may be shorter
    than what was found in another."""
    covered = np.zeros(windows, bool)
    for span in spans:
        covered[span["start"] : span["start"] + span["n"]] = True
    return np.flatnonzero(covered)


def _survivors(documents: DataFrame, length: int, short: int) -> DataFrame:
    """The stretches of ``documents`` whose short window occurs in more than one
    document, with the smallest doc_id of it (``first``) and whether stretches
    with that short window differ."""
    kind = dict(documents.dtypes)["doc_id"]

    def make():
        def work(batch):
            spans = batch["spans"].to_pylist() if "spans" in batch else [None] * len(batch["text"])
            rows = [stretches(word_hashes(t), length, short, s) for t, s in zip(texts(batch["text"]), spans)]
            owner = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
            return [batch["doc_id"].take(pa.array(owner)), *(pa.array(np.concatenate(c), pa.int64()) for c in zip(*rows))]

        return work

    found = written(map_batches(documents, make, f"doc_id {kind}, anchor long, content long, start long, n long"))
    anchors = written(
        found.groupBy("anchor")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), (F.min("content") != F.max("content")).alias("differ"))
        .where("first < last").drop("last")
    )
    return written(found.join(anchors, "anchor"))


def _spans(found: DataFrame) -> DataFrame:
    """The stretches of each document as one list; a document's length bounds it."""
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))


def repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """doc_id and ``spans``: the words (from, to) that lie in a window of
    ``length`` words which also starts in a document with a smaller doc_id.

    Documents without such a window are left out. Rows that share a doc_id are
    one document here: they do not remove each other's words. Rows without a
    doc_id neither lose words nor cause others to.
    """
    documents = documents.select("doc_id", "text")
    kind = dict(documents.dtypes)["doc_id"]
    alive = None
    for short in levels(length):
        alive = _survivors(documents if alive is None else documents.join(_spans(alive), "doc_id"), length, short)
        if alive.isEmpty():
            break

    # Stretches of one content: every document but the first repeats all of it.
    whole = alive.where("not differ and doc_id > first")
    mixed = alive.where("differ").drop("first")
    firsts = written(mixed.groupBy("anchor", "content").agg(F.min("doc_id").alias("first")))
    mixed = written(mixed.join(firsts, ["anchor", "content"]))
    whole = whole.select("doc_id", "start", "n").union(mixed.where("doc_id > first").select("doc_id", "start", "n"))

    # The first document of each content is compared with other contents.
    asked = _spans(mixed.where("doc_id = first"))

    def make_windows():
        def work(batch):
            owner, start, value = [], [], []
            spans = batch["spans"].to_pylist()
            for row, text in enumerate(texts(batch["text"])):
                full = windows(word_hashes(text), length).view(np.int64)
                at = _places(spans[row], len(full))
                owner.append(np.full(len(at), row))
                start.append(at)
                value.append(full[at])
            return [batch["doc_id"].take(pa.array(np.concatenate(owner))), pa.array(np.concatenate(start), pa.int64()), pa.array(np.concatenate(value), pa.int64())]

        return work

    single = written(map_batches(documents.join(asked, "doc_id"), make_windows, f"doc_id {kind}, start long, value long"))
    first = written(single.groupBy("value").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last"))
    single = single.join(first.drop("last"), "value").where("doc_id > first").select("doc_id", "start", F.lit(1).cast("long").alias("n"))

    spans = F.struct(F.col("start").alias("from"), (F.col("start") + F.col("n") + (length - 1)).alias("to"))
    return whole.union(single).groupBy("doc_id").agg(F.collect_list(spans).alias("spans"))


def without_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words, joined by one space.

    Words are runs of characters between ASCII white space; a null text has
    none. See :func:`repeated_passages` for what is removed.
    """
    return _kept(documents, length, lambda text: text.decode("utf-8", "replace"), "kept string")


def digests(documents: DataFrame, length: int = 50) -> DataFrame:
    """As :func:`without_passages`, with the kept text's SHA-256 in its place."""
    return _kept(documents, length, lambda text: hashlib.sha256(text).hexdigest(), "kept_sha256 string")


def _kept(documents: DataFrame, length: int, result, column: str) -> DataFrame:
    spans = repeated_passages(documents, length)
    kind = dict(documents.dtypes)["doc_id"]

    def make():
        def work(batch):
            words_in, removed, kept = [], [], []
            for text, spans in zip(texts(batch["text"]), batch["spans"].to_pylist()):
                words = text.split()
                gone = np.zeros(len(words) + 1, np.int64)
                for span in spans or ():
                    gone[min(span["from"], len(words))] += 1
                    gone[min(span["to"], len(words))] -= 1
                gone = gone.cumsum()[:-1] > 0
                words_in.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(result(b" ".join(w for w, g in zip(words, gone) if not g) if removed[-1] else b" ".join(words)))
            return [batch["doc_id"], pa.array(words_in, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]

        return work

    joined = documents.select("doc_id", "text").join(spans, "doc_id", "left")
    return map_batches(joined, make, f"doc_id {kind}, n_words long, n_removed long, {column}")

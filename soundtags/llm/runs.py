"""Stretches of words that repeat periodically, such as looped output.

A run is a stretch whose words recur after each period and that no neighbour
continues. Its first two periods start a maximal pair: two places from which the
text goes on alike for a while, with different words before them and after that.
A suffix array of a text and the tree of its common-prefix intervals hold all
such pairs. The tree is walked from its leaves to its root. Every interval keeps
its places in lists by the word to their left, so places with the same left word
never form a pair; and in cells as wide as a pair may lie apart, so that only
near places are looked at. A pair near enough to its length is a run; nothing
has to be extended.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from soundtags.llm.batches import map_batches, mix, texts, windows, word_hashes

WORDS = 24  # least length of a run
PERIODS = 3  # least number of periods in it


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all suffixes in order, and how many symbols each has in
    common with the one before it (0 for the first)."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1
    ranks, size = [rank], 1  # rank k orders the suffixes by their first 2**k symbols
    while rank.max(initial=0) < n and size < n:
        pair = rank * (n + 1)
        pair[: n - size] += rank[size:]
        rank = np.unique(pair, return_inverse=True)[1].astype(np.int64) + 1
        ranks.append(rank)
        size *= 2
    order = np.argsort(rank, kind="stable")
    left, right, common = order[:-1].copy(), order[1:].copy(), np.zeros(n, np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(left, right) + (1 << k) <= n)
        same = inside[ranks[k][left[inside]] == ranks[k][right[inside]]]
        common[same + 1] += 1 << k
        left[same] += 1 << k
        right[same] += 1 << k
    return order, common


class Places:
    """Places of one interval of the tree, by cell and by left word."""

    def __init__(self, place: int, before: int):
        self.shift = 63  # a cell is 2**shift wide, which is more than pairs may lie apart
        self.cells: dict[int, dict[int, list[int]]] = {0: {before: [place]}}
        self.size = 1

    def narrow(self, reach: int) -> None:
        """Make cells smaller once pairs must be nearer."""
        if reach.bit_length() < self.shift:
            old, self.cells, self.shift = self.cells, {}, reach.bit_length()
            for lists in old.values():
                for before, places in lists.items():
                    for place in places:
                        self.cells.setdefault(place >> self.shift, {}).setdefault(before, []).append(place)
            for lists in self.cells.values():
                for places in lists.values():
                    places.sort()

    def add(self, place: int, before: int) -> None:
        insort(self.cells.setdefault(place >> self.shift, {}).setdefault(before, []), place)
        self.size += 1

    def near(self, place: int, before: int):
        """The nearest places on both sides with another left word."""
        cell = place >> self.shift
        for at in (cell - 1, cell, cell + 1):
            for word, places in self.cells.get(at, {}).items():
                if word != before:
                    k = bisect_left(places, place)
                    yield from places[max(0, k - 1) : k + 1]

    def __iter__(self):
        for lists in self.cells.values():
            for before, places in lists.items():
                for place in places:
                    yield place, before


def maximal_pairs(order: np.ndarray, common: np.ndarray, before: np.ndarray, words: int, periods: int):
    """(start, end, period) of maximal pairs that are runs; a run may come with
    multiples of its period too. ``before`` names the word left of each place."""
    # Of a run of n words with period p, n - p are common to its pair.
    least = max(1, -(-words * (periods - 1) // periods))
    stack: list[tuple[int, Places]] = []  # intervals not yet closed, common lengths ascending
    places: Places | None = None  # of the interval that ends at the suffix before
    previous = -1

    def joined(a: Places, b: Places, length: int):
        """Both intervals as one; pairs between them have ``length`` in common."""
        reach = length // (periods - 1)
        if a.size < b.size:
            a, b = b, a
        a.narrow(reach)
        members = list(b)
        for place, word in members:
            for other in a.near(place, word):
                period = abs(place - other)
                if period <= reach and length + period >= words:
                    found.append((min(place, other), max(place, other) + length, period))
        for place, word in members:
            a.add(place, word)
        return a

    found: list[tuple[int, int, int]] = []
    for place, length in zip(order.tolist(), common.tolist()):
        # Close the intervals that the next suffix does not belong to.
        while stack and stack[-1][0] > length:
            depth, earlier = stack.pop()
            places = joined(earlier, places, depth)
        if length >= least:
            if places is None:
                places = Places(previous, int(before[previous]))
            if stack and stack[-1][0] == length:
                places = joined(stack.pop()[1], places, length)
            stack.append((length, places))
            places = Places(place, int(before[place]))
        else:
            places = None
        previous = place
    while stack:
        depth, earlier = stack.pop()
        places = joined(earlier, places, depth)
    return found


def runs(hashes: list[np.ndarray], words: int = WORDS, periods: int = PERIODS) -> list[np.ndarray]:
    """For each text, given its word hashes, rows of start, length and smallest
    period of every run of at least ``words`` words and ``periods`` periods,
    ordered by start, then period."""
    # Two places of a run have this many words in common; texts in which no
    # window of that size comes twice have none.
    size = -(-words * (periods - 1) // periods)
    empty = np.empty((0, 3), np.int64)
    result = [empty] * len(hashes)
    asked = []
    for k, text in enumerate(hashes):
        found = windows(text, size)
        if len(found) > 1:
            found = np.sort(found)
            if (found[1:] == found[:-1]).any():
                asked.append(k)
    if not asked:
        return result
    # All texts at once: a word is another symbol in each, so none goes on into the next.
    start = np.concatenate([[0], np.cumsum([len(hashes[k]) for k in asked])])
    symbols = np.concatenate([mix(hashes[k] + mix(np.full(1, i + 1, np.uint64))) for i, k in enumerate(asked)])
    before = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    before = np.concatenate([[0], before[:-1]])
    before[start[:-1]] = -1 - np.arange(len(asked))  # no word to the left
    found = maximal_pairs(*suffix_order(symbols), before, words, periods)
    smallest: dict[tuple[int, int], int] = {}
    for begin, end, period in found:
        smallest[begin, end] = min(period, smallest.get((begin, end), period))
    if smallest:
        rows = np.array([(b, e - b, p) for (b, e), p in smallest.items()], np.int64)
        rows = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
        owner = np.searchsorted(start, rows[:, 0], "right") - 1
        rows[:, 0] -= start[owner]
        for i in np.unique(owner):
            result[asked[i]] = rows[owner == i]
    return result


def repeated(found: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a run after its first period."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, found[:, 0] + found[:, 2], 1)
    np.add.at(edges, found[:, 0] + found[:, 1], -1)
    return edges.cumsum()[:-1] > 0


def collapsed(documents: DataFrame) -> DataFrame:
    """doc_id, ``runs`` (start, length and period in words) of every document,
    and its words joined by one space, without those that a run repeats.

    Words are runs of characters between ASCII white space; a null or empty text
    has none. Rows are taken one by one, so repeated rows do no harm.
    """

    def result(found: np.ndarray, kept: bytes) -> tuple:
        return [dict(zip(("start", "length", "period"), row)) for row in found.tolist()], kept.decode("utf-8", "replace")

    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    return _collapsed(documents, result, "runs array<struct<start: long, length: long, period: long>>, kept string", (pa.list_(run), pa.string()))


def digests(documents: DataFrame) -> DataFrame:
    """As :func:`collapsed`, in figures for an audit: the number of runs; start,
    length, period and exponent (thousandths of length by period) of the run
    with the greatest exponent, null without a run; and SHA-256 digests of all
    runs and of the kept words. Of equal exponents the first run counts, then
    the one with the smallest period."""

    def result(found: np.ndarray, kept: bytes) -> tuple:
        most = (None,) * 4
        for start, length, period in found.tolist():
            if most[0] is None or length * most[2] > most[1] * period:
                most = start, length, period, 1000 * length // period
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in found.tolist())
        return len(found), *most, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest()

    names = "n_runs", "start", "length", "period", "exponent_milli"
    schema = ", ".join(f"{name} long" for name in names) + ", runs_sha256 string, collapsed_sha256 string"
    return _collapsed(documents, result, schema, (pa.int64(),) * 5 + (pa.string(),) * 2)


def _collapsed(documents: DataFrame, result, schema: str, types: tuple) -> DataFrame:
    def make():
        def work(batch):
            rows, batch_texts = [], list(texts(batch["text"]))
            for text, found in zip(batch_texts, runs([word_hashes(text) for text in batch_texts])):
                words = text.split()
                if len(found):
                    words = [w for w, again in zip(words, repeated(found, len(words))) if not again]
                rows.append(result(found, b" ".join(words)))
            return [batch["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*rows), types))]

        return work

    kind = dict(documents.dtypes)["doc_id"]
    return map_batches(documents.select("doc_id", "text"), make, f"doc_id {kind}, {schema}", rows=200)

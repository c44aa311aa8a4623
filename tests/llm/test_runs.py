"""Runs of words against a plain search by period."""

from __future__ import annotations

import hashlib
import random

import pytest
from brute import words

from soundtags.llm import runs
from soundtags.llm.batches import word_hashes


def plain_runs(text, least=24, periods=3):
    """(start, length, smallest period) by comparing the words with themselves,
    each period in turn."""
    found = {}
    for period in range(1, len(text) // periods + 1):
        start = 0
        while start + period < len(text):
            end = start
            while end + period < len(text) and text[end] == text[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, periods * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def looping():
    """Texts with short and long loops, one inside the other and side by side."""
    source = random.Random(11)

    def text():
        letters = [f"w{k}" for k in range(source.choice([1, 2, 2, 3, 5, 50]))]
        out = []
        for _ in range(source.randint(0, 12)):
            part = source.choices(letters, k=source.randint(1, 12))
            out += (part * 40)[: source.randint(1, 90)]
        return out

    return [text() for _ in range(250)]


@pytest.mark.parametrize("least, periods", [(24, 3), (4, 2), (9, 4)])
def test_runs_equal_a_plain_search(looping, least, periods):
    total = 0
    for k in range(0, len(looping), 10):
        texts = looping[k : k + 10]
        found = runs.runs([word_hashes(" ".join(t).encode()) for t in texts], least, periods)
        for text, rows in zip(texts, found):
            want = plain_runs(text, least, periods)
            total += len(want)
            assert [tuple(r) for r in rows.tolist()] == want
    assert total > 100


def test_a_phrase_in_many_surroundings_is_no_run():
    phrase = [f"p{k}" for k in range(20)]
    text = [w for k in range(5_000) for w in [f"line{k}", *phrase]]
    assert len(runs.runs([word_hashes(" ".join(text).encode())])[0]) == 0


def test_long_loops():
    for period in (1, 2, 1_000):
        text = " ".join(f"w{k % period}" for k in range(60_000))
        assert runs.runs([word_hashes(text.encode())])[0].tolist() == [[0, 60_000, period]]


def _wanted(doc_id, text):
    found, w = plain_runs(words(text)), words(text)
    gone = {k for s, n, p in found for k in range(s + p, s + n)}
    most = max(found, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
    lines = "".join(f"{s},{n},{p}\n" for s, n, p in found)
    kept = " ".join(x for k, x in enumerate(w) if k not in gone)
    digest = [hashlib.sha256(t.encode()).hexdigest() for t in (lines, kept)]
    return (doc_id, len(found), *((*most, 1000 * most[1] // most[2]) if most else (None,) * 4), *digest), found, kept


def test_odd_documents(spark, odd_frame, odd_documents, looping):
    rows = [(i, t) for i, t in odd_documents if i != 60] + [(1000 + k, " \n".join(t)) for k, t in enumerate(looping[:60])] + [(None, "a b " * 20), (1000, "twice")]
    table = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, runs int").repartition(3)
    want = [_wanted(i, t) for i, t in rows]
    order = lambda found: sorted(found, key=repr)
    assert order(map(tuple, runs.digests(table).collect())) == order(w[0] for w in want)
    kept = order((r.doc_id, [tuple(x) for x in r.runs], r.kept) for r in runs.collapsed(table).collect())
    assert kept == order((w[0][0], w[1], w[2]) for w in want)
    assert runs.digests(odd_frame.limit(0)).count() == 0

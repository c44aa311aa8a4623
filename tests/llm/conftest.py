"""Small made-up documents with the odd rows that text tables hold."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """A function that makes invented prose of some words."""
    source = random.Random(7)
    vocabulary = ["".join(source.choices("abcdeilmnorstu", k=source.randint(2, 7))) for _ in range(900)]
    return lambda n, seed: random.Random(seed).choices(vocabulary, k=n)


@pytest.fixture(scope="session")
def odd_documents(prose):
    """(doc_id, text): copies, near copies, chains of near copies, shared
    passages, null, empty, blank, very short and very long texts."""
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "ONE"), (6, "two words"), (7, "a b c d e"), (8, "A B C D E")]
    base = prose(200, 1)
    rows += [(10 + k, " ".join(base)) for k in range(4)]
    for k in range(12):  # each differs from the text before in a few more words
        base = [*base]
        base[15 * k] = f"changed{k}"
        rows.append((30 - k, " ".join(base)))
    passage = prose(70, 2)
    rows += [(40 + k, " ".join(prose(30 + k, 50 + k) + passage + prose(40, 90 + k))) for k in range(6)]
    rows += [(50, " ".join(["same"] * 400)), (51, " ".join(["same"] * 120)), (52, "x" * 50_000)]
    rows += [(60, " ".join(prose(20_000, 3))), (61, " ".join(prose(80, 4))), (62, " ".join(prose(60, 5)) + " é漢字😀")]
    rows += [(70 + k, " ".join(prose(random.Random(k).randint(1, 120), 200 + k))) for k in range(30)]
    return rows


@pytest.fixture(scope="session")
def odd_frame(spark, odd_documents):
    """The same rows as a table with further columns, some with names that
    operators use themselves, dealt over several partitions."""
    rows = [(i, t, None, "x", i, i) for i, t in odd_documents]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, shard string, slot long, n long").repartition(5)

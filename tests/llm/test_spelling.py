"""Spelling variants against all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from brute import one_edit_apart, spelling_variants

from soundtags.llm import spelling


def _found(frame):
    rows = frame.collect()
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="module")
def counts():
    """Made-up words in families of near ones, some of one repeated letter."""
    source = random.Random(4)
    words = {"a" * n for n in range(5, 12)} | {"abababab", "babababa", "ababababa", "éàüöß", "éàüöss", "eàüöß", "zzzzy"}
    for _ in range(150):
        word = "".join(source.choices("abcde" if source.random() < 0.5 else "elnorstué", k=source.randint(5, 11)))
        for _ in range(source.randint(1, 8)):
            words.add(word)
            at, letter = source.randrange(len(word)), source.choice("aenß")
            word = source.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
            word = word if len(word) >= 5 else word + "ab"
    return {w: source.choice([3, 3, 4, 7, 20, 90, 1000]) for w in sorted(words)}


@pytest.mark.parametrize("often", [0, 3, 10_000])
def test_one_edit_leaves_grams(counts, often):
    """However long grams get, two near words share all but the spoiled ones."""
    text = [spelling._FRONT + w + spelling._BACK for w in counts]
    held = Counter(t[i : i + n] for t in text for n in range(2, spelling.LONGEST) for i in range(len(t) - n + 1))
    frequent = {g for g, n in held.items() if n > often}
    found = {w: spelling.grams(w, frequent) for w in counts}
    pairs = [(a, b) for a in counts for b in counts if len(a) <= len(b) <= len(a) + 1 and one_edit_apart(a, b)]
    assert len(pairs) > 300
    for a, b in pairs:
        (of_a, spoiled_a), (of_b, spoiled_b) = found[a], found[b]
        further = {(gram, start + len(b) - len(a)) for gram, start in of_a}
        shared = len((set(of_a) | further) & set(of_b))
        assert shared >= max(1, len(of_a) - spoiled_a, len(of_b) - spoiled_b), (a, b)


def test_variants_equal_all_pairs(spark, counts):
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    want = spelling_variants(counts)
    assert _found(spelling.variants(table)) == want
    assert sum(w[0] is not None for w in want.values()) > 50
    assert any(w[1] != w[0] for w in want.values() if w[0])  # forms that have a form themselves


def test_words_of_documents(spark):
    rows = [(1, "Colour colour COLOUR color"), (2, "color, color! col0ur"), (3, None), (4, ""), (4, "Éclair éclair Éclair Éclair four four four"), (None, "colour " * 3 + "x" * 9_000)]
    table = spark.createDataFrame([(i, t, "n") for i, t in rows], "doc_id long, text string, word string")
    counts = {r.word: r.n for r in spelling.word_counts(table).collect()}
    assert counts == {"colour": 6, "color": 3, "Éclair": 3}
    assert _found(spelling.variants(spelling.word_counts(table)))["color"] == ("colour", "colour", 3, 1, 6)


def test_no_words(spark):
    assert spelling.variants(spelling.word_counts(spark.createDataFrame([], "doc_id long, text string"))).count() == 0

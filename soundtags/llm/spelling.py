"""Spelling variants: words that differ by one letter, grouped by the most usual.

Words are found near each other through an index of grams of variable length. A
gram starts with two letters and goes on for as long as it is frequent among the
words, so that lists of words by gram stay short. How many grams one changed,
missing or added letter can spoil is counted for each word; near words have all
others in common, in the same place or, after the edit, one letter further. So
of each word only as many lists as the edit can spoil, and one more, have to be
merged, the shortest ones. Words that meet in them are compared letter by letter.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundtags.llm.batches import map_batches, written

LETTERS = 5  # least length of a word
TIMES = 3  # least number of occurrences
LONGEST = 5  # letters of a gram
# Ends of a word count as letters, so that grams at both ends are told from others;
# with this many, one edit never spoils the first and the last gram of a word.
_FRONT, _BACK = "<" * (LONGEST - 2), ">" * (LONGEST - 2)
_LIST = 16  # words with a gram that make it frequent
_GRAMS = 1_000_000  # frequent grams of one length at most
_WORD = "[A-Za-zÀ-ÿ]+"


def word_counts(documents: DataFrame, letters: int = LETTERS, times: int = TIMES) -> DataFrame:
    """word and n: how often each word occurs in the whole of ``documents``.

    Words are runs of Latin letters, with A-Z read as a-z; shorter and rarer
    ones than asked for are left out. A null text has no words.
    """
    found = documents.select(F.explode(F.regexp_extract_all("text", F.lit(_WORD), F.lit(0))).alias("word"))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = found.groupBy("word").agg(F.count("*").alias("n"))  # before any letter is changed
    counts = counts.where(F.char_length("word") >= letters).groupBy(lower.alias("word")).agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= times)


def grams(word: str, frequent: set[str]) -> tuple[list[tuple[str, int]], int]:
    """The grams of a word with their places, and how many of them one edit can
    spoil. Grams inside another one are left out."""
    text = _FRONT + word + _BACK
    found: list[tuple[str, int]] = []
    edits = [0] * (len(text) + 1)  # spoiled grams by place of the edit, as differences
    reach = 0
    for start in range(len(text) - 1):
        end = start + 2
        while end < len(text) and end - start < LONGEST and text[start:end] in frequent:
            end += 1
        if end <= reach:
            continue
        reach = end
        found.append((text[start:end], start))
        # An edit further left can only make a longer gram that takes this one in,
        # if what lies between is frequent.
        first = start
        while first > max(0, end - LONGEST) and (end - 1 - first < 2 or text[first : end - 1] in frequent):
            first -= 1
        edits[first] += 1
        edits[end] -= 1
    most = now = 0
    for place in range(len(_FRONT) + len(word)):
        now += edits[place]
        if place >= len(_FRONT) - 1:
            most = max(most, now)
    return found, most


def frequent_grams(words: DataFrame) -> set[str]:
    """Grams that go on: those that many words hold. At most ``_GRAMS`` of each
    length, as only these many can each be so frequent."""

    def make():
        def count(batch):
            found = Counter()
            for word in batch["word"].to_pylist():
                text = _FRONT + word + _BACK
                for size in range(2, LONGEST):
                    found.update(text[i : i + size] for i in range(len(text) - size + 1))
            return [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())]

        return count

    letters = words.agg(F.sum(F.char_length("word") + 2 * len(_FRONT))).first()[0] or 0
    counts = map_batches(words.select("word"), make, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    least = max(_LIST, letters // _GRAMS)
    return {row.gram for row in counts.where(F.col("n") > least).select("gram").collect()}


def near_words(words: DataFrame) -> DataFrame:
    """a and b: pairs of different words of ``words`` that one inserted, deleted
    or replaced letter turns into each other, each pair in both directions."""
    shared = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def make():
        def work(batch):
            rows = [(word, most + 1, gram, start) for word in batch["word"].to_pylist() for found, most in [grams(word, shared.value)] for gram, start in found]
            return [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int32(), pa.string(), pa.int32()))]

        return work

    lists = written(map_batches(words.select("word"), make, "word string, asked int, gram string, start int"))
    sizes = lists.groupBy("gram").agg(F.count("*").alias("size"))
    shortest = F.slice(F.array_sort(F.collect_list(F.struct("size", "gram", "start"))), 1, F.first("asked"))
    rare = written(lists.join(sizes, "gram").groupBy("word").agg(shortest.alias("rare")).select("word", F.explode("rare").alias("rare")))

    def listed(shorter: int, earlier: int) -> DataFrame:
        place = F.xxhash64("rare.gram", F.col("rare.start") - earlier, F.char_length("word") - shorter)
        return rare.select("word", place.alias("place"))

    # Words of one length, and each with those that are one letter longer, whose
    # grams after that letter start one letter later.
    others = listed(0, 0).union(listed(1, 0)).union(listed(1, 1))
    pairs = listed(0, 0).withColumnRenamed("word", "a").join(others.withColumnRenamed("word", "b"), "place")
    once = (F.char_length("a") < F.char_length("b")) | (F.col("a") < F.col("b"))
    pairs = written(pairs.where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct())
    return pairs.union(pairs.select("b", "a"))


def variants(words: DataFrame) -> DataFrame:
    """word, form, root, n, n_near and form_n for every row of ``words`` (distinct
    words and how often each occurs, n).

    ``n_near`` counts the word's near words. The most usual of them (of equal
    ones the first in code-point order) is its ``form`` if it occurs at least
    twice as often, and ``form_n`` says how often; else both are null. ``root``
    follows forms to the last; a word without a form is its own root.
    """
    words = written(words.select("word", "n"))
    near = near_words(words).join(words.toDF("b", "near_n"), "b")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("b").alias("form")))
    near = near.groupBy("a").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= 2 * F.col("n")
    found = written(
        words.join(near.withColumnRenamed("a", "word"), "word", "left").select(
            "word", F.when(usual, F.col("best.form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.less")).alias("form_n"),
        )
    )
    # Each step doubles how far a root looks; counts double at each form, so there are few.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.join(roots.toDF("root", "next"), "root", "left")
        roots = written(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

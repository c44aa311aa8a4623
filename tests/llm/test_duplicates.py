"""Near-duplicate texts, repeated passages and components against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from brute import roots, text_components, without_passages

from soundtags.llm import jaccard, substrings, vectors
from soundtags.llm.components import components


def _documents(spark, folder):
    df = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return df, [tuple(r) for r in df.collect()]


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(k, k + 1) for k in range(100, 140)] + [(500, k) for k in range(501, 560)] + [(7, 7), (8, 9), (9, 8), (8, 9)]
    links += [(rng.randint(1000, 1300), rng.randint(1000, 1300)) for _ in range(150)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links + [(None, 3)], "a long, b long")).collect()}
    want = roots({x for p in links for x in p}, links)
    assert found.keys() == want.keys()
    groups = lambda m: {frozenset(k for k in m if m[k] == r) for r in set(m.values())}
    assert groups(found) == groups(want)


def test_components_without_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_all_pairs(spark, odd_frame, odd_documents):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(odd_frame).collect()}
    assert found == text_components(odd_documents)


def test_near_duplicates_of_the_tables(spark, sf0001):
    df, rows = _documents(spark, sf0001)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(df).collect()} == text_components(rows)


def test_texts_that_share_most_words_are_not_all_compared(spark, prose, monkeypatch):
    """Texts of one passage and some words of their own are near the limit, but
    not alike: few of the 44,850 pairs may be looked at."""
    passage, compared = prose(100, 6), []
    rows = [(k, " ".join(passage + [f"own{k}x{j}" for j in range(22)])) for k in range(300)]
    verified = jaccard._verified
    monkeypatch.setattr(jaccard, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.doc_id == r.component_id for r in found)
    assert sum(compared) < 1_500


def test_texts_of_unlike_length_are_not_compared(spark, prose, monkeypatch):
    """Parts of a text have their rarest shingles in common with the whole, but
    are too short to be alike: no shingle sets are read for them."""
    whole, compared = prose(200, 41), []
    parts = [whole] * 20 + [whole[:40]] + [whole[40:120]] * 5 + [whole[120:]] * 5
    verified = jaccard._verified
    monkeypatch.setattr(jaccard, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    found = jaccard.near_duplicates(spark.createDataFrame([(k, " ".join(p)) for k, p in enumerate(parts)], "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0, 20, 21, 26}
    assert compared == [0, 0]


def test_shingles_are_exchanged_once_to_find_who_meets(spark):
    rows = [(1, 4, 0.5, [7, 8]), (1, 4, 0.5, [7, 8]), (2, 4, 0.1, [6, 8]), (3, 5, 0.9, [8, 9]), (3, 5, 0.9, [8, 9]), (4, 0, 0.0, [])]
    members = jaccard._members(spark.createDataFrame(rows, "class long, n long, rarity double, prefix array<long>"))
    assert sorted((r.shingle, r["class"], r.n, r.at, tuple(r.hub)) for r in members.collect()) == [(8, 1, 4, 1, (2, 4, 1)), (8, 3, 5, 0, (2, 4, 1))]
    plan = members._jdf.queryExecution().sparkPlan().toString() + members._jdf.queryExecution().executedPlan().initialPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_rows_that_come_twice_keep_their_component(spark, odd_frame, odd_documents):
    twice = jaccard.near_duplicates(odd_frame.union(odd_frame)).collect()
    assert len(twice) == 2 * len(odd_documents)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in twice} == text_components(odd_documents)


def test_one_of_each_keeps_columns_and_wordless_rows(spark, odd_frame, odd_documents):
    kept = jaccard.one_of_each(odd_frame)
    want = {i for i, (_, c) in text_components(odd_documents).items() if i == c}
    assert kept.columns == odd_frame.columns
    assert {r.doc_id for r in kept.collect()} == want
    assert {1, 2, 3} <= want


def test_one_of_each_keeps_rows_without_an_id(spark, prose):
    text = " ".join(prose(60, 8))
    rows = [(None, text), (None, text), (None, None), (None, "alone"), (5, text), (6, text), (7, "")]
    kept = jaccard.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [r for r in rows if r[0] != 6]))


@pytest.mark.parametrize("length", [50, 7])
def test_passages_equal_all_windows(spark, odd_frame, odd_documents, length):
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substrings.digests(odd_frame, length).collect()}
    assert found == without_passages(odd_documents, length)


def test_only_surviving_windows_are_extended(spark, prose, monkeypatch):
    assert substrings.levels(50) == [7, 13, 25] and substrings.levels(7) == [4] and substrings.levels(1) == [1]
    shared = prose(90, 31)
    # Of 45 words in common some short windows survive, but no full one.
    rows = [(k, " ".join(prose(300, 300 + k) + shared[: (45, 70)[k < 2]] + prose(300, 400 + k))) for k in range(12)]
    rows += [(100 + k, " ".join(prose(500, 500 + k))) for k in range(20)]
    asked, survivors = [], substrings._survivors

    def seen(documents, length, short):
        found = survivors(documents, length, short)
        asked.append((short, documents.count(), found.agg({"n": "sum"}).first()[0]))
        return found

    monkeypatch.setattr(substrings, "_survivors", seen)
    found = {r.doc_id: r.spans for r in substrings.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found.keys() == {1} and min(s["from"] for s in found[1]) == 300 and max(s["to"] for s in found[1]) == 370
    assert [a[:2] for a in asked] == [(7, 32), (13, 12), (25, 12)]  # the twenty others drop out at once
    assert asked[0][2] > asked[1][2] > asked[2][2]


def test_passages_of_the_tables(spark, sf001):
    df, rows = _documents(spark, sf001)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substrings.digests(df).collect()} == without_passages(rows)


def test_empty_and_repeated_rows(spark, odd_frame):
    none = odd_frame.limit(0)
    assert jaccard.near_duplicates(none).count() == substrings.digests(none).count() == 0
    twice = odd_frame.where("doc_id < 12").union(odd_frame.where("doc_id < 12"))
    assert jaccard.near_duplicates(twice).count() == substrings.digests(twice).count() == twice.count()


def _vector_rows():
    rng = np.random.default_rng(3)
    rows = []
    for group in range(60):
        centre = rng.normal(size=64)
        for _ in range(rng.integers(1, 9)):
            noise = rng.choice([0.05, 0.12, 0.17])
            rows.append(((centre + rng.normal(size=64) * noise).tolist(), int(group % 3)))
    rows += [(rows[0][0], rows[0][1])] * 5
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] + [1.0] * 63, [1e300] * 64, [1.0, 2.0]]
    rows += [(v, 1) for v in odd] + [(rows[0][0], None)]
    return [(i, v, label) for i, (v, label) in enumerate(rows)]


def test_near_duplicate_vectors_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 20)  # so that lists are cut
    rows = _vector_rows()
    found = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(found) == len(rows)
    usable = [(i, np.array(v), label) for i, v, label in rows if label is not None and v is not None and len(v) == 64 and None not in v and np.isfinite(v).all() and any(v) and max(v) < 1e200]
    links = [(a, b) for k, (a, x, p) in enumerate(usable) for b, y, q in usable[k + 1 :] if p == q and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98]
    counts = {i: sum(i in p for p in links) for i, *_ in rows}
    assert len(links) > 100
    assert all(found[i].n_links <= counts[i] for i in found)
    assert sum(r.n_links for r in found.values()) >= 0.9 * 2 * len(links)
    want = roots([i for i, *_ in rows], links)
    assert sum(found[i].component_id == want[i] for i in found) >= 0.97 * len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_short_lists_are_compared_without_data_frames(spark):
    """Two of three vectors are alike; they are counted in their first list only."""
    rows = [(1, "a", [1.0, 0.0], 2, [4, 9]), (2, "a", [1.0, 0.0], 3, [4, 9]), (3, "a", [0.0, 1.0], 1, [4, 9]), (4, "b", [1.0, 0.0], 1, [4, 9])]
    table = spark.createDataFrame(rows, "point long, label string, unit array<double>, weight long, lists array<long>")
    listed = table.selectExpr("*", "size(unit) as size", "explode(lists) as list", "0 as own", "0 as other")
    found = vectors._compare(listed, 0.98)
    assert sorted(map(tuple, found.collect())) == [(1, 3, 1), (2, 2, 1)]
    assert "FlatMapGroupsInArrow" in found._jdf.queryExecution().executedPlan().toString()


def test_vectors_with_repeated_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (None, [1.0, 0.01], 1), (4, None, 1), (5, [1.0, 0.0], None), (6, [0.0, 1.0], 1)]
    found = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, [(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, None), (4, 0, 4, True), (5, 0, 5, True), (6, 0, 6, True)]))


def test_near_copies_of_one_vector_in_a_third_of_the_rows(spark):
    rng = np.random.default_rng(5)
    units = np.concatenate([rng.normal(size=64) + rng.normal(size=(700, 64)) * 0.1, rng.normal(size=(1400, 64))])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(units)], "vec_id long, embedding array<double>, label int")
    links = (units @ units.T >= 0.98).sum(1) - 1
    found = {r.vec_id: r.n_links for r in vectors.near_duplicates(table).collect()}
    assert all(found[i] <= n for i, n in enumerate(links))
    assert sum(found.values()) >= 0.9 * links.sum() > 100_000


@pytest.mark.parametrize("lean", [0.0, 1.8])
def test_lists_keep_their_length_and_find_near_copies(lean):
    """Also where all vectors lean one way: at 1.8 their mean cosine is 0.76."""
    rng = np.random.default_rng(11)
    scaled = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    lengths = []
    for n in (10_000, 160_000):
        units = scaled(rng.normal(size=(n, 64)) / 8 + lean * np.eye(64)[0])
        copies = scaled(units[:2_000] + rng.normal(size=(2_000, 64)) * 0.024)
        close = (units[:2_000] * copies).sum(1) >= 0.98
        middle, most = units[-4_000:].mean(0), vectors.pivots_for(n)
        pivots = vectors.spread_pivots(vectors.directions(units[-4 * most :], middle), most)
        found = [vectors.lists(vectors.directions(part, middle), pivots) for part in (units, copies)]
        met = (found[0][:2_000, :, None] == found[1][:, None, :]).any((1, 2))
        assert close.sum() > 500 and met[close].mean() >= 0.95
        counts = np.unique(found[0], return_counts=True)[1]
        lengths.append((counts.astype(float) ** 2).sum() / n)  # vectors met by one vector
    assert lengths[1] < 1.6 * lengths[0]


def test_no_vectors(spark):
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0

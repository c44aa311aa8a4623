"""Sharding, search, tokens, personal data, scores and mixing."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from soundtags.llm import mixing, personal_data, quality, search, sentencepiece, sharding, toxicity


def test_shards_are_even_and_gapless(spark, odd_frame, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_BYTES", 20_000)  # so that shards have several ranges
    rows = sharding.shard_documents(odd_frame, 4).select("*", sharding.row_bytes().alias("size")).collect()
    assert len(rows) == odd_frame.count()
    sizes, largest = [0] * 4, max(r["size"] for r in rows)
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        sizes[shard] = sum(r["size"] for r in own)
        assert sorted(r.slot for r in own) == list(range(len(own)))
    assert max(sizes) - min(sizes) <= 2 * largest


def test_shards_of_one_repeated_text(spark):
    df = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    counts = [r["count"] for r in sharding.shard_documents(df, 7).groupBy("shard").count().collect()]
    assert len(counts) == 7 and max(counts) - min(counts) <= 2


def test_shards_of_nothing_and_of_equal_rows(spark, odd_frame):
    assert sharding.shard_documents(odd_frame.limit(0), 4).count() == 0
    same = spark.createDataFrame([(1, "a")] * 20, "doc_id long, text string")
    assert sorted(r.slot for r in sharding.shard_documents(same, 4).collect()) == list(range(20))


def test_search_equals_full_products(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 1024 + 0.0001]) for i in range(300)]
    vectors += [(300, None), (301, [float("nan")] * 6), (302, [None] * 6), (303, [0.0] * 6), (304, vectors[0][1]), (400, vectors[0][1])]
    table = search.integer_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(4))
    found = sorted(tuple(r) for r in search.top_k(table, table.where("vec_id % 20 = 0"), 10).collect())
    whole = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in vectors if v and None not in v and np.isfinite(v).all()}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert found == sorted(want)


@pytest.mark.parametrize("held, picks", [(0.97, 0), (0.05, 12), (0.0, 12)])
def test_places_are_picked_for_rare_terms_only(monkeypatch, held, picks):
    rng, picked, ix = np.random.default_rng(4), [], np.ix_
    queries, rows = (rng.integers(-1024, 1024, (n, 12 + n % 3)) * (rng.random((n, 12 + n % 3)) < held) for n in (300, 400))
    monkeypatch.setattr(np, "ix_", lambda *places: picked.append(places) or ix(*places))
    assert (search.scatter(queries, rows) == queries @ rows[:, :12].T).all()
    assert len(picked) == picks


def test_search_with_few_rows(spark):
    table = spark.createDataFrame([(100, [1]), (1, [2]), (2, [])], "vec_id long, terms array<long>")
    assert [tuple(r) for r in search.top_k(table, table.where("vec_id = 100")).orderBy("rank").collect()] == [(100, 1, 1, 2), (100, 2, 2, 0)]
    assert search.top_k(table.limit(0), table.limit(0)).count() == 0


def test_search_passes_over_rows_without_an_id(spark):
    table = spark.createDataFrame([(None, [9]), (100, [1]), (1, [2])], "vec_id long, terms array<long>")
    assert [tuple(r) for r in search.top_k(table, table.where("vec_id = 100 or vec_id is null")).collect()] == [(100, 1, 1, 2)]


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_tokens_equal_the_library(spark, tokenizer, odd_frame, odd_documents):
    import sentencepiece as library

    model = library.SentencePieceProcessor(model_file=tokenizer)
    found = {r.doc_id: (r.ids, r.decoded) for r in sentencepiece.encode(odd_frame, tokenizer).collect()}
    for i, text in odd_documents:
        ids = model.encode(text or "")
        assert found[i] == (ids, model.decode(ids)), i


def test_tokens_of_random_strings(tokenizer):
    import sentencepiece as library

    model, own = library.SentencePieceProcessor(model_file=tokenizer), sentencepiece.Codec(sentencepiece.read_vocabulary(tokenizer))
    rng = random.Random(5)
    parts = [*"  \n\tabtheing.,▁éñß漢字😀<0x41>\x00AB12'-²", "the", "ing", "    ", "----", "<s>"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 30)))
        ids = own.encode(text)
        assert ids == model.encode(text)
        assert own.decode(ids) == model.decode(ids)


def _plain_patterns(t):
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)]
    spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t) if all(int(p) <= 255 for p in m.group().split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", t):
        digits = re.sub(r"\D", "", m.group())
        if 16 <= len(digits) <= 19 and sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(digits[::-1])) % 10 == 0:
            spans.append(("card", *m.span()))
    return spans + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", t) if 8 <= len(re.sub(r"\D", "", m.group())) <= 15]


def test_patterns_equal_their_plain_form():
    rng = random.Random(2)
    for k in range(20_000):
        text = "".join(rng.choices("aé@@..  --++1234567890()%\n" if k % 3 else "a@.-@", k=rng.randint(0, 40)))
        assert personal_data.pattern_spans(text) == _plain_patterns(text), text


# Made-up personal data.
PERSONAL = "Please call (212) 555-0188 or mail bob [at] example [dot] com or eve@example.com, card 4111 1111 1111 1111."


def test_written_out_forms_are_found_and_clean_text_is_left(spark, odd_frame):
    df = spark.createDataFrame([(1, PERSONAL), (2, None), (3, "In 1999 there were 12 of 7310046625518841 at page 3.")], "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.tag(df).collect()}
    spans = [s.split(":") for s in rows[1].spans.split(",")]
    assert [PERSONAL[int(a) : int(b)] for _, a, b in spans] == ["bob [at] example [dot] com", "eve@example.com", "4111 1111 1111 1111", "(212) 555-0188"]
    assert (rows[1].n_email, rows[1].n_card, rows[1].n_phone) == (1, 1, 0)
    assert rows[2].spans == rows[3].spans == ""
    texts = {r.doc_id: r.text for r in personal_data.redacted(df).collect()}
    assert texts[1] == "Please call [PHONE] or mail [EMAIL] or [EMAIL], card [CARD]." and texts[2] is None
    assert personal_data.redacted(odd_frame).columns == odd_frame.columns
    assert personal_data.tag(odd_frame).count() == odd_frame.count()


@pytest.mark.parametrize("before", [0, 150, 197, 198, 199, 3_000])
def test_a_number_is_found_whole_in_a_long_row_of_numbers(before):
    text = " ".join(["17 of"] * (before // 2) + ["call (212) 555-0188 now"])  # made up
    spans = personal_data.field_spans([text, "tel. 555-555-0177", ""], personal_data.train())
    assert [text[a:b] for _, a, b in spans[0]] == ["(212) 555-0188"]
    assert len(spans[1]) == 1 and not spans[2]


@pytest.mark.parametrize("address", ["SAM (AT) EXAMPLE (DOT) COM", "Sam [At] Example [Dot] Com"])
def test_written_out_addresses_in_upper_case(spark, address):
    df = spark.createDataFrame([(1, f"write to {address} for the plan")], "doc_id long, text string")  # made up
    assert personal_data.tag(df).first().spans == f"email:9:{9 + len(address)}"
    assert personal_data.redacted(df).first().text == "write to [EMAIL] for the plan"


def _held_out(spark, folder, module, label, bad, below):
    """Share of the marked rows found, and share of finds that are marked."""
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = module.score(documents, module.fit(documents, labels.where(~held))).join(labels.where(held), "doc_id").collect()
    found = [(r.score < 0.3) == below for r in rows]
    true = [r[label] == bad for r in rows]
    hits = sum(f and t for f, t in zip(found, true))
    return hits / sum(true), hits / max(1, sum(found))


def test_quality_on_held_out_labels(spark, sf001):
    recall, precision = _held_out(spark, sf001, quality, "quality", 0, True)
    assert recall >= 0.8 and precision >= 0.9


def test_toxicity_on_held_out_labels(spark, sf001):
    recall, precision = _held_out(spark, sf001, toxicity, "toxic", 1, False)
    assert recall >= 0.5 and precision >= 0.8


def test_every_expression_can_be_evidence(spark):
    words = ["".join(w) for w in itertools.islice(itertools.product("abcdefghijklmnop", repeat=4), 60_000)]
    rows = [(i, " ".join([f"only{chr(97 + i)}", *(words[:30_000] if i < 4 else words[30_000:])]), int(i < 4)) for i in range(16)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    ratios, *_ = toxicity.fit(table, table, deviation=0.1)
    assert all((ratios[w.encode()] > 0) == (k < 30_000) for k, w in enumerate(words))


def test_class_probabilities_sum_to_one(spark):
    contexts = {toxicity.OTHER: 900, b"rare": 3, b"seen": 40, b"unseen": 7}
    for counts, total in (({b"rare": 1, b"seen": 12}, 500), ({b"seen": 5}, 5), ({}, 80)):
        found = toxicity.likelihoods(counts, total, contexts)
        assert found.keys() == contexts.keys() and all(p > 0 for p in found.values())
        assert abs(sum(found.values()) - 1) < 1e-12
    texts = [("one two one three",), ("two one. TWO one",), (None,), ("",), ("three",)]
    table = spark.createDataFrame(texts, "text string").repartition(3)
    # "one" follows a start and two; the others follow a start and one.
    assert toxicity._contexts(table, {b"one", b"absent"}) == {toxicity.OTHER: 2, b"one": 2, b"absent": 0}


def test_few_distinct_words_are_marked(prose):
    marks = lambda text: (quality.term_counts(text.encode())[0] >= 1 << 16).sum()
    assert marks("buy now " * 30) > marks("buy now or later today " * 12 + " ".join(prose(30, 1))) > 0
    assert marks(" ".join(prose(2000, 2))) == marks("one two") == marks("") == 0


def test_quality_of_a_rare_script_among_many_byte_pairs(spark):
    letters = [chr(c) for c in range(33, 127)] + [chr(c) for c in range(0x400, 0x460)]
    common = " ".join(a + b for a in letters for b in letters)
    rare = "καλημέρα κόσμε και καλή τύχη"
    rows = [(i, common, 0) for i in range(4)] + [(4, rare, 1), (5, rare, 1), (6, rare, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(table, table)
    pairs = quality.term_counts(rare.encode())[0]
    assert (model["place"][pairs] >= 0).all()
    assert {r.doc_id: r.score for r in quality.score(table, model).collect()}[6] > 0.9


@pytest.mark.parametrize("module, label", [(quality, "quality"), (toxicity, "toxic")])
def test_scores_with_few_or_no_labels(spark, odd_frame, module, label):
    schema = f"doc_id long, {label} int"
    for rows in ([], [(70, 1)], [(70, 1), (71, 0), (72, None), (None, 1), (999, 1)]):
        scores = module.score(odd_frame, module.fit(odd_frame, spark.createDataFrame(rows, schema))).collect()
        assert len(scores) == odd_frame.count()
        assert all(0 <= r.score <= 1 for r in scores)
    none = odd_frame.limit(0)
    assert module.score(none, module.fit(none, spark.createDataFrame([], schema))).count() == 0


def test_rates_meet_the_target_weights(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    labelled = documents.select("doc_id", F.col("lang").alias("domain"))
    weights = {"de": 0.2, "en": 0.4, "es": 0.2, "fr": 0.2}
    model = mixing.fit_rates(documents, labelled, weights)
    rows = mixing.rates(documents, model).collect()
    totals = sum(np.array(r.shares) * r.tokens * r.rate for r in rows)
    assert np.allclose(totals / totals.sum(), [0.2, 0.4, 0.2, 0.2], atol=0.005)
    assert min(r.rate for r in rows) >= 0.95
    assert mixing.mixed(documents, model).select("doc_id").distinct().count() >= 0.97 * documents.count()


def test_mixing_odd_tables(spark, odd_frame):
    labelled = spark.createDataFrame([(70, "a"), (71, "b"), (72, None)], "doc_id long, domain string")
    for table in (odd_frame, odd_frame.limit(0)):
        model = mixing.fit_rates(table, labelled, {"a": 0.5, "b": 0.5})
        assert mixing.rates(table, model).count() == table.count()
        assert mixing.mixed(table, model).columns == table.columns


def test_shards_keep_columns_with_any_name(spark):
    table = spark.createDataFrame([(1, "some words", 8, "x", 5), (2, None, 9, "y", 6)], "doc_id long, text string, _key int, row string, place int")
    shards = sharding.shard_documents(table, 2)
    assert shards.columns == [*table.columns, "slot", "shard"]
    assert {tuple(r) for r in shards.drop("slot", "shard").collect()} == {tuple(r) for r in table.collect()}


def test_mixing_keeps_columns_with_any_name(spark):
    table = spark.createDataFrame([(1, "some words", 8, "x"), (2, "more words", 9, "y")], "doc_id long, text string, _copies int, row string")
    labelled = spark.createDataFrame([(1, "a")], "doc_id long, domain string")
    mixed = mixing.mixed(table, mixing.fit_rates(table, labelled, {"a": 1.0}, least=1.0))
    assert {tuple(r) for r in mixed.collect()} == {tuple(r) for r in table.collect()}


def test_missed_targets_are_reported(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_STEPS", 0)
    table = spark.createDataFrame([(1, "aaaa bbbb"), (2, "xyxyxy zzz")], "doc_id long, text string")
    labelled = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, domain string")
    with pytest.warns(UserWarning, match="miss"):
        mixing.fit_rates(table, labelled, {"a": 0.9, "b": 0.1})

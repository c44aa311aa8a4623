"""The stages in a row, on real tables and on odd ones."""

from __future__ import annotations

import numpy as np
import pytest

from soundtags.llm import mixing, queries


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_stages_keep_the_columns_and_the_clean_documents(spark, request, folder):
    from corpus_pipeline import STAGES

    folder = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in STAGES:
        docs = stage(spark, docs, folder)
        if name != STAGES[-1][0]:
            assert docs.columns == columns
            after = docs.select("doc_id").distinct().count()
            assert after >= 0.6 * before, name
    assert docs.columns == ["doc_id", "n_tokens", "ids"]
    assert docs.where("n_tokens > 0").count() > 0


def test_mixing_keeps_every_document_and_meets_the_weights(spark, sf001):
    from corpus_pipeline import mix_languages

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    mixed = mix_languages(spark, docs, sf001)
    assert docs.join(mixed, "doc_id", "left_anti").count() == 0
    model = mixing.fit_rates(docs, docs.selectExpr("doc_id", "lang AS domain"), queries.LANGUAGE_WEIGHTS, least=1.0)
    rows = mixing.rates(docs, model).collect()
    assert min(r.rate for r in rows) >= 1
    totals = sum(np.array(r.shares) * r.tokens * r.rate for r in rows)
    assert np.allclose(totals / totals.sum(), [queries.LANGUAGE_WEIGHTS[d] for d in sorted(queries.LANGUAGE_WEIGHTS)], atol=0.005)


def test_jobs_return_every_document_of_an_odd_table(spark, odd):
    total = spark.read.parquet(f"{odd}/documents.parquet").count()
    for job in (queries.quality_scores, queries.document_shards, queries.passage_removal, queries.duplicate_documents, queries.mixing_rates):
        assert job(spark, odd).count() == total
    assert queries.duplicate_vectors(spark, odd).count() == spark.read.parquet(f"{odd}/embeddings.parquet").count()
    assert queries.similar_vectors(spark, odd).count() > 0

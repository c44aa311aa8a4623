"""Jobs over a folder of Parquet tables, one for each operator of this package.

Each takes a session and the folder. Rows of ``labels`` that are held out for
evaluation are never learned from; ``held_out`` marks them in the results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtags.llm import bpe, jaccard, mixing, personal_data, quality, runs, search, sentencepiece, sharding, spelling, substrings, toxicity, vectors

DECISION = 0.3  # score from which a label is predicted
LANGUAGE_WEIGHTS = {"en": 0.52, "fr": 0.16, "es": 0.16, "de": 0.16}  # shares of all words to train on


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _part(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _decided(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text, by its nearest labelled neighbours."""
    documents, held_out = _table(spark, folder, "documents"), _part(5) == 0
    model = quality.fit(documents, _table(spark, folder, "labels").where(~held_out))
    return _decided(quality.score(documents, model), held_out)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty training shards of near-equal bytes, with each document's place."""
    shards = sharding.shard_documents(_table(spark, folder, "documents"), 40)
    return shards.select(
        "doc_id", sharding.row_bytes().alias("size"), sharding.text_crc32().alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    table = search.integer_vectors(_table(spark, folder, "embeddings"))
    return search.top_k(table, table.where("vec_id % 100 = 0"), 10)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by two language models."""
    documents, held_out = _table(spark, folder, "documents"), _part(4) == 2
    model = toxicity.fit(documents, _table(spark, folder, "labels").where(~held_out))
    return _decided(toxicity.score(documents, model), held_out)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, to budget and audit a corpus."""
    return sentencepiece.digests(_table(spark, folder, "documents"), tokenizer_path())


def tokenizer_path() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`token_digests`, for a byte-level BPE vocabulary."""
    return bpe.digests(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def loop_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document loops, and what is left when every loop is read once."""
    return runs.digests(_table(spark, folder, "documents"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The usual form of every word that occurs a few times in the corpus."""
    return spelling.variants(spelling.word_counts(_table(spark, folder, "documents")))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words or more that
    an earlier document has."""
    return substrings.digests(_table(spark, folder, "documents"), 50)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds addresses, card and telephone numbers."""
    return personal_data.tag(_table(spark, folder, "documents"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return jaccard.near_duplicates(_table(spark, folder, "documents"))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with one label and nearly the same direction."""
    return vectors.near_duplicates(_table(spark, folder, "embeddings"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should be read so that languages meet their weights."""
    documents = _table(spark, folder, "documents")
    labelled = documents.select("doc_id", F.col("lang").alias("domain"))
    return mixing.rates(documents, mixing.fit_rates(documents, labelled, LANGUAGE_WEIGHTS))

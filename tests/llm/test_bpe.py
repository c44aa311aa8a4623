"""Byte-level BPE against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from soundtags.llm import bpe


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def test_merging_takes_the_lowest_rank_then_the_leftmost():
    ranks = {(1, 1): 1, (2, 1): 0, (1, 2): 2, (3, 3): 3}  # 1 1 -> 3, 2 1 -> 4, 1 2 -> 5, 3 3 -> 6
    merged = [4, 3, 5, 6]
    assert bpe.merge([1, 1, 1], ranks, merged) == [3, 1]
    assert bpe.merge([1, 1, 1, 1, 1], ranks, merged) == [6, 1]
    assert bpe.merge([1, 1, 2, 1], ranks, merged) == [3, 4]
    assert bpe.merge([7, 8], ranks, merged) == [7, 8]
    assert bpe.merge([], ranks, merged) == [] and bpe.merge([1], ranks, merged) == [1]


def test_texts_equal_the_library(path, library):
    codec = bpe.Codec(bpe.read_vocabulary(path))
    source = random.Random(2)
    odd = ["", " ", "\n\n a  b\t ", "I'll we've 'S x's''s", "<|endoftext|>", "a <|endoftext|><|endoftext|>b <|endof", "漢字 ﬁ é 😀‍😀 ٣٤ ½", "\x00\x1c\x85　x"]
    odd += ["x" * 30_000, "ab" * 20_000, " " * 5_000 + "a", "".join(source.choices("etaoinsh", k=50_000))]
    odd += ["".join(source.choices("aé漢 '.,1\nß-st", k=source.randint(1, 60))) for _ in range(3_000)]
    for text, found in zip(odd, library.encode_batch(odd, add_special_tokens=False)):
        ids = codec.encode(text)
        assert ids == found.ids, text[:50]
        assert codec.decode(ids) == text == library.decode(ids, skip_special_tokens=False)


def test_every_character_equals_the_library(path, library):
    codec = bpe.Codec(bpe.read_vocabulary(path))
    texts = [f"a{chr(c)} {chr(c)}1" for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    assert all(codec.encode(t) == found.ids for t, found in zip(texts, library.encode_batch(texts, add_special_tokens=False)))


def test_documents(spark, odd_frame, odd_documents, path, library):
    twice = odd_frame.union(odd_frame.where("doc_id = 1"))
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in odd_documents}
    found = bpe.digests(twice, path).collect()
    assert len(found) == len(odd_documents) + 1
    texts = dict(odd_documents)
    for row in found:
        want = ids[row.doc_id]
        assert tuple(row)[1:] == (len(want), sha(",".join(map(str, want))), sha(texts[row.doc_id] or ""))
    assert {r.doc_id: (r.ids, r.decoded) for r in bpe.encode(odd_frame, path).collect()} == {i: (ids[i], texts[i] or "") for i in ids}
    assert bpe.digests(odd_frame.limit(0), path).count() == 0


def test_other_vocabularies_are_refused(path):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_vocabulary(os.path.join(os.path.dirname(path), "word_bpe_49k.json"))

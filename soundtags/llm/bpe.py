"""Byte-level BPE encoding and decoding.

Text is first cut into words by a fixed pattern. In each word, a segment tree
holds the rank of every pair of neighbouring tokens: its root names the
leftmost pair of the lowest rank. That pair becomes one token, the ranks to its
left and right are renewed, each in logarithmic time, and merging ends when no
pair has a rank. A word of n bytes so takes n log n steps, whatever it holds.
"""

from __future__ import annotations

import hashlib
import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from soundtags.llm.batches import map_batches, texts

# Contractions, letters, digits and other marks, each with one space before it
# at most; of a run of spaces, the last one belongs to the word that follows.
WORD = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_CACHED = 500_000  # words whose ids a worker keeps
_LONG_WORD = 100  # characters; longer words are not kept
_NO_PAIR = 1 << 62  # above every rank in a tree


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: visible Latin-1
    characters for themselves, all others by the letters from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


def read_vocabulary(path: str) -> dict:
    """What encoding and decoding need of a tokenizer's JSON file, as plain data.

    Raises for files that ask for more than byte-level merging.
    """
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    model, cut, added = config["model"], config["pre_tokenizer"] or {}, config["added_tokens"]
    plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    plain = plain and not config["normalizer"] and all(not t[k] for t in added for k in ("single_word", "lstrip", "rstrip"))
    if not plain or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
    ids, letters = model["vocab"], byte_letters()
    value = {letter: b for b, letter in enumerate(letters)}
    output = {i: bytes(value[c] for c in token) for token, i in ids.items()}
    output |= {t["id"]: t["content"].encode() for t in added}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    return {
        "bytes": [ids[letter] for letter in letters],
        "ranks": {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)},
        "merged": [ids[a + b] for a, b in merges],
        "output": [output.get(i, b"") for i in range(max(output) + 1)],
        "special": {t["content"]: t["id"] for t in added},
    }


def merge(tokens: list[int], ranks: dict[tuple[int, int], int], merged: list[int]) -> list[int]:
    """Join neighbours, the pair of the lowest rank first and the leftmost of
    equal ones, until no pair has a rank."""
    n = len(tokens)
    if n < 2:
        return tokens
    tokens = [*tokens]
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    # Leaf i holds the pair that starts at i, as rank * n + i, so that the least
    # value of all names the pair as well as its place.
    leaves = 1 << (n - 2).bit_length()
    tree = [_NO_PAIR] * (2 * leaves)
    for i, pair in enumerate(zip(tokens, tokens[1:])):
        if pair in ranks:
            tree[leaves + i] = ranks[pair] * n + i
    for k in range(leaves - 1, 0, -1):
        tree[k] = min(tree[2 * k], tree[2 * k + 1])

    def renew(i: int, value: int) -> None:
        k = leaves + i
        tree[k] = value
        while k > 1:
            other = tree[k ^ 1]
            k >>= 1
            least = value if value < other else other
            if tree[k] == least:
                return
            tree[k] = value = least

    while tree[1] != _NO_PAIR:
        rank, at = divmod(tree[1], n)
        gone = after[at]
        tokens[at], tokens[gone] = merged[rank], -1
        right, left = after[gone], before[at]
        after[at] = right
        if gone < n - 1:
            renew(gone, _NO_PAIR)
        rank = None
        if right < n:
            before[right] = at
            rank = ranks.get((tokens[at], tokens[right]))
        renew(at, _NO_PAIR if rank is None else rank * n + at)
        if left >= 0:
            rank = ranks.get((tokens[left], tokens[at]))
            renew(left, _NO_PAIR if rank is None else rank * n + left)
    return [t for t in tokens if t >= 0]


class Codec:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, vocabulary: dict):
        self.bytes, self.ranks, self.merged = vocabulary["bytes"], vocabulary["ranks"], vocabulary["merged"]
        self.output, self.special = vocabulary["output"], vocabulary["special"]
        self.words: dict[str, list[int]] = {}
        names = sorted(self.special, key=len, reverse=True)
        self.special_name = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word."""
        ids = merge([self.bytes[b] for b in word.encode()], self.ranks, self.merged)
        if len(word) <= _LONG_WORD:
            if len(self.words) >= _CACHED:
                self.words.clear()
            self.words[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a text. The name of a special token in it becomes that token."""
        ids: list[int] = []
        for part in self.special_name.split(text) if self.special_name else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            known = self.words
            for word in WORD.findall(part):
                ids += known.get(word) or self.encode_word(word)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ids, special tokens included."""
        return b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")


def encode(documents: DataFrame, path: str) -> DataFrame:
    """doc_id, ids and decoded text of every document; null reads as empty,
    which has no ids and decodes to an empty text."""
    return _coded(documents, path, lambda ids, text: (np.array(ids, np.int32), text), "ids array<int>, decoded string", (pa.list_(pa.int32()), pa.string()))


def digests(documents: DataFrame, path: str) -> DataFrame:
    """As :func:`encode`, with the number of ids and SHA-256 digests of the ids
    (in decimal, joined by commas) and of the decoded text in their place."""

    def digest(ids: list[int], text: str) -> tuple:
        sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
        return len(ids), sha(",".join(map(str, ids))), sha(text)

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _coded(documents, path, digest, schema, (pa.int64(), pa.string(), pa.string()))


def _coded(documents: DataFrame, path: str, result, schema: str, types: tuple) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def make():
        # Kept beside the vocabulary, so that a worker's next task knows its words.
        codec = shared.value.setdefault("codec", None) or Codec(shared.value)
        shared.value["codec"] = codec

        def work(batch):
            rows = []
            for text in texts(batch["text"]):
                ids = codec.encode(text.decode("utf-8", "replace"))
                rows.append(result(ids, codec.decode(ids)))
            return [batch["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*rows), types))]

        return work

    kind = dict(documents.dtypes)["doc_id"]
    return map_batches(documents.select("doc_id", "text"), make, f"doc_id {kind}, {schema}", rows=500)

"""SentencePiece encoding and decoding with merge-type (BPE) models.

Encoding is exact and takes time in proportion to the text: an Aho-Corasick
automaton finds every piece of the vocabulary in a word; from the left, the
longest piece that is compatible with its left neighbour is taken, and where
none fits, the last piece is given up for its next shorter one. Two neighbours
are compatible when merging their joined text anew gives the same two pieces.
Positions from which the word cannot be completed are marked in a bit field, so
none is tried twice.
"""

from __future__ import annotations

import hashlib
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from soundtags.llm.batches import map_batches, texts

SPACE = "▁"  # stands for a space inside pieces
_CACHED = 200_000  # words, and pairs of pieces, whose result a task keeps
_LONG_WORD = 100  # characters; longer words are not kept
_LETTER, _MARK = "[A-Za-zÀ-ÖØ-öø-ɏ]", r"[!-/:-@\[-`{-~]"
# Text is cut where no piece goes on: before spaces, at line ends, and between
# a letter and a punctuation mark. The parts are independent of each other.
_WORD = re.compile(f"{SPACE}*{_LETTER}++(?={_MARK})|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
_CUT = re.compile(f"[^{SPACE}]{SPACE}|\n|{_LETTER}{_MARK}")
NEVER = float("inf")  # cost of a merge that the vocabulary lacks


def read_vocabulary(model_path: str) -> dict:
    """What encoding and decoding need of a model file, as plain data.

    The model must leave text as it is but for putting a space before it, and
    no piece of it may go from one word to the next; else this raises.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    probe = "Ａ  ﬁ é "
    if model.normalize(probe) != SPACE + probe.replace(" ", SPACE):
        raise ValueError("models that normalise text are not supported")
    size = model.get_piece_size()
    pieces = [model.id_to_piece(i) for i in range(size)]
    plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    output = [b""] * size
    for i in plain:
        output[i] = pieces[i].replace(SPACE, " ").encode()
        if _CUT.search(pieces[i]):
            raise ValueError("pieces that span words are not supported")
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    for value, i in enumerate(byte_ids):
        output[i] = bytes([value])
    cost = {pieces[i]: -model.get_score(i) for i in plain}
    return {
        "ids": {pieces[i]: i for i in plain},
        "cost": cost,
        "byte_ids": byte_ids,
        "output": output,
        # A piece that merging never builds cannot occur in an encoding.
        "built": [p for p in cost if len(p) == 1 or merge(p, cost)[-1] == [p]],
    }


def merge(text: str, cost: dict[str, float]) -> list[list[str]]:
    """Merge characters pair by pair, the cheapest result first, then the
    leftmost; returns the parts after every step."""
    steps = [list(text)]
    while True:
        parts = steps[-1]
        costs = [cost.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        if not costs or min(costs) == NEVER:
            return steps
        at = costs.index(min(costs))
        steps.append([*parts[:at], parts[at] + parts[at + 1], *parts[at + 2 :]])


class Codec:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, vocabulary: dict):
        self.ids, self.cost = vocabulary["ids"], vocabulary["cost"]
        self.byte_ids, self.output = vocabulary["byte_ids"], vocabulary["output"]
        self.words: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.edges: dict[str, list[tuple[str, str, float]]] = {}
        self.automaton = ahocorasick.Automaton()
        self.shorter: dict[str, str] = {}  # the next shorter piece that a piece starts with
        built = set(vocabulary["built"])
        for piece in built:
            self.automaton.add_word(piece, (len(piece), piece))
            shorter = next((piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in built), None)
            if shorter:
                self.shorter[piece] = shorter
        self.automaton.make_automaton()

    def history(self, piece: str) -> list[tuple[str, str, float]]:
        """First part, last part and the cost of the next merge, at every step
        of building a piece."""
        known = self.edges.get(piece)
        if known is None:
            steps = merge(piece, self.cost)
            known = self.edges[piece] = [
                (now[0], now[-1], min((self.cost.get(a + b, NEVER) for a, b in zip(now, now[1:])), default=NEVER))
                for now in steps
            ]
        return known

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the joined text builds both pieces and never joins
        a part of one with a part of the other."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= _CACHED:
                self.pairs.clear()
            known = self.pairs[left, right] = self._apart(self.history(left), self.history(right))
        return known

    def _apart(self, left: list, right: list) -> bool:
        i = j = 0
        while True:
            (_, last, left_cost), (first, _, right_cost) = left[i], right[j]
            across = self.cost.get(last + first, NEVER)
            if across < left_cost and across <= right_cost and across != NEVER:
                return False
            if left_cost == right_cost == NEVER:
                return True
            if left_cost <= right_cost:  # of equal merges the leftmost goes first
                i += 1
            else:
                j += 1

    def split(self, word: str) -> list[str]:
        """The pieces of one word; characters outside the vocabulary stay alone."""
        longest = list(word)
        for end, (length, piece) in self.automaton.iter(word):
            longest[end + 1 - length] = piece  # ends ascend, so the longest comes last
        failed, at, size = 0, 0, len(word)  # bit i of failed: no way on from position i
        taken: list[str] = []
        piece, pairs = longest[0], self.pairs
        while True:
            end = at + len(piece)
            if not failed >> end & 1 and (
                not taken or pairs.get((taken[-1], piece)) or self.compatible(taken[-1], piece)
            ):
                taken.append(piece)
                if end == size:
                    return taken
                at, piece = end, longest[end]
                continue
            piece = self.shorter.get(piece)
            while piece is None:
                failed |= 1 << at
                piece = taken.pop()
                at -= len(piece)
                piece = self.shorter.get(piece)

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of one word; a character outside the vocabulary becomes its bytes."""
        ids: list[int] = []
        for piece in self.split(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.byte_ids[b] for b in piece.encode())
        if len(word) <= _LONG_WORD:
            if len(self.words) >= _CACHED:
                self.words.clear()
            self.words[word] = tuple(ids)
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """Ids of a text, without begin and end ids."""
        if not text:
            return []
        ids: list[int] = []
        known = self.words
        for word in _WORD.findall(SPACE + text.replace(" ", SPACE)):
            ids += known.get(word) or self.encode_word(word)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ids: without the space that encoding puts before it."""
        text = b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def encode(documents: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids and decoded text of every document; null reads as empty,
    which has no ids and decodes to an empty text."""
    return _coded(documents, model_path, lambda ids, text: (np.array(ids, np.int32), text), "ids array<int>, decoded string", (pa.list_(pa.int32()), pa.string()))


def digests(documents: DataFrame, model_path: str) -> DataFrame:
    """As :func:`encode`, with the number of ids and SHA-256 digests of the ids
    (in decimal, joined by commas) and of the decoded text in their place."""

    def digest(ids: list[int], text: str) -> tuple:
        sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
        return len(ids), sha(",".join(map(str, ids))), sha(text)

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _coded(documents, model_path, digest, schema, (pa.int64(), pa.string(), pa.string()))


def _coded(documents: DataFrame, model_path: str, result, schema: str, types: tuple) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(model_path))

    def make():
        codec = Codec(shared.value)

        def work(batch):
            rows = []
            for text in texts(batch["text"]):
                ids = codec.encode(text.decode("utf-8", "replace"))
                rows.append(result(ids, codec.decode(ids)))
            return [batch["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*rows), types))]

        return work

    kind = dict(documents.dtypes)["doc_id"]
    return map_batches(documents.select("doc_id", "text"), make, f"doc_id {kind}, {schema}", rows=500)

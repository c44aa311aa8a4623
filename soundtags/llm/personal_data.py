"""Personal data in text: fixed patterns, and a conditional random field for
forms that patterns miss.

The field is a linear chain over word shapes, trained on the small labelled
table below, and finds written-out addresses and telephone numbers without a
country code. Only words near a digit or an at sign can be personal data, so
each such stretch of words is one sequence; sequences are decoded by Viterbi in
batches. What the patterns find always stays; the field adds spans beside it.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundtags.llm.batches import map_batches, texts
from soundtags.session import ship_code

KINDS = ("email", "ip", "card", "phone")

# Made-up lines; what stands between <kind> and </> is personal data.
EXAMPLES = """
write to <email>ann [at] example [dot] com</> for the plan
mail <email>j.miller (at) example (dot) org</> or come by
contact: <email>info [at] mail2 [dot] example [dot] net</> today
<email>sam (at) example (dot) com</>
reach me under <email>lee_9 [at] example [dot] com</> soon
call <phone>555-0134</> now
call <phone>(555) 555-0134</> or <phone>555 555 0199</> after six
tel. <phone>555-555-0177</> ask for the desk
phone: <phone>(555) 555-0101</>
fax <phone>555.555.0162</> and post
tel <phone>(555) 555-0188</> the office
our number is <phone>555-555-0123</> all day
the total of 7310046625518840 was sent to them
code 6120938471550263 or 0041775230986614 and more
8200461937750415
numbers 3661207845190327 9074413360258116 in the list
token = "5bdc7e19a4f2c608b1a7e3f590cd42fb66e813a7" and the rest
key "bca71d60e825f9137406382c0957614938ad220f"
in 1998 and 2004 there were 12 of them
on page 3 of 10 see part 2.5
the years 2010-2015 were dry and 30-40 of them left
it cost 1,200 or 15.50 in all
version 1.2.3 of 2020-10-15 came at 12:30
see section 4.1 (b) and table (3) on page 555
from 10 [note] to 20 (all) at the gate
room 101 was 20-30 m wide
the score was 3-2 after 90 minutes
isbn 978-3-16-148410-0 of the book
the (at) sign and the [dot] are marks
order 555-12 and lot 0134-7
"""

_TRIGGER = re.compile(r"[0-9]|[\[(][aA][tT][\])]")
_WORD = re.compile(r"[^\s]+")
_NEAR = 4  # words on each side of a trigger that belong to its sequence
_EDGES = "\"',.:;!?*#$%&|"  # marks around a word that are not part of it


# --- fixed patterns -------------------------------------------------------

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins, which keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of addresses, IPs of parts up to 255, card numbers of
    16 to 19 digits with a valid check digit, and telephone numbers of 8 to 15
    digits with a country code; by kind, then by place."""
    spans, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        end = domain.end() if domain else max(end, at + 1) if start < at else end
        if domain:
            spans.append(("email", start, end))
        at = text.find("@", max(end, at + 1))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and checks_out(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(map(str.isdigit, m.group())) <= 15:
                spans.append(("phone", *m.span()))
    return spans


def checks_out(digits: str) -> bool:
    """Luhn's check: every second digit from the right counts double."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


# --- conditional random field ---------------------------------------------


def shape(word: str) -> str:
    """A word's form: digits by number, letters by kind, marks as they are;
    short words in brackets and words that announce a number by name."""
    bare = word.lower().strip(_EDGES)
    if bare in {"(at)", "[at]", "(dot)", "[dot]", "tel", "phone", "call", "fax"}:
        return bare.replace("[", "(").replace("]", ")")
    form = re.sub(r"[0-9]+", lambda m: str(min(len(m.group()), 9)) if len(m.group()) < 5 else "N", word.strip(_EDGES)[:40])
    return re.sub(r"[^\W\d_]{2,}|[^\W\dN_]", "a", form)[:16]


def features(words: list[str]) -> list[tuple[str, ...]]:
    shapes = ["^", *map(shape, words), "$"]
    return [
        (f"0{b}", f"-{a}", f"+{c}", f"-{a}0{b}", f"0{b}+{c}")
        for a, b, c in zip(shapes, shapes[1:], shapes[2:])
    ]


def labelled_table() -> list[tuple[list[str], list[int]]]:
    """Words and labels of the examples; label 0 is none, then for each kind
    its first word and its other words."""
    table = []
    for line in EXAMPLES.strip().splitlines():
        words, labels, kind, first = [], [], 0, False
        for part in re.split(r"(<[^>]*>)", line):
            if part.startswith("<"):
                kind, first = (0, False) if part == "</>" else (1 + 2 * KINDS.index(part[1:-1]), True)
                continue
            for word in part.split():
                words.append(word)
                labels.append(kind + (not first) if kind else 0)
                first = False
        table.append((words, labels))
    return table


def train(steps: int = 120, rate: float = 0.3, ridge: float = 0.02) -> dict:
    """Weights that maximise the labelled table's conditional likelihood."""
    table = labelled_table()
    index: dict[str, int] = {}
    rows = [[[index.setdefault(f, len(index)) for f in fs] for fs in features(words)] for words, _ in table]
    count = 1 + 2 * len(KINDS)
    emit, move = np.zeros((len(index), count)), np.zeros((count, count))
    seen = [np.full_like(emit, 1e-6), np.full_like(move, 1e-6)]
    for _ in range(steps):
        slopes = [-ridge * emit, -ridge * move]
        for ids, (_, labels) in zip(rows, table):
            potential = emit[ids].sum(1)
            n = len(ids)
            ahead, back = np.zeros((n, count)), np.zeros((n, count))
            ahead[0] = potential[0]
            for i in range(1, n):
                ahead[i] = potential[i] + np.logaddexp.reduce(ahead[i - 1][:, None] + move, axis=0)
            for i in range(n - 2, -1, -1):
                back[i] = np.logaddexp.reduce(move + potential[i + 1] + back[i + 1], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            surprise = -np.exp(ahead + back - total)
            surprise[np.arange(n), labels] += 1
            np.add.at(slopes[0], np.array(ids), surprise[:, None, :])
            for i in range(1, n):
                slopes[1] -= np.exp(ahead[i - 1][:, None] + move + potential[i] + back[i] - total)
                slopes[1][labels[i - 1], labels[i]] += 1
        for weights, slope, past in zip((emit, move), slopes, seen):
            past += slope**2
            weights += rate * slope / np.sqrt(past)
    return {"index": index, "emit": emit, "move": move}


def decoded(potentials: list[np.ndarray], move: np.ndarray) -> list[np.ndarray]:
    """The likeliest labels of every sequence. Those of similar length are decoded
    together, so a long one does not widen the tables of all."""
    groups: dict[int, list[int]] = {}
    for number, p in enumerate(potentials):
        groups.setdefault(len(p).bit_length(), []).append(number)
    found = {}
    for numbers in groups.values():
        found |= zip(numbers, viterbi([potentials[n] for n in numbers], move))
    return [found[n] for n in range(len(potentials))]


def viterbi(potentials: list[np.ndarray], move: np.ndarray) -> list[np.ndarray]:
    """The likeliest labels of many sequences at once."""
    lengths = np.array([len(p) for p in potentials])
    rows, longest, count = np.arange(len(potentials)), lengths.max(), move.shape[0]
    table = np.zeros((len(potentials), longest, count))
    for row, p in enumerate(potentials):
        table[row, : len(p)] = p
    best, came = table[:, 0], np.zeros(table.shape, np.int8)
    for i in range(1, longest):
        paths = best[:, :, None] + move
        came[:, i] = paths.argmax(1)
        # Sequences that have ended keep their result.
        best = np.where((i < lengths)[:, None], paths.max(1) + table[:, i], best)
    labels = np.zeros((len(potentials), longest), np.int8)
    labels[rows, lengths - 1] = best.argmax(1)
    for i in range(longest - 1, 0, -1):
        inside = i < lengths
        labels[inside, i - 1] = came[rows[inside], i, labels[inside, i]]
    return [labels[row, :n] for row, n in enumerate(lengths)]


def sequences(text: str) -> list[list[tuple[int, int]]]:
    """Stretches of words (start, end) around each digit or written-out at sign."""
    found, reach = [], -1
    for trigger in _TRIGGER.finditer(text):
        if trigger.start() < reach:
            continue
        start = trigger.start()
        for _ in range(_NEAR + 1):  # back over words; a long word is cut
            start = max(text.rfind(" ", max(0, start - 60), start), text.rfind("\n", max(0, start - 60), start), start - 60, 0)
            if start == 0:
                break
        words = []
        last = 0
        for word in _WORD.finditer(text, max(start, reach, 0)):
            words.append(word.span())
            if _TRIGGER.search(word.group()):
                last = len(words)
            if len(words) >= last + _NEAR and word.end() > trigger.end():
                break
        if words:
            reach = words[-1][1]
            found.append(words)
    return found


def field_spans(documents: list[str], model: dict) -> list[list[tuple[str, int, int]]]:
    """Spans that the random field finds in each text."""
    owners, places, potentials = [], [], []
    index, emit = model["index"], model["emit"]
    known: dict[tuple[str, ...], np.ndarray] = {}
    for number, text in enumerate(documents):
        for words in sequences(text):
            rows = []
            for fs in features([text[a:b] for a, b in words]):
                row = known.get(fs)
                if row is None:
                    ids = [index[f] for f in fs if f in index]
                    row = known[fs] = emit[ids].sum(0)
                    # A form the table does not have is no evidence for personal data.
                    if fs[0] not in index:
                        row[0] += 5
                rows.append(row)
            owners.append(number)
            places.append(words)
            potentials.append(np.array(rows))
    found: list[list[tuple[str, int, int]]] = [[] for _ in documents]
    for number, words, labels in zip(owners, places, decoded(potentials, model["move"])):
        i = 0
        while i < len(labels):
            kind = (labels[i] + 1) // 2
            j = i + 1
            if kind:
                while j < len(labels) and labels[j] == 2 * kind:
                    j += 1
                text = documents[number]
                start, end = words[i][0], words[j - 1][1]
                while start < end and text[start] in _EDGES:
                    start += 1
                while end > start and text[end - 1] in _EDGES:
                    end -= 1
                if end > start:
                    found[number].append((KINDS[kind - 1], start, end))
            i = j
    return found


def all_spans(documents: list[str], model: dict) -> list[tuple[list, list]]:
    """Pattern spans, and all spans in order of kind and place, of each text.
    A span of the field that meets one of a pattern is left out."""
    out = []
    for text, added in zip(documents, field_spans(documents, model)):
        base = pattern_spans(text)
        new = [s for s in added if not any(s[1] < e and b < s[2] for _, b, e in base)]
        out.append((base, sorted(base + new, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))))
    return out


_CHUNK = 256  # texts decoded at a time


def tag(documents: DataFrame) -> DataFrame:
    """doc_id, counts of pattern spans by kind, the SHA-256 of the pattern spans
    and all spans, as ``kind:start:end`` in code points, joined by commas. A null
    text reads as empty and has none."""
    shared = documents.sparkSession.sparkContext.broadcast(train())

    def make():
        def work(batch):
            rows, chunk = [], []
            join = lambda spans: ",".join(f"{k}:{a}:{b}" for k, a, b in spans)

            def flush():
                for base, every in all_spans(chunk, shared.value):
                    counts = [sum(s[0] == k for s in base) for k in KINDS]
                    rows.append((*counts, hashlib.sha256(join(base).encode()).hexdigest(), join(every)))
                chunk.clear()

            for text in texts(batch["text"]):
                chunk.append(text.decode("utf-8", "replace"))
                if len(chunk) == _CHUNK:
                    flush()
            flush()
            return [batch["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()] * 2))]

        return work

    kind = dict(documents.dtypes)["doc_id"]
    schema = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return map_batches(documents.select("doc_id", "text"), make, f"doc_id {kind}, {schema}")


def redacted(documents: DataFrame) -> DataFrame:
    """``documents`` with each span's text replaced by its kind, as ``[EMAIL]``;
    rows, other columns and null texts stay as they are."""
    shared = documents.sparkSession.sparkContext.broadcast(train())
    ship_code()

    @F.pandas_udf("string")
    def redact(column: pd.Series) -> pd.Series:
        out = []
        for start in range(0, len(column), _CHUNK):
            chunk = [t or "" for t in column[start : start + _CHUNK]]
            for text, (_, spans) in zip(chunk, all_spans(chunk, shared.value)):
                parts, end = [], 0
                for kind, a, b in sorted(spans, key=lambda s: s[1:]):
                    if b > end:  # an overlapping span only adds what is not yet covered
                        parts += [text[end : max(a, end)], f"[{kind.upper()}]"] if a >= end else []
                        end = b
                out.append("".join([*parts, text[end:]]))
        return pd.Series(out, dtype=object)

    return documents.withColumn("text", F.when(F.col("text").isNotNull(), redact("text")))

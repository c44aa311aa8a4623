"""Plain restatements of what the operators return, for small tables."""

from __future__ import annotations

import hashlib
import re

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return SPACE.findall(text or "")


def roots(ids, links):
    """The smallest id that links lead to, for every id."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def shingle_set(text, size=5):
    w = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def text_components(documents):
    """doc_id -> (set size, component) by comparing all pairs."""
    sets = {i: shingle_set(t) for i, t in documents}
    ids = sorted(sets)
    links = []
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 100 * min(len(x), len(y)) >= 75 * max(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= 75 * (len(x) + len(y) - both):
                    links.append((a, b))
    found = roots(ids, links)
    return {i: (len(sets[i]), found[i]) for i in ids}


def without_passages(documents, length=50):
    """doc_id -> (words, removed words, digest of the kept words)."""
    first = {}
    for i, text in documents:
        w = words(text)
        for k in range(len(w) - length + 1):
            key = tuple(w[k : k + length])
            first[key] = min(i, first.get(key, i))
    out = {}
    for i, text in documents:
        w = words(text)
        gone = [False] * len(w)
        for k in range(len(w) - length + 1):
            if first[tuple(w[k : k + length])] < i:
                gone[k : k + length] = [True] * length
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        out[i] = (len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def one_edit_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns a word into another."""
    a, b = sorted((a, b), key=len)
    at = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :])


def spelling_variants(counts):
    """word -> (form, root, n, near words, n of the form), comparing all pairs of
    words whose lengths are near."""
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_edit_apart(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    out = {}
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        out[word] = (form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word)))
    return out

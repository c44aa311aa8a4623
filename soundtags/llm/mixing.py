"""Mixing domains of text to target weights by soft membership.

A classifier fitted on a labelled table gives every document a share in each
domain. Document rates are then fitted by projected gradient least squares, so
that the expected tokens of each domain match its target: every step sums the
domains over all documents and moves each rate by the gaps of the domains that
the document belongs to, never below a least rate.
"""

from __future__ import annotations

import warnings

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundtags.llm.batches import map_batches, sample_by_hash, texts, written
from soundtags.session import ship_code

MAX_LABELLED = 5_000  # labelled texts used to fit the classifier
SOFTNESS = 0.5  # mean log-likelihood by byte pair that changes the odds e-fold
TOLERANCE = 1e-3  # largest gap of a domain, as a share of all tokens
MAX_STEPS = 50
_PAIRS = 1 << 16


def pair_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text, np.uint8)
    if len(data) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    counts = np.bincount(data[:-1].astype(np.int64) * 256 + data[1:])
    ids = np.flatnonzero(counts)
    return ids, counts[ids]


def fit_domains(documents: DataFrame, labelled: DataFrame, domains: list[str]) -> np.ndarray:
    """Log-probability of each byte pair (rows) in each domain (columns), from
    at most ``MAX_LABELLED`` texts. ``labelled`` holds doc_id and domain."""
    known = labelled.select("doc_id", "domain").where(F.col("domain").isin(domains))
    known = sample_by_hash(known, F.col("doc_id"), MAX_LABELLED)
    known = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")

    def make():
        def count(batch):
            sums = np.zeros((len(domains), _PAIRS), np.int64)
            for text, domain in zip(texts(batch["text"]), batch["domain"].to_pylist()):
                ids, counts = pair_counts(text)
                sums[domains.index(domain), ids] += counts
            where = np.nonzero(sums)
            return [pa.array(a, pa.int64()) for a in (*where, sums[where])]

        return count

    rows = map_batches(known.select("text", "domain"), make, "domain long, pair long, n long")
    rows = rows.groupBy("domain", "pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((_PAIRS, len(domains)), 0.1)
    counts[rows["pair"], rows["domain"]] += rows["n"]
    return np.log(counts / counts.sum(0)).astype(np.float32)


def domain_shares(text: bytes, likelihoods: np.ndarray) -> np.ndarray:
    """How much a text belongs to each domain, summing to 1; one shorter than
    two bytes belongs to all alike."""
    ids, counts = pair_counts(text)
    mean = counts @ likelihoods[ids] / max(1, counts.sum()) / SOFTNESS
    odds = np.exp(mean - mean.max())
    return odds / odds.sum()


def memberships(documents: DataFrame, likelihoods: np.ndarray) -> DataFrame:
    """doc_id, tokens (words) and ``shares``, see :func:`domain_shares`."""
    shared = documents.sparkSession.sparkContext.broadcast(likelihoods)

    def make():
        def share(batch):
            rows, tokens = [], []
            for text in texts(batch["text"]):
                rows.append(domain_shares(text, shared.value))
                tokens.append(len(text.split()))
            return [batch["doc_id"], pa.array(tokens, pa.int64()), pa.array(rows, pa.list_(pa.float64()))]

        return share

    kind = dict(documents.dtypes)["doc_id"]
    return map_batches(documents.select("doc_id", "text"), make, f"doc_id {kind}, tokens long, shares array<double>")


def fit_rates(documents: DataFrame, labelled: DataFrame, weights: dict[str, float], least: float = 0.0) -> tuple[np.ndarray, np.ndarray, float]:
    """The classifier, the moves that lead to the documents' rates, and ``least``.

    ``labelled`` holds doc_id and domain; ``weights`` gives each domain's target
    share of all tokens. The total is the smallest at which no domain has to
    shrink. As most documents belong a little to every domain, some rates can
    still be below 1. No rate is below ``least``: with 1 the total grows until
    repeats alone meet the targets, and no document is given up. A domain
    without text cannot reach its target; the others still do. Warns where
    targets are missed.
    """
    domains = sorted(weights)
    likelihoods = fit_domains(documents, labelled, domains)
    table = written(memberships(documents, likelihoods))
    width = len(domains)
    moves = np.zeros((0, width))
    now = _totals(table, moves, least)
    weight = np.array([weights[d] for d in domains], float)
    weight /= weight.sum()
    # Steps are scaled by how domains overlap in the documents.
    scale = np.linalg.pinv(now["overlap"])
    # Rates of shares @ (total * need) meet the targets; shares sum to 1, so the
    # smallest entry bounds them all.
    need = scale @ weight
    total = max((now["totals"] / weight).max(), (least / need[need > 0]).max(initial=0))
    target = weight * total
    for _ in range(MAX_STEPS):
        gap = now["totals"] - target
        if np.abs(gap).max() <= TOLERANCE * target.sum():
            break
        moves = np.vstack([moves, scale @ gap])
        now = _totals(table, moves, least)
    else:
        off = np.abs(now["totals"] - target) / max(target.sum(), 1)
        warnings.warn(f"rates miss the weights of {domains} by {off.round(4).tolist()} of all tokens", stacklevel=2)
    return likelihoods, moves, least


def rates(documents: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """doc_id, tokens, shares (domains in alphabetical order) and rate."""
    likelihoods, moves, least = model
    width = moves.shape[1]

    def make():
        return lambda b: [b["doc_id"], b["tokens"], b["shares"], pa.array(apply_rates(_shares(b["shares"], width), moves, least))]

    kind = dict(documents.dtypes)["doc_id"]
    schema = f"doc_id {kind}, tokens long, shares array<double>, rate double"
    return map_batches(memberships(documents, likelihoods), make, schema)


def apply_rates(shares: np.ndarray, moves: np.ndarray, least: float) -> np.ndarray:
    """Rates after all moves so far: from 1, projected on ``least`` and above."""
    rate = np.ones(len(shares))
    for move in moves:
        rate = np.maximum(least, rate - shares @ move)
    return rate


def mixed(documents: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """Every row of ``documents`` as often as its rate says: the whole part, and
    once more with the chance of the rest, drawn from the id's hash. The rate
    follows from the text alone, so no row is moved."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    ship_code()

    @F.pandas_udf("double")
    def rate(column: pd.Series) -> pd.Series:
        likelihoods, moves, least = shared.value
        shares = [domain_shares((text or "").encode(), likelihoods) for text in column]
        return pd.Series(apply_rates(np.array(shares), moves, least))

    chance = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor(rate("text") + chance).cast("int")
    return documents.select(F.explode(F.array_repeat(F.struct("*"), copies)).alias("row")).select("row.*")


def _shares(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _totals(table: DataFrame, moves: np.ndarray, least: float) -> dict[str, np.ndarray]:
    """Expected tokens by domain at the present rates, and the domains' overlap."""
    width = moves.shape[1]

    def make():
        def add(batch):
            shares, tokens = _shares(batch["shares"], width), batch["tokens"].to_numpy()[:, None]
            totals = (shares * tokens * apply_rates(shares, moves, least)[:, None]).sum(0)
            values = np.concatenate([totals, (shares.T @ (shares * tokens)).ravel()])
            return [pa.array(np.arange(len(values)), pa.int32()), pa.array(values)]

        return add

    parts = map_batches(table.select("tokens", "shares"), make, "at int, value double")
    out = np.zeros(width + width * width)
    for row in parts.groupBy("at").agg(F.sum("value").alias("value")).collect():
        out[row.at] = row.value
    return {"totals": out[:width], "overlap": out[width:].reshape(width, width)}

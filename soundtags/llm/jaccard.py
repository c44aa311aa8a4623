"""Near-duplicate documents by an exact Jaccard join on word shingles.

Documents with equal shingle sets are one class. Shingles are ordered from rare
to frequent by counts over the whole corpus; two sets that are similar enough
share one of their first shingles in that order, so classes meet on these alone.
Pairs that meet must pass a length and a positional filter, then a suffix filter
on small summaries of their sets; what is left is verified once for each pair.

Where many classes meet on a shingle, each is first compared with one of them,
the one whose own shingles are the most frequent: the text that the others were
copied from has none that only a changed copy has. All that link to it are then
one component, and only classes of different components still have to be
compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundtags.llm.batches import map_batches, texts, windows, word_hashes, written
from soundtags.llm.components import components
from soundtags.session import ship_code

WORDS = 5  # words of a shingle
PERCENT = 75  # least similarity
_BUCKETS = 1 << 19  # of shingle counts; a shingle counts as frequent as its bucket
_RANGES = 256  # of shingle hashes, whose sizes sum up a set
_WIDE = 128  # wider ranges, for a first look


def shingles(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text, A-Z as a-z; with fewer
    words, the whole sequence is one, and without words there is none."""
    hashes = word_hashes(text.lower())
    return np.unique(windows(hashes, min(WORDS, len(hashes)))) if len(hashes) else hashes


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``documents``.

    ``component_id`` is the smallest doc_id that a chain of links reaches. Two
    texts link when their shingle sets are alike by ``PERCENT`` or more; null
    and empty texts have no shingles and link with nothing.
    """
    documents = documents.select("doc_id", "text")
    table = written(_prefixes(documents, bucket_counts(documents)))
    classes = table.where("n > 0").groupBy("class").agg(F.min("doc_id").alias("doc_id"))

    sums = written(table.where("n > 0").groupBy("class").agg(F.first("summary").alias("summary"), F.first("wide").alias("wide")))

    members = written(_members(table))

    hubs = members.withColumns({"a": F.col("hub.class"), "n_a": F.col("hub.n"), "at_a": F.col("hub.at"), "b": F.col("class"), "n_b": F.col("n"), "at_b": F.col("at")})
    links = _verified(hubs.where(_may_share()).select("a", "b").distinct(), documents, sums, classes)
    roots = components(links)

    # Classes that meet on a shingle but are not yet connected.
    named = members.drop("hub").join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    named = written(named)
    apart = written(named.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("shingle"))
    named = written(named.join(apart, "shingle").join(sums.select("class", "wide"), "class"))
    left, right = named.alias("l"), named.alias("r")
    rest = left.join(right, (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.class") < F.col("r.class")) & (F.col("l.root") != F.col("r.root")))
    rest = rest.select(F.col("l.class").alias("a"), F.col("r.class").alias("b"), *_sides("l.", "r."))
    more = _verified(rest.where(_may_link()).select("a", "b").distinct(), documents, sums, classes)
    roots = components(links.union(more))

    named = written(table.select("doc_id", "n", "class").join(roots.withColumnRenamed("node", "class"), "class", "left")
                    .withColumn("root", F.coalesce("root", "class")))
    first = written(named.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("component_id")))
    return named.join(first, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` without near duplicates: of each component the row with the
    smallest doc_id stays. Documents without words all stay, and so do those
    with a null doc_id, which are compared with none."""
    named = documents.where("doc_id is not null")
    kept = near_duplicates(named).where("doc_id = component_id").select("doc_id")
    return named.join(kept, "doc_id", "left_semi").select(documents.columns).union(documents.where("doc_id is null"))


def bucket_counts(documents: DataFrame) -> np.ndarray:
    """How many shingles of all documents fall in each bucket of their hash."""
    ship_code()

    def run(batches):
        counts = np.zeros(_BUCKETS, np.int64)
        for batch in batches:
            for text in texts(batch.column("text")):
                np.add.at(counts, (shingles(text) % np.uint64(_BUCKETS)).astype(np.int64), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used], pa.int64())], names=["bucket", "n"])

    parts = documents.select("text").mapInArrow(run, "bucket int, n long")
    rows = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # one row for each bucket at most
    counts = np.zeros(_BUCKETS, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def class_of(found: np.ndarray) -> int:
    """A signed 64-bit hash of a whole shingle set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).view(np.int64))


def summary(found: np.ndarray) -> bytes:
    """How many shingles of a set fall in each range of hashes."""
    return np.bincount((found >> np.uint64(56)).astype(np.int64), minlength=_RANGES).astype(np.uint32).tobytes()


def may_be_alike(a: bytes, b: bytes) -> bool:
    """Length and suffix filter: in each range, two sets share no more than the
    smaller one holds."""
    a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    return int(np.minimum(a, b).sum()) * (100 + PERCENT) >= int(a.sum() + b.sum()) * PERCENT


def _prefixes(documents: DataFrame, counts: np.ndarray) -> DataFrame:
    """doc_id; size, class, rarity and summary of the shingle set; and those of its
    shingles, rare ones first, of which an alike set must have one."""
    shared = documents.sparkSession.sparkContext.broadcast(counts)

    def make():
        def work(batch):
            sizes, classes, rarity, sums, wide, firsts = [], [], [], [], [], []
            for text in texts(batch["text"]):
                found = shingles(text)
                counts = shared.value[(found % np.uint64(_BUCKETS)).astype(np.int64)]
                order = np.lexsort((found, counts))
                rarity.append(-float(np.log(counts).mean()) if len(found) else 0.0)
                sizes.append(len(found))
                classes.append(class_of(found))
                sums.append(summary(found))
                wide.append(np.bincount((found >> np.uint64(57)).astype(np.int64), minlength=_WIDE).astype(np.int32))
                firsts.append(found[order[: len(found) - (PERCENT * len(found) + 99) // 100 + 1]].view(np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in firsts])]).astype(np.int32)
            firsts = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(firsts), pa.int64()))
            return [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), pa.array(rarity, pa.float64()), pa.array(sums, pa.binary()), pa.array(wide, pa.list_(pa.int32())), firsts]

        return work

    kind = dict(documents.dtypes)["doc_id"]
    return map_batches(documents, make, f"doc_id {kind}, n long, class long, rarity double, summary binary, wide array<int>, prefix array<long>")


def _members(table: DataFrame) -> DataFrame:
    """The classes that meet on each shingle, once each, with their ``hub``: the
    one that the others are compared with first, which has no row of its own."""
    rows = table.select("class", "n", "rarity", F.posexplode("prefix").alias("at", "shingle"))
    best = Window.partitionBy("shingle").orderBy("rarity", "class")  # rows of one class follow each other
    rows = rows.withColumns({"hub": F.first(F.struct("class", "n", "at")).over(best), "before": F.lag("class").over(best)})
    return rows.where("class <> hub.class and class <> before").select("shingle", "class", "n", "at", "hub")


def _verified(pairs: DataFrame, documents: DataFrame, sums: DataFrame, classes: DataFrame) -> DataFrame:
    """Those pairs of classes (a, b) whose shingle sets are alike."""
    pairs = written(_kept_pairs(pairs, sums, "summary", may_be_alike))
    asked = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct().join(classes, "class")

    def make_sets():
        def work(batch):
            found = [shingles(t) for t in texts(batch["text"])]
            # Another row may share the doc_id but not the text.
            own = np.array([class_of(f) for f in found]) == batch["class"].to_numpy()
            return [batch["class"].filter(pa.array(own)), pa.array([f.tobytes() for f, o in zip(found, own) if o], pa.binary())]

        return work

    sets = written(map_batches(documents.join(asked, "doc_id").select("class", "text"), make_sets, "class long, shingles binary"))
    return written(_kept_pairs(pairs, sets, "shingles", alike))


def _kept_pairs(pairs: DataFrame, values: DataFrame, value: str, test: Callable[[bytes, bytes], bool]) -> DataFrame:
    """The pairs of classes whose values pass a test."""
    values = values.select("class", value)
    both = pairs.join(values.toDF("a", "left"), "a").join(values.toDF("b", "right"), "b")

    def make():
        def work(batch):
            read = lambda x: x.as_buffer()
            own = pa.array([test(read(x), read(y)) for x, y in zip(batch["left"], batch["right"])], pa.bool_())
            return [batch["a"].filter(own), batch["b"].filter(own)]

        return work

    return map_batches(both, make, "a long, b long")


def alike(a: bytes, b: bytes) -> bool:
    """Whether two shingle sets have a Jaccard similarity of ``PERCENT`` or more."""
    a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared * 100 >= (len(a) + len(b) - shared) * PERCENT


def _sides(left: str, right: str) -> list[Column]:
    return [F.col(f"{side}{c}").alias(f"{c}_{name}") for side, name in ((left, "a"), (right, "b")) for c in ("n", "at", "wide")]


def _may_share() -> Column:
    """Length and positional filter: what two sets can share at most if the
    shingle they meet on is their first common one, as nothing before its place
    in either set is then shared. Alike sets meet on their first common shingle
    too, so none is lost."""
    shared = F.least(F.expr("n_a - at_a"), F.expr("n_b - at_b"))
    alike = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * PERCENT
    return alike & (shared * (100 + PERCENT) >= (F.col("n_a") + F.col("n_b")) * PERCENT)


def _may_link() -> Column:
    """As :func:`_may_share`, and by what two sets can share in each of the wider
    ranges."""
    ranges = F.aggregate(F.zip_with("wide_a", "wide_b", lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
    return _may_share() & (ranges * (100 + PERCENT) >= (F.col("n_a") + F.col("n_b")) * PERCENT)

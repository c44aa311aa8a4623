"""Training tables: joining features with consensus labels, audio presence
checks, a repeatable hold-out split and positional alignment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundtags.schema import CLASS_COLUMN, KEY, col, label_columns

TRAIN = "train"
TEST = "test"


def build_training_table(features: DataFrame, consensus: DataFrame, key: str = KEY) -> DataFrame:
    """Feature rows joined with their clip's consensus labels (inner join).

    Feature and label rows without a partner vanish; repeated feature rows
    stay repeated; the single-label ``class`` column is dropped. Output:
    key, features in table order, then labels in consensus column order.

    The consensus side is an aggregate already hash-partitioned on the key,
    so a sort-merge join only shuffles the feature side; adaptive execution
    turns it into a broadcast join when the consensus side is measured small.
    """
    feats = features.drop(CLASS_COLUMN) if CLASS_COLUMN in features.columns else features
    labels = label_columns(consensus)
    fcols = [c for c in feats.columns if c != key]
    joined = feats.where(col(key).isNotNull()).join(consensus, on=key, how="inner")
    return joined.select(col(key), *[col(c) for c in fcols], *[col(c) for c in labels])


def clip_names(listing: DataFrame, path_column: str = "path") -> DataFrame:
    """``audio_filename``: the last path segment of each listed file."""
    return listing.select(F.substring_index(col(path_column), "/", -1).alias(KEY))


def with_audio(annotations: DataFrame, listing: DataFrame, key: str = KEY) -> DataFrame:
    """Annotation rows whose clip name is the last path segment of a listed
    file, compared exactly. A left semi join: each annotation row appears at
    most once however many paths carry its clip."""
    names = clip_names(listing).withColumnRenamed(KEY, key)
    return annotations.join(names, on=key, how="left_semi")


def missing_audio(annotations: DataFrame, listing: DataFrame, key: str = KEY) -> DataFrame:
    """(key, n_annotations) for each annotated clip with no listed file.

    Annotation rows are counted per clip first (partial aggregation), so the
    anti join sees one row per clip rather than one per vote.
    """
    per_clip = (
        annotations.where(col(key).isNotNull())
        .groupBy(col(key).alias(key))
        .agg(F.count(F.lit(1)).alias("n_annotations"))
    )
    names = clip_names(listing).withColumnRenamed(KEY, key)
    return per_clip.join(names, on=key, how="left_anti")


def split_hash(key: str, features: list[str], seed: int) -> F.Column:
    """A uniform number in [0, 1) from the seed and the row's clip key, or
    from its feature values when the key is NULL. It depends only on the
    row's content, never on partitioning or order."""
    k = col(key) if key else F.lit(None)
    content = F.concat_ws(",", *[col(c).cast("string") for c in features]) if features else F.lit("")
    basis = F.when(k.isNull(), F.concat(F.lit("row:"), content)).otherwise(
        F.concat(F.lit("key:"), k)
    )
    digest = F.md5(F.concat(F.lit(str(seed)), F.lit(":"), basis))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def holdout_split(
    df: DataFrame,
    test_size: float = 0.2,
    seed: int = 42,
    key: str = KEY,
    features: list[str] | None = None,
) -> DataFrame:
    """Adds ``side``: 'test' for about ``test_size`` of the clips, else
    'train'. All rows of a clip land on the same side, and the same input and
    seed give the same sides on any cluster. A projection: no shuffle."""
    if not 0.0 <= test_size <= 1.0:
        raise ValueError(f"test_size must lie in [0, 1], got {test_size}")
    if features is None:
        features = [c for c in df.columns if c != key and c not in label_columns(df)]
    has_key = key in df.columns
    u = split_hash(key if has_key else "", features, seed)
    return df.withColumn("side", F.when(u < F.lit(test_size), F.lit(TEST)).otherwise(F.lit(TRAIN)))


def _indexed(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Adds a 0-based position ``name`` following ``order``.

    A global sort range-partitions the rows; each row then takes its
    partition's starting offset plus its place within the partition. Offsets
    come from per-partition counts, a table with one row per partition.
    """
    from pyspark.sql import Window

    sorted_df = df.orderBy(*[col(c) for c in order])
    tagged = sorted_df.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    # One row per partition: a bounded table, safe to broadcast.
    out = tagged.join(F.broadcast(offsets), on="_part", how="inner")
    return out.withColumn(name, F.col("_off") + F.col("_local")).drop("_mid", "_part", "_local", "_off")


def align_by_position(
    left: DataFrame,
    right: DataFrame,
    left_order: list[str],
    right_order: list[str],
) -> DataFrame:
    """Pairs row i of ``left`` (ordered by ``left_order``) with row i of
    ``right`` (ordered by ``right_order``) and cuts to the shorter table.

    Column names the two sides share take a ``right_`` prefix on the right.
    Order columns should make the order total; rows tied on them are paired
    in an unspecified order.
    """
    clash = set(left.columns) & set(right.columns)
    r = right.select(*[col(c).alias(f"right_{c}" if c in clash else c) for c in right.columns])
    r_order = [f"right_{c}" if c in clash else c for c in right_order]
    li = _indexed(left, left_order, "position")
    ri = _indexed(r, r_order, "position")
    return li.join(ri, on="position", how="inner")

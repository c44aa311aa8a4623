"""True labels from unreliable volunteers (Dawid and Skene, 1979).

How likely a clip holds a sound, and how well each volunteer hears it, are
estimated in turns: likely sounds show who is reliable, and reliable votes show
what is likely.

The votes are gathered by clip once and stay there. A turn moves only sums for
each volunteer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtags.schema import KEY, col, label_columns
from soundtags.session import fresh_path
from soundtags.sources.tables import read_table, stored

ROUNDS = 20
# A round moves a row for each volunteer in each partition of the votes, so these
# are few: one for each core at most, until they would grow too large.
ROWS_PER_PARTITION = 100_000
MOST_ROWS_PER_PARTITION = 1_000_000


def single_votes(annotations: DataFrame) -> DataFrame:
    """(audio_filename, annotator_id, votes): for each label column in table order
    the vote, 0 or 1, of each volunteer's latest row per clip, else NULL. All votes
    on a clip lie in one partition."""
    labels = label_columns(annotations)
    rows = annotations.select(KEY, "annotator_id", "annotated_at", F.array(*[col(c).cast("int") for c in labels]).alias("votes"))
    n, cores = annotations.count(), annotations.sparkSession.sparkContext.defaultParallelism
    partitions = max(1, min(n // ROWS_PER_PARTITION, cores), -(-n // MOST_ROWS_PER_PARTITION))
    last = rows.repartition(partitions, KEY).groupBy(KEY, "annotator_id").agg(F.max_by("votes", "annotated_at").alias("votes"))
    known = F.transform("votes", lambda v: F.when(v.isin(0, 1), v.cast("byte")))
    return last.select(KEY, "annotator_id", known.alias("votes"))


def _by_label(expression: str, n_labels: int) -> str:
    """An SQL array of ``expression`` for each label number ``{i}``."""
    return "array(" + ", ".join(expression.format(i=i) for i in range(n_labels)) + ")"


def vote_shares(votes: DataFrame, n_labels: int) -> DataFrame:
    """Adds ``probability``: for each label, the share of the clip's votes that are 1."""
    return votes.selectExpr("*", _by_label(f"avg(votes[{{i}}]) OVER (PARTITION BY {KEY})", n_labels) + " AS probability")


def likely_labels(votes: DataFrame, skill: DataFrame, n_labels: int) -> DataFrame:
    """Adds ``probability``: for each label, how likely the vote's clip holds it, by
    the reliability of all votes on the clip and by how common the label is."""
    against = f"sum(CASE votes[{{i}}] WHEN 1 THEN if_heard[{{i}}] WHEN 0 THEN if_not[{{i}}] END) OVER (PARTITION BY {KEY})"
    other = f"(1 - common[{{i}}]) * exp(least({against}, 700D))"  # exp stays finite
    # One short row for each volunteer; the votes stay where they are.
    known = votes.join(F.broadcast(weights(skill)), "annotator_id")
    return known.selectExpr(*votes.columns, _by_label(f"common[{{i}}] / (common[{{i}}] + {other})", n_labels) + " AS probability")


def volunteer_skill(votes: DataFrame, n_labels: int) -> DataFrame:
    """(annotator_id, skill), with for each label how often the volunteer hears a
    sound that is there (``hits``), and no sound where there is none
    (``rejections``). Both are NULL without a vote. ``clips`` and ``present`` add up,
    over all volunteers, to the clips with votes and their probabilities.

    Sums combine before the shuffle, so a volunteer who did much of the work does
    not skew it."""
    part = f"if(votes[{{i}}] IS NULL, NULL, 1 / count(votes[{{i}}]) OVER (PARTITION BY {KEY}))"  # each vote's part of its clip
    rows = votes.selectExpr("annotator_id", "votes", "probability", _by_label(part, n_labels) + " AS part")
    sums = """struct(
        count_if(votes[{i}] = 1) AS yes, count_if(votes[{i}] = 0) AS no,
        coalesce(sum(if(votes[{i}] = 1, probability[{i}], NULL)), 0D) AS heard,
        coalesce(sum(if(votes[{i}] = 0, probability[{i}], NULL)), 0D) AS missed,
        sum(part[{i}]) AS clips, sum(part[{i}] * probability[{i}]) AS present)"""
    skill = """transform(sums, s -> struct(
        if(s.yes + s.no > 0, (1 + s.heard) / (2 + s.heard + s.missed), NULL) AS hits,
        if(s.yes + s.no > 0, (1 + s.no - s.missed) / (2 + s.yes + s.no - s.heard - s.missed), NULL) AS rejections,
        s.clips AS clips, s.present AS present)) AS skill"""
    return rows.groupBy("annotator_id").agg(F.expr(_by_label(sums, n_labels)).alias("sums")).selectExpr("annotator_id", skill)


def weights(skill: DataFrame) -> DataFrame:
    """What a volunteer's 1 (``if_heard``) and 0 (``if_not``) say against each label,
    as logarithms, and how ``common`` the labels are over all clips."""
    totals = skill.select(F.posexplode("skill")).groupBy("pos").agg((F.sum("col.present") / F.sum("col.clips")).alias("common"))
    common = totals.agg(F.array_sort(F.collect_list(F.struct("pos", "common"))).alias("labels"))  # one for each label
    return skill.crossJoin(F.broadcast(common)).select(
        "annotator_id",
        F.transform("skill", lambda s: F.log(1 - s.rejections) - F.log(s.hits)).alias("if_heard"),
        F.transform("skill", lambda s: F.log(s.rejections) - F.log(1 - s.hits)).alias("if_not"),
        F.col("labels.common").alias("common"),
    )


def estimate_true_labels(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """How likely each clip holds each label that it has votes for, starting from
    the plain share of votes.

    The result is written to ``out_path``, or to a new folder under the shared
    one, and the volunteers' reliability beside it, to ``<out_path>_volunteers``.
    The volunteers' sums of every round are stored, so plans stay short.
    """
    out_path = (out_path or fresh_path(spark, "true_labels")).rstrip("/")
    annotations = read_table(spark, folder, "annotations")
    labels = label_columns(annotations)
    n = len(labels)
    names = F.array(*[F.lit(c) for c in labels])
    votes = single_votes(annotations).persist()
    try:
        known = vote_shares(votes, n)
        for _ in range(ROUNDS):
            skill = stored(volunteer_skill(known, n), fresh_path(spark, "volunteers_round"))
            known = likely_labels(votes, skill, n)
        people = skill.select("annotator_id", F.inline(F.arrays_zip(names.alias("label"), F.col("skill"))))
        stored(people.select("annotator_id", "label", "skill.hits", "skill.rejections").where("hits is not null"), f"{out_path}_volunteers")
        counts = F.array(*[F.count(F.col("votes")[i]) for i in range(n)]).alias("votes")
        clips = known.groupBy(KEY).agg(counts, F.first("probability").alias("probability"))
        cells = F.arrays_zip(names.alias("label"), F.col("votes"), F.col("probability"))
        return stored(clips.select(KEY, F.inline(cells)).where("votes > 0"), out_path)
    finally:
        votes.unpersist()

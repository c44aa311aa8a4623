"""Jobs over uploaded audio: featurising clips, checking which annotated
clips have audio, building the clean table straight from audio, training
from raw uploads, and scoring uploads.

The upload folder is read as a listing with bytes; the archived listing in
``recordings`` has the same columns. Every job decodes a file at most once
and shuffles features, never audio.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtags.functions import decide
from soundtags.operators import audio, consensus, dataset, metrics
from soundtags.operators import model as forest
from soundtags.operators.mfcc import N_MFCC
from soundtags.plans import training
from soundtags.schema import KEY, col, label_columns
from soundtags.session import fresh_path, shared_path
from soundtags.sources import model_store
from soundtags.sources.audio import read_upload_folder
from soundtags.sources.tables import read_table, stored

UPLOAD_SECONDS = 5.0


def _recordings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "recordings")


def extract_clip_features(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """(path, audio_filename, mfcc, error) for every uploaded ``.wav`` file,
    whole clips at 22,050 Hz. The table is written to ``out_path``,
    overwriting, or to a new folder under the shared one."""
    return stored(audio.extract_features(_recordings(spark, folder)), out_path or fresh_path(spark, "clip_features"))


def featurize_folder(spark: SparkSession, audio_folder: str, out_path: str) -> DataFrame:
    """The feature table of a folder of WAV files, in the columns that cleaning
    and training read: clip name and one column for each feature.
    Files that cannot be decoded go to ``<out_path>_errors`` with the reason."""
    found = stored(audio.extract_features(read_upload_folder(spark, audio_folder)), fresh_path(spark, "clip_features"))
    stored(found.where("error is not null").select("path", "error"), f"{out_path.rstrip('/')}_errors")
    columns = [F.col("mfcc")[i].alias(f"mfcc_{i}") for i in range(N_MFCC)]
    return stored(found.where("error is null").select(KEY, *columns), out_path)


def featurize_annotations(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Features attached to every annotation whose clip decodes, written like
    those of ``extract_clip_features``."""
    ann = read_table(spark, folder, "annotations")
    feats = audio.extract_features(_recordings(spark, folder))
    return stored(audio.featurize_annotations(ann, feats, label_columns(ann)), out_path or fresh_path(spark, "annotated_features"))


def featurize_waveforms(spark: SparkSession, folder: str) -> DataFrame:
    """(path, sample_rate, mfcc) from decoded waveforms at their own rate."""
    return audio.native_features(_recordings(spark, folder))


def clips_with_audio(spark: SparkSession, folder: str) -> DataFrame:
    """Annotation rows whose clip file exists in the upload folder. Only
    paths are read from the listing: the bytes are pruned at the scan."""
    return dataset.with_audio(read_table(spark, folder, "annotations"), _recordings(spark, folder).select("path"))


def missing_audio_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Annotated clips without a file, with their annotation row counts."""
    return dataset.missing_audio(read_table(spark, folder, "annotations"), _recordings(spark, folder).select("path"))


def clean_from_audio(recordings: DataFrame, annotations: DataFrame) -> DataFrame:
    """(audio_filename, mfcc, labels...): one row per clip with a decodable
    file and a consensus, whole clips."""
    labels = label_columns(annotations)
    feats = audio.decodable_features(audio.extract_features(recordings))
    mv = consensus.majority_vote(annotations, labels)
    return feats.join(mv, on=KEY, how="inner").select(col(KEY), "mfcc", *[col(c) for c in labels])


def build_clean_dataset_from_audio(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The clean table of the uploaded clips, written as Parquet to
    ``out_path``, overwriting, or to a new folder under the shared one."""
    clean = clean_from_audio(_recordings(spark, folder), read_table(spark, folder, "annotations"))
    return stored(clean, out_path or fresh_path(spark, "clean_audio"))


def train_from_audio(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """From raw uploads to a saved model: featurise, vote, join, split,
    train one forest per label, evaluate; (n_train, n_test, hamming_loss,
    micro_f1, macro_f1)."""
    clean = build_clean_dataset_from_audio(spark, folder)
    labels = [c for c in clean.columns if c not in (KEY, "mfcc")]
    wide = clean.select(col(KEY), *audio.mfcc_columns(clean), *[col(c) for c in labels])
    feats = [f"mfcc_{i}" for i in range(40)]
    table = dataset.holdout_split(wide, training.TEST_SIZE, training.SEED, features=feats).persist()
    try:
        train = table.where(F.col("side") == dataset.TRAIN)
        test = table.where(F.col("side") == dataset.TEST)
        model = forest.train_multilabel(train, labels, feats, training.NUM_TREES, training.MAX_DEPTH, training.SEED)
        path = model_path or shared_path(spark, "models", training.slot(folder, "from-audio"))
        model_store.save_model(spark, model, path)
        counts = training.evaluate(model, test)
        n_train = train.count()
        result = metrics.summary(counts, len(labels)).select(
            F.lit(n_train).cast("long").alias("n_train"),
            F.col("n_rows").cast("long").alias("n_test"),
            "hamming_loss",
            "micro_f1",
            "macro_f1",
        )
        return spark.createDataFrame(result.collect(), result.schema)
    finally:
        table.unpersist()


def score_uploads(model: forest.MultiLabelModel, listing: DataFrame, seconds: float | None = UPLOAD_SECONDS) -> DataFrame:
    """(path, audio_filename, prediction, error) for every ``.wav`` file:
    per label, prediction 1 when the score is at least 0.5, and the score
    rounded to 4 decimals; undecodable files keep only their error."""
    feats = audio.extract_features(listing, duration=seconds)
    n = len(model.features)
    zeros = F.array_repeat(F.lit(0.0), n)
    usable = F.col("error").isNull() & (F.size("mfcc") == n)
    scored = forest.score(model, feats, features=F.when(usable, F.col("mfcc")).otherwise(zeros))
    decision = decide.label_decisions(F.col("scores"), model.labels)
    return scored.select(
        "path",
        col(KEY),
        F.when(usable, decision).alias("prediction"),
        F.when(usable, F.lit(None).cast("string")).otherwise(
            F.coalesce(F.col("error"), F.lit("unexpected feature length"))
        ).alias("error"),
    )


def predict_audio_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Score each uploaded clip from its first five seconds."""
    model = training.saved_multilabel_model(spark, folder)
    return score_uploads(model, _recordings(spark, folder))


# ------------------------------------------------------------ reference SQL

CLIPS_WITH_AUDIO_SQL = """
SELECT a.* FROM annotations a
WHERE EXISTS (SELECT 1 FROM recordings r WHERE r.path LIKE '%/' || a.audio_filename
              AND split_part(r.path, '/', -1) = a.audio_filename)
"""

MISSING_AUDIO_AUDIT_SQL = """
SELECT a.audio_filename, count(*) AS n_annotations FROM annotations a
WHERE a.audio_filename IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM recordings r WHERE split_part(r.path, '/', -1) = a.audio_filename)
GROUP BY a.audio_filename
"""


"""Audio feature jobs: clips in, 40 mean MFCCs out.

Audio arrives as a file listing with bytes (``path``, ``content``): a
``binaryFile`` read of an upload folder, or a table with the same columns.
The clip is the unit of work, because the dB floor depends on the whole
clip. ``mapInPandas`` hands each task Arrow batches of clips; the task
decodes and featurises them with NumPy and returns one small row per file.
Nothing is shuffled while bytes are attached: every join and de-duplication
happens afterwards, on 40 doubles per clip.

A file that cannot be decoded gives ``mfcc`` NULL and an ``error`` message;
the job never fails on a bad file.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StringType, StructField, StructType

from soundtags.operators.mfcc import N_MFCC, TARGET_RATE, DecodeError, clip_mfcc, decode_wav, mean_mfcc, read_pcm
from soundtags.schema import KEY, col
from soundtags.session import ship_code

FEATURE_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField(KEY, StringType()),
        StructField("mfcc", ArrayType(DoubleType())),
        StructField("error", StringType()),
    ]
)

WAVEFORM_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("sample_rate", IntegerType()),
        StructField("samples", ArrayType(FloatType())),
        StructField("error", StringType()),
    ]
)


# Arrow batches of audio are bounded by bytes, not rows: a batch of 10,000
# clips of a few megabytes each would not fit a Python worker.
ARROW_BATCH_BYTES = str(64 * 1024 * 1024)
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_arrow_batches(df: DataFrame) -> None:
    """Cap Arrow batch size in bytes unless the session already sets it."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_KEY, None) in (None, "", str(2**31 - 1)):
        conf.set(_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


def wav_files(listing: DataFrame, path_column: str = "path") -> DataFrame:
    """Listed files whose path ends in ``.wav`` in any case."""
    return listing.where(F.lower(col(path_column)).endswith(".wav"))


def clip_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def _featurize_batches(
    batches: Iterator[pd.DataFrame], rate: int | None, duration: float | None, n_mfcc: int
) -> Iterator[pd.DataFrame]:
    cache: dict = {}
    for batch in batches:
        paths, names, feats, errors = [], [], [], []
        for path, content in zip(batch["path"], batch["content"]):
            paths.append(path)
            names.append(path.rsplit("/", 1)[-1] if path is not None else None)
            try:
                vec = clip_mfcc(content, rate, duration, n_mfcc, cache)
                feats.append([float(v) for v in vec])
                errors.append(None)
            except Exception as e:  # one bad file must not fail the task
                feats.append(None)
                errors.append(f"{type(e).__name__}: {e}" or "undecodable")
        yield pd.DataFrame({"path": paths, KEY: names, "mfcc": feats, "error": errors})


def extract_features(
    files: DataFrame,
    rate: int | None = TARGET_RATE,
    duration: float | None = None,
    n_mfcc: int = N_MFCC,
) -> DataFrame:
    """(path, audio_filename, mfcc, error) for every ``.wav`` file.

    ``rate`` is the rate clips are resampled to (``None`` keeps each clip's
    own); ``duration`` keeps only the first seconds of each clip. A map-only
    job: one output row per input file, no shuffle.
    """
    ship_code()
    bound_arrow_batches(files)
    src = wav_files(files).select("path", "content")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _featurize_batches(batches, rate, duration, n_mfcc)

    return src.mapInPandas(run, FEATURE_SCHEMA)


def decodable_features(features: DataFrame) -> DataFrame:
    """One row per clip name with a decodable file: (audio_filename, mfcc).

    A clip uploaded under several paths holds the same bytes; the features of
    its first path are kept. The de-duplication shuffles only names and
    features, never audio.
    """
    ok = features.where(F.col("error").isNull() & F.col("mfcc").isNotNull())
    return ok.groupBy(KEY).agg(F.min_by("mfcc", "path").alias("mfcc"))


def featurize_annotations(annotations: DataFrame, features: DataFrame, labels: list[str]) -> DataFrame:
    """One row per annotation whose clip has a decodable file: the clip's
    features and the annotation's label votes, unchanged.

    ``features`` is the output of ``extract_features``: each file is decoded
    once however many annotations its clip has.
    """
    per_clip = decodable_features(features)
    joined = annotations.select(col(KEY), *[col(c) for c in labels]).join(per_clip, on=KEY, how="inner")
    return joined.select(col(KEY), "mfcc", *[col(c) for c in labels])


def mfcc_columns(df: DataFrame, n_mfcc: int = N_MFCC, column: str = "mfcc") -> list:
    """The feature array as ``mfcc_0 .. mfcc_{n-1}`` columns."""
    return [F.col(column)[i].alias(f"mfcc_{i}") for i in range(n_mfcc)]


# ------------------------------------------------------------------ waveforms


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        paths, rates, samples, errors = [], [], [], []
        for path, content in zip(batch["path"], batch["content"]):
            paths.append(path)
            try:
                y, rate = decode_wav(content)
                rates.append(int(rate))
                samples.append(y.astype("float32"))
                errors.append(None)
            except Exception as e:  # one bad file must not fail the task
                rates.append(None)
                samples.append(None)
                errors.append(f"{type(e).__name__}: {e}")
        yield pd.DataFrame({"path": paths, "sample_rate": rates, "samples": samples, "error": errors})


def decode_waveforms(files: DataFrame) -> DataFrame:
    """(path, sample_rate, samples, error): each ``.wav`` file as mono
    samples at its own rate (16-bit value / 32768, 8-bit (value - 128) / 128,
    channels averaged)."""
    ship_code()
    bound_arrow_batches(files)
    return wav_files(files).select("path", "content").mapInPandas(_decode_batches, WAVEFORM_SCHEMA)


def featurize_waveforms(
    waveforms: DataFrame, samples: str = "samples", rate: str = "sample_rate", n_mfcc: int = N_MFCC
) -> F.Column:
    """Mean MFCCs of decoded samples at their own rate (no resampling), as an
    Arrow-batched pandas UDF expression over the two columns."""
    ship_code()

    @F.pandas_udf(ArrayType(DoubleType()))
    def mfcc_of(ys: pd.Series, rates: pd.Series) -> pd.Series:
        out, cache = [], {}
        for y, r in zip(ys, rates):
            if y is None or r is None or len(y) == 0:
                out.append(None)
            else:
                out.append([float(v) for v in mean_mfcc(y, int(r), n_mfcc, cache)])
        return pd.Series(out)

    return mfcc_of(col(samples), col(rate))


def native_features(files: DataFrame, n_mfcc: int = N_MFCC) -> DataFrame:
    """(path, sample_rate, mfcc) of every decodable ``.wav`` file, at its own
    rate. Samples never leave the task that decodes them."""
    ship_code()
    bound_arrow_batches(files)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache: dict = {}
        for batch in batches:
            rows = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    samples, rate = decode_wav(content)
                except DecodeError:
                    continue
                rows.append((path, rate, mean_mfcc(samples.astype("float32"), rate, n_mfcc, cache).tolist()))
            yield pd.DataFrame(rows, columns=["path", "sample_rate", "mfcc"])

    return wav_files(files).select("path", "content").mapInPandas(run, "path string, sample_rate int, mfcc array<double>")


QUALITY_SCHEMA = (
    "path string, decodable boolean, sample_rate int, channels int, truncated boolean, "
    "seconds double, level_db double, clipped_share double, digest string"
)


def measure_quality(content: bytes | None) -> tuple:
    """The columns of ``QUALITY_SCHEMA`` from ``decodable`` to ``clipped_share``."""
    try:
        samples, rate, width, stated = read_pcm(content)
    except DecodeError:
        return False, *[None] * 6
    frames, channels = samples.shape
    power = float(np.square(samples).mean())
    top = 1 - 2.0 ** (1 - 8 * width)
    clipped = float(((samples == -1) | (samples == top)).mean())
    return True, rate, channels, frames < stated, frames / rate, 10 * float(np.log10(power)) if power else None, clipped


def audio_quality(files: DataFrame) -> DataFrame:
    """Format, completeness, length, loudness (dB of full scale) and share of
    clipped samples of every ``.wav`` file, with a digest of its bytes. A file
    that cannot be decoded gives a row that says so."""
    ship_code()
    bound_arrow_batches(files)
    names = [part.split()[0] for part in QUALITY_SCHEMA.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(p, *measure_quality(c), hashlib.sha256(c or b"").hexdigest()) for p, c in zip(batch["path"], batch["content"])]
            yield pd.DataFrame(rows, columns=names, dtype=object)

    return wav_files(files).select("path", "content").mapInPandas(run, QUALITY_SCHEMA)

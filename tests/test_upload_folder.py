"""An upload folder read as files, in batch and as a stream, gives the same
features; new files in a later run are added once. The clips are
synthesised here."""

from __future__ import annotations

import os
import tempfile

import numpy as np

from soundtags.operators import audio
from soundtags.session import fresh_path
from soundtags.sources.audio import read_upload_folder, stream_upload_folder
from soundtags.streaming import jobs, uploads
from test_mfcc import wav_bytes


def _write(folder: str, name: str, data: bytes) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(data)


def test_stream_of_upload_folder_matches_batch(spark):
    root = tempfile.mkdtemp(prefix="uploads-")
    day1 = os.path.join(root, "day=2025-03-01")
    day2 = os.path.join(root, "day=2025-03-02")
    _write(day1, "n1-000000001.wav", wav_bytes(0.2 * np.sin(np.arange(22050) / 3.0), 22050))
    _write(day1, "n1-000000002.wav", wav_bytes(0.1 * np.sin(np.arange(16000) / 7.0), 16000))
    # Made-up broken upload and a crew note beside the clips.
    _write(day1, "n1-000000003.wav", b"RIFF....WAVEjunk")
    _write(day1, "notes.txt", b"crew notes")
    out = fresh_path(spark, "test-upload-stream")
    feats = jobs.upload_features(stream_upload_folder(spark, root), seconds=None)
    jobs.append_to_table(feats, f"{out}/t", f"{out}/c").awaitTermination()
    first = {r.audio_filename: r for r in spark.read.parquet(f"{out}/t").collect()}
    assert set(first) == {"n1-000000001.wav", "n1-000000002.wav", "n1-000000003.wav"}
    assert first["n1-000000003.wav"].error and first["n1-000000003.wav"].mfcc is None

    _write(day2, "n1-000000004.wav", wav_bytes(0.3 * np.sin(np.arange(22050) / 2.0), 22050))
    feats = jobs.upload_features(stream_upload_folder(spark, root), seconds=None)
    jobs.append_to_table(feats, f"{out}/t", f"{out}/c").awaitTermination()
    streamed = sorted((r.audio_filename, r.error is None, tuple(r.mfcc or ())) for r in spark.read.parquet(f"{out}/t").collect())
    batch = sorted(
        (r.audio_filename, r.error is None, tuple(r.mfcc or ()))
        for r in audio.extract_features(read_upload_folder(spark, root)).collect()
    )
    assert len(streamed) == 4 and streamed == batch


def _tables(spark, out):
    features = {r.path: tuple(r)[1:] for r in uploads.folder_features(spark, out).collect()}
    errors = [tuple(r) for r in uploads.folder_errors(spark, out).collect()]
    assert len(errors) == len(dict(errors)) and all(reason for _, reason in errors)
    return features, dict(errors)


def _files_below(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder.removeprefix("file:")) for f in names}


def test_a_growing_folder_is_featurised_once(spark):
    root, out = tempfile.mkdtemp(prefix="uploads-"), fresh_path(spark, "test-folder")
    clip = lambda k: wav_bytes(0.2 * np.sin(np.arange(9000) / k), 22050)
    _write(f"{root}/day=1", "a b%20.wav", clip(3.0))
    _write(f"{root}/day=1", "empty.wav", b"")
    _write(f"{root}/day=1", "notes.txt", b"crew notes")
    uploads.update_features(spark, root, out)
    first = _tables(spark, out)
    assert set(first[0]) == {"/day=1/a b%20.wav"} and set(first[1]) == {"/day=1/empty.wav"}

    before = _files_below(out)
    uploads.update_features(spark, root, out)
    assert _files_below(out) == before and _tables(spark, out) == first

    _write(f"{root}/day=2", "a b%20.wav", clip(3.0))
    _write(f"{root}/day=2", "c.WAV", clip(5.0))
    _write(f"{root}/day=2", "junk.wav", b"RIFF....WAVEjunk")  # made up
    _write(f"{root}/day=2", "none.wav", b"")
    uploads.update_features(spark, root, out)
    features, errors = _tables(spark, out)
    assert set(errors) == {"/day=1/empty.wav", "/day=2/junk.wav", "/day=2/none.wav"}
    assert features["/day=1/a b%20.wav"] == features["/day=2/a b%20.wav"]
    once = fresh_path(spark, "test-folder")
    uploads.update_features(spark, root, once)
    assert _tables(spark, once) == (features, errors)

"""MFCC features: analytic cases, an independent naive implementation, WAV
decoding of odd files, and the Spark job's error rows. Audio here is
synthesised by the tests."""

from __future__ import annotations

import io
import math
import struct
import wave

import numpy as np
import pytest

from soundtags.operators import audio
from soundtags.operators.mfcc import TARGET_RATE, DecodeError, clip_mfcc, decode_wav, mean_mfcc, resample


def wav_bytes(samples: np.ndarray, rate: int, width: int = 2, channels: int = 1, extra_chunk: bool = False) -> bytes:
    x = np.asarray(samples, dtype=np.float64)
    if channels > 1:
        x = np.repeat(x[:, None], channels, axis=1).reshape(-1)
    if width == 2:
        data = np.clip(np.round(x * 32767), -32768, 32767).astype("<i2").tobytes()
    else:
        data = np.clip(np.round(x * 127 + 128), 0, 255).astype(np.uint8).tobytes()
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(channels)
        w.setsampwidth(width)
        w.setframerate(rate)
        w.writeframes(data)
    raw = buf.getvalue()
    if extra_chunk:
        # insert a LIST chunk between fmt and data
        fmt_end = 12 + 8 + struct.unpack("<I", raw[16:20])[0]
        chunk = b"LIST" + struct.pack("<I", 4) + b"INFO"
        raw = raw[:fmt_end] + chunk + raw[fmt_end:]
        raw = raw[:4] + struct.pack("<I", len(raw) - 8) + raw[8:]
    return raw


def naive_mfcc(y: np.ndarray, rate: int, n_mfcc: int = 40) -> np.ndarray:
    """Straightforward loops and a direct DFT, written apart from the job."""
    n_fft, hop, n_mels = 2048, 512, 128
    y = np.concatenate([np.zeros(n_fft // 2), y, np.zeros(n_fft // 2)])
    frames = 1 + (len(y) - n_fft) // hop
    win = np.array([0.5 - 0.5 * math.cos(2 * math.pi * i / n_fft) for i in range(n_fft)])
    k = np.arange(n_fft // 2 + 1)[:, None]
    t = np.arange(n_fft)[None, :]
    dft = np.exp(-2j * math.pi * k * t / n_fft)

    def to_mel(f):
        return 3 * f / 200 if f < 1000 else 15 + math.log(f / 1000) * 27 / math.log(6.4)

    def to_hz(m):
        return 200 * m / 3 if m < 15 else 1000 * math.exp((m - 15) * math.log(6.4) / 27)

    top = to_mel(rate / 2)
    pts = [to_hz(top * i / (n_mels + 1)) for i in range(n_mels + 2)]
    freqs = [rate / 2 * i / (n_fft // 2) for i in range(n_fft // 2 + 1)]
    bank = np.zeros((n_mels, len(freqs)))
    for m in range(n_mels):
        a, b, c = pts[m], pts[m + 1], pts[m + 2]
        for j, f in enumerate(freqs):
            w = min((f - a) / (b - a), (c - f) / (c - b))
            bank[m, j] = max(0.0, w) * 2 / (c - a)
    spec = np.zeros((n_mels, frames))
    for i in range(frames):
        seg = y[i * hop : i * hop + n_fft] * win
        spec[:, i] = bank @ (np.abs(dft @ seg) ** 2)
    db = 10 * np.log10(np.maximum(spec, 1e-10))
    db = np.maximum(db, db.max() - 80)
    out = np.zeros(n_mfcc)
    for q in range(n_mfcc):
        scale = math.sqrt(1 / n_mels) if q == 0 else math.sqrt(2 / n_mels)
        basis = np.array([math.cos(math.pi * q * (2 * n + 1) / (2 * n_mels)) for n in range(n_mels)])
        out[q] = scale * (basis @ db).mean()
    return out


def test_silence_gives_floor():
    v = mean_mfcc(np.zeros(22050), 22050)
    assert v[0] == pytest.approx(-100 * math.sqrt(128))
    assert np.allclose(v[1:], 0, atol=1e-9)


def test_double_amplitude_shifts_first_coefficient():
    rng = np.random.default_rng(7)
    noise = rng.uniform(-0.2, 0.2, 22050)
    a, b = mean_mfcc(noise, 22050), mean_mfcc(2 * noise, 22050)
    assert b[0] - a[0] == pytest.approx(20 * math.log10(2) * math.sqrt(128), rel=1e-6)
    assert np.allclose(a[1:], b[1:], atol=1e-6)


def test_matches_naive_implementation():
    rng = np.random.default_rng(3)
    t = np.arange(11025) / 22050
    y = 0.3 * np.sin(2 * math.pi * 440 * t) + 0.05 * rng.standard_normal(len(t))
    assert np.allclose(mean_mfcc(y, 22050), naive_mfcc(y, 22050), rtol=1e-7, atol=1e-6)


def test_resampled_tone_close_to_native():
    t44 = np.arange(44100) / 44100
    t22 = np.arange(22050) / 22050

    def tone(t):
        return 0.4 * np.sin(2 * math.pi * 1000 * t) + 0.2 * np.sin(2 * math.pi * 3000 * t)

    native = mean_mfcc(tone(t22), 22050)
    down = mean_mfcc(resample(tone(t44), 44100, 22050), 22050)
    assert np.linalg.norm(native - down) < 0.01 * np.linalg.norm(native)
    assert len(resample(np.zeros(16000), 16000, 22050)) == 22050


def test_decode_variants():
    x = np.sin(np.linspace(0, 100, 8000)) * 0.5
    mono, rate = decode_wav(wav_bytes(x, 8000))
    stereo, _ = decode_wav(wav_bytes(x, 8000, channels=2))
    eight, _ = decode_wav(wav_bytes(x, 8000, width=1))
    chunk, _ = decode_wav(wav_bytes(x, 8000, extra_chunk=True))
    assert rate == 8000 and len(mono) == 8000
    assert np.allclose(mono, stereo) and np.allclose(mono, chunk)
    assert np.allclose(mono, eight, atol=0.02)
    cut, _ = decode_wav(wav_bytes(x, 8000), duration=0.5)
    assert len(cut) == 4000


# Broken files below are made up for the test.
@pytest.mark.parametrize(
    "data",
    [b"", b"\x00" * 100, b"RIFF\x10\x00\x00\x00WAVEjunk", None],
    ids=["empty", "junk", "bad-header", "null"],
)
def test_bad_files_raise(data):
    with pytest.raises(DecodeError):
        clip_mfcc(data)


def test_header_without_samples_and_truncated():
    good = wav_bytes(np.zeros(1000), 22050)
    with pytest.raises(DecodeError):
        decode_wav(good[:44])
    y, _ = decode_wav(good[:44 + 501])  # cut mid-sample: whole samples only
    assert len(y) == 250


def test_job_reports_errors_and_keeps_going(spark):
    tone = wav_bytes(0.3 * np.sin(np.arange(22050) / 5.0), 22050)
    # A made-up upload folder: two good clips, junk, an empty file, a note.
    rows = [
        ("/up/day=1/a.wav", tone),
        ("/up/day=1/b.WAV", tone),
        ("/up/day=1/c.wav", b"not audio"),
        ("/up/day=1/d.wav", b""),
        ("/up/day=1/notes.txt", b"crew notes"),
    ]
    df = spark.createDataFrame(rows, "path string, content binary")
    out = {r.path: r for r in audio.extract_features(df).collect()}
    assert set(out) == {"/up/day=1/a.wav", "/up/day=1/b.WAV", "/up/day=1/c.wav", "/up/day=1/d.wav"}
    assert out["/up/day=1/a.wav"].error is None and len(out["/up/day=1/a.wav"].mfcc) == 40
    assert out["/up/day=1/b.WAV"].audio_filename == "b.WAV"
    assert out["/up/day=1/c.wav"].mfcc is None and out["/up/day=1/c.wav"].error
    assert out["/up/day=1/d.wav"].error


def test_damaged_chunk_lengths_give_rows_and_no_failure(spark):
    """Made-up damage: chunks that claim more bytes than the file has."""
    good = wav_bytes(0.2 * np.sin(np.arange(4000) / 5.0), 22050, extra_chunk=True)
    at = good.index(b"LIST") + 4
    damaged = [good[:at] + struct.pack("<I", n) + good[at + 4 :] for n in (2**31, 2**32 - 1, 100_000)]
    damaged += [good[:16] + struct.pack("<I", 2**30) + good[20:], good[:40], good[:13]]
    rows = [(f"/x/{k}.wav", content) for k, content in enumerate([good, *damaged])]
    files = spark.createDataFrame(rows, "path string, content binary")
    assert {r.path for r in audio.native_features(files).collect()} == {"/x/0.wav"}
    quality = {r.path: r.decodable for r in audio.audio_quality(files).collect()}
    assert quality == {path: path == "/x/0.wav" for path, _ in rows}
    assert sum(r.error is None for r in audio.extract_features(files).collect()) == 1


@pytest.mark.parametrize("rate", [8_000, 16_000, 44_100, 48_000, 96_000])
def test_resampled_wideband_clips_match_the_same_sound_at_the_target_rate(rate):
    rng = np.random.default_rng(4)
    band = 0.9 * min(rate, TARGET_RATE) / 2
    tones = list(zip(rng.uniform(30, band, 400), rng.uniform(0, 6.28, 400), rng.uniform(0.2, 1, 400) / 400))

    def sound(at):
        t = np.arange(int(1.5 * at)) / at
        return np.sin(np.pi * t / 1.5) * sum(a * np.sin(2 * np.pi * f * t + p) for f, p, a in tones)

    found, want = resample(sound(rate), rate, TARGET_RATE), sound(TARGET_RATE)
    assert abs(len(found) - len(want)) <= 1
    n = min(len(found), len(want))
    assert np.abs(found[:n] - want[:n]).max() < 1e-4 * np.abs(want).max()
    a, b = (mean_mfcc(y, TARGET_RATE) for y in (found, want))
    assert np.linalg.norm(a - b) <= 0.01 * np.linalg.norm(b)


def test_resampling_removes_what_the_target_rate_cannot_hold():
    t = np.arange(48_000) / 48_000
    hum, whistle = np.sin(2 * np.pi * 300 * t), np.sin(2 * np.pi * 12_000 * t)
    both, one = (resample(y, 48_000, TARGET_RATE) for y in (hum + whistle, hum))
    assert np.abs(both - one)[500:-500].max() < 1e-5
    assert len(resample(np.ones(1), 48_000, TARGET_RATE)) == 1

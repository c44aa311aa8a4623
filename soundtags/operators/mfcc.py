"""Per-clip signal helpers for the audio feature jobs: WAV decoding,
resampling and mean MFCCs, in NumPy.

These run inside Spark tasks on one clip at a time; the jobs that call them
(``soundtags.operators.audio``) decide partitioning and batching. The recipe
is the common one for speech and sound features (Davis and Mermelstein 1980,
with Slaney's mel filter bank):

1. decode integer PCM to floats in [-1, 1]; average the channels;
2. optionally keep the first ``duration`` seconds; resample band-limited;
3. pad ``n_fft // 2`` zeros at both ends; frames of ``n_fft`` samples every
   ``hop`` samples under a periodic Hann window; power spectrum;
4. mel filter bank: triangles evenly spaced on the Slaney mel scale from 0
   to half the rate, each scaled to unit area (2 / bandwidth in Hz);
5. ``10 * log10(max(x, 1e-10))``, floored at the clip's maximum minus 80 dB;
6. orthonormal DCT-II over the bands; keep ``n_mfcc``; mean over frames.
"""

from __future__ import annotations

import io
import math
import wave

import numpy as np

TARGET_RATE = 22050
N_MFCC = 40
N_FFT = 2048
HOP = 512
N_MELS = 128
TOP_DB = 80.0
AMIN = 1e-10
PASS_BAND = 0.913  # share of the lower band that resampling leaves untouched
STOP_DB = 125.0  # how far it takes down what lies beyond the band


class DecodeError(ValueError):
    """The bytes are not a usable integer-PCM WAV file."""


def read_pcm(data: bytes | None, duration: float | None = None) -> tuple[np.ndarray, int, int, int]:
    """(samples as float64 in [-1, 1) by frame and channel, sample rate, bytes of
    a sample, frames asked for or stated by the header).

    Accepts RIFF WAV with integer PCM of 8, 16, 24 or 32 bits and any channel
    count; extra chunks before the data are skipped. A data chunk cut short
    yields the whole frames present. ``duration`` keeps the first seconds.
    """
    if not data:
        raise DecodeError("empty file")
    if data[:4] != b"RIFF" or data[8:12] != b"WAVE":
        raise DecodeError("not a RIFF WAV file")
    try:
        with wave.open(io.BytesIO(data), "rb") as w:
            channels = w.getnchannels()
            width = w.getsampwidth()
            rate = w.getframerate()
            n = w.getnframes()
            if duration is not None:
                n = min(n, int(duration * rate))
            raw = w.readframes(n)
    except (wave.Error, EOFError, ValueError, RuntimeError) as e:  # the last for chunks longer than the file
        raise DecodeError(f"unreadable WAV header: {e}") from e
    if rate <= 0 or channels <= 0:
        raise DecodeError("invalid rate or channel count")
    frame = channels * width
    usable = len(raw) // frame * frame
    if usable == 0:
        raise DecodeError("no samples")
    raw = raw[:usable]
    if width == 1:
        x = (np.frombuffer(raw, dtype=np.uint8).astype(np.float64) - 128.0) / 128.0
    elif width == 2:
        x = np.frombuffer(raw, dtype="<i2").astype(np.float64) / 32768.0
    elif width == 3:
        b = np.frombuffer(raw, dtype=np.uint8).reshape(-1, 3).astype(np.int32)
        v = b[:, 0] | (b[:, 1] << 8) | (b[:, 2] << 16)
        v = np.where(v >= 1 << 23, v - (1 << 24), v)
        x = v.astype(np.float64) / float(1 << 23)
    elif width == 4:
        x = np.frombuffer(raw, dtype="<i4").astype(np.float64) / float(1 << 31)
    else:
        raise DecodeError(f"unsupported sample width {width}")
    return x.reshape(-1, channels), rate, width, n


def decode_wav(data: bytes | None, duration: float | None = None) -> tuple[np.ndarray, int]:
    """(mono samples as float64 in [-1, 1], sample rate) of a file that
    :func:`read_pcm` can read."""
    samples, rate, _, _ = read_pcm(data, duration)
    return samples.mean(axis=1), rate


def lowpass(cut: float) -> np.ndarray:
    """A Kaiser-windowed sinc around its middle tap. Frequencies pass up to
    ``PASS_BAND`` of ``cut``, a share of the band, and end at ``cut``."""
    half = int(np.ceil((STOP_DB - 7.95) / (4.57 * np.pi * cut * (1.0 - PASS_BAND))))
    middle = cut * (1.0 + PASS_BAND) / 2.0
    taps = middle * np.sinc(middle * np.arange(-half, half + 1)) * np.kaiser(2 * half + 1, 0.1102 * (STOP_DB - 8.7))
    return taps / taps.sum()


def resample(y: np.ndarray, rate_in: int, rate_out: int) -> np.ndarray:
    """Band-limited resampling by a windowed sinc, applied in the spectrum.

    The output has ``ceil(len(y) * rate_out / rate_in)`` samples; sample k lies
    at exactly ``k / rate_out`` seconds.
    """
    if rate_in == rate_out or len(y) == 0:
        return y
    common = math.gcd(rate_in, rate_out)
    up, down = rate_out // common, rate_in // common
    taps = lowpass(min(1.0, rate_out / rate_in))
    half = len(taps) // 2
    # Zeros behind the clip keep its end from reaching its start; whole blocks
    # of ``down`` samples become whole blocks of ``up``.
    blocks = -(-(len(y) + len(taps)) // down)
    n_in, n_out = blocks * down, blocks * up
    centred = np.zeros(n_in)
    centred[: half + 1], centred[-half:] = taps[half:], taps[:half]
    spec = np.fft.rfft(y, n_in) * np.fft.rfft(centred)
    out = np.zeros(n_out // 2 + 1, dtype=complex)
    keep = min(len(spec), len(out))
    out[:keep] = spec[:keep]
    return np.fft.irfft(out, n_out)[: -(-len(y) * up // down)] * (n_out / n_in)


def _hz_to_mel(f: np.ndarray) -> np.ndarray:
    f = np.asarray(f, dtype=np.float64)
    linear = 3.0 * f / 200.0
    log = 15.0 + np.log(np.maximum(f, 1e-12) / 1000.0) / (np.log(6.4) / 27.0)
    return np.where(f < 1000.0, linear, log)


def _mel_to_hz(m: np.ndarray) -> np.ndarray:
    m = np.asarray(m, dtype=np.float64)
    linear = 200.0 * m / 3.0
    log = 1000.0 * np.exp((np.log(6.4) / 27.0) * (m - 15.0))
    return np.where(m < 15.0, linear, log)


def mel_filters(rate: int, n_fft: int = N_FFT, n_mels: int = N_MELS) -> np.ndarray:
    """(n_mels, n_fft // 2 + 1) triangular filters, unit area in Hz."""
    fft_hz = np.linspace(0.0, rate / 2.0, n_fft // 2 + 1)
    edges = _mel_to_hz(np.linspace(_hz_to_mel(0.0), _hz_to_mel(rate / 2.0), n_mels + 2))
    lo, mid, hi = edges[:-2, None], edges[1:-1, None], edges[2:, None]
    rising = (fft_hz[None, :] - lo) / (mid - lo)
    falling = (hi - fft_hz[None, :]) / (hi - mid)
    tri = np.maximum(0.0, np.minimum(rising, falling))
    return tri * (2.0 / (edges[2:] - edges[:-2]))[:, None]


def dct_matrix(n_out: int = N_MFCC, n_in: int = N_MELS) -> np.ndarray:
    """Rows of the orthonormal DCT-II basis."""
    k = np.arange(n_out)[:, None]
    n = np.arange(n_in)[None, :]
    basis = np.cos(np.pi * k * (2 * n + 1) / (2.0 * n_in)) * np.sqrt(2.0 / n_in)
    basis[0, :] = np.sqrt(1.0 / n_in)
    return basis


def hann(n: int) -> np.ndarray:
    """The periodic Hann window."""
    return 0.5 - 0.5 * np.cos(2.0 * np.pi * np.arange(n) / n)


def mean_mfcc(y: np.ndarray, rate: int, n_mfcc: int = N_MFCC, cache: dict | None = None) -> np.ndarray:
    """Mean over frames of the MFCCs of mono samples ``y`` at ``rate``.

    ``cache`` keeps the window, filter banks and DCT basis between clips of
    one batch.
    """
    cache = {} if cache is None else cache
    pad = N_FFT // 2
    padded = np.pad(np.asarray(y, dtype=np.float64), (pad, pad))
    n_frames = 1 + (len(padded) - N_FFT) // HOP
    if "window" not in cache:
        cache["window"] = hann(N_FFT)
    if ("mel", int(rate)) not in cache:
        cache[("mel", int(rate))] = mel_filters(int(rate))
    if ("dct", n_mfcc) not in cache:
        cache[("dct", n_mfcc)] = dct_matrix(n_mfcc)
    window = cache["window"]
    filters = cache[("mel", int(rate))]
    mel = np.empty((N_MELS, n_frames))
    step = 256
    for start in range(0, n_frames, step):
        stop = min(n_frames, start + step)
        idx = np.arange(start, stop)[:, None] * HOP + np.arange(N_FFT)[None, :]
        power = np.abs(np.fft.rfft(padded[idx] * window, axis=1)) ** 2
        mel[:, start:stop] = filters @ power.T
    db = 10.0 * np.log10(np.maximum(mel, AMIN))
    db = np.maximum(db, db.max() - TOP_DB)
    return (cache[("dct", n_mfcc)] @ db).mean(axis=1)


def clip_mfcc(
    data: bytes | None,
    rate: int | None = TARGET_RATE,
    duration: float | None = None,
    n_mfcc: int = N_MFCC,
    cache: dict | None = None,
) -> np.ndarray:
    """Mean MFCCs of WAV bytes, resampled to ``rate`` (``None``: native)."""
    y, native = decode_wav(data, duration)
    if rate is not None and rate != native:
        y = resample(y, native, rate)
        native = rate
    return mean_mfcc(y, native, n_mfcc, cache)

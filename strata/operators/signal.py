"""Audio features: mel power spectrograms from decoded samples.

One row per track holds its decoded mono samples; ``mapInArrow`` computes the
short-time Fourier transform of each track with NumPy, so tracks are spread
over tasks. Samples are read where Arrow holds them and each spectrogram leaves
before the next is made, so a task holds one at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Slaney's mel scale: 3 mel per 200 Hz up to 1 kHz (15 mel), then 27 mel per factor of 6.4.


def hz_to_mel(hz) -> np.ndarray:
    hz = np.asarray(hz, dtype=float)
    return np.where(hz < 1000, hz * 3 / 200, 15 + 27 * np.log(np.maximum(hz, 1000) / 1000) / np.log(6.4))


def mel_to_hz(mel) -> np.ndarray:
    mel = np.asarray(mel, dtype=float)
    return np.where(mel < 15, mel * 200 / 3, 1000 * 6.4 ** ((mel - 15) / 27))


def mel_filterbank(rate: int, n_fft: int, n_mels: int) -> np.ndarray:
    """Triangles of area 1 whose corners are evenly spaced in mel: shape (n_mels, n_fft // 2 + 1)."""
    corners = mel_to_hz(np.linspace(0, hz_to_mel(rate / 2), n_mels + 2))
    frequencies = np.fft.rfftfreq(n_fft, 1 / rate)
    return np.array([np.interp(frequencies, corners[i:i + 3], [0, 2 / (corners[i + 2] - corners[i]), 0])
                     for i in range(n_mels)])


def mel_power_db(samples: np.ndarray, rate: int, n_fft: int = 2048, hop: int = 512, n_mels: int = 128,
                 top_db: float = 80.0) -> np.ndarray:
    """Mel power spectrogram in dB relative to its peak, shape (frames, n_mels)."""
    y = np.asarray(samples, dtype=np.float64)
    padded = np.pad(y, n_fft // 2)
    frames = 1 + (len(padded) - n_fft) // hop
    window = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(n_fft) / n_fft)
    fb = mel_filterbank(rate, n_fft, n_mels)
    out = np.empty((frames, n_mels))
    step = 2048
    for start in range(0, frames, step):
        idx = np.arange(start, min(frames, start + step))
        seg = np.lib.stride_tricks.sliding_window_view(padded, n_fft)[idx * hop] * window
        power = np.abs(np.fft.rfft(seg, axis=1)) ** 2
        out[idx] = power @ fb.T
    db = 10.0 * np.log10(np.maximum(out, 1e-10))
    db -= 10.0 * np.log10(max(float(out.max()), 1e-10))
    return np.maximum(db, -top_db)


def mel_features(decoded: DataFrame, key: str = "track_id", samples: str = "samples", rate: int = 22050,
                 n_fft: int = 2048, hop: int = 512, n_mels: int = 128) -> DataFrame:
    """(key, n_frames, n_mels, db) with db frame-major, in dB below each track's peak."""
    schema = T.StructType([T.StructField(key, T.LongType()), T.StructField("n_frames", T.IntegerType()),
                           T.StructField("n_mels", T.IntegerType()),
                           T.StructField("db", T.ArrayType(T.FloatType()))])

    def per_batch(batches):
        for batch in batches:
            for k, s in zip(batch.column(0), batch.column(1)):
                frames, db = None, None
                if s.is_valid and len(s.values):
                    power = mel_power_db(s.values.to_numpy(zero_copy_only=False), rate, n_fft, hop, n_mels)
                    frames, db = len(power), power.astype(np.float32).ravel()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k.as_py()], pa.int64()), pa.array([frames], pa.int32()), pa.array([n_mels], pa.int32()),
                     pa.array([db], pa.list_(pa.float32()))], names=[key, "n_frames", "n_mels", "db"])

    return decoded.select(F.col(key).cast("long").alias(key), samples).mapInArrow(per_batch, schema)

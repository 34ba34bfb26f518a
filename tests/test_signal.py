import numpy as np

from strata.operators.signal import hz_to_mel, mel_filterbank, mel_features, mel_to_hz
from strata.plans import music


def test_mel_scale_round_trips_and_filters_cover_the_spectrum():
    f = np.array([0.0, 440.0, 1000.0, 4000.0, 11025.0])
    assert np.allclose(mel_to_hz(hz_to_mel(f)), f)
    assert np.allclose(hz_to_mel([200, 1000, 6400]), [3, 15, 42])
    fb = mel_filterbank(22050, 2048, 128)
    assert fb.shape == (128, 1025)
    assert np.all(fb.max(axis=1) > 0)


def test_tone_peaks_in_its_band(spark):
    rate = 22050
    t = np.arange(rate * 2) / rate
    tone = (0.8 * np.sin(2 * np.pi * 1000.0 * t)).astype(np.float32)
    df = spark.createDataFrame([(1, tone.tolist()), (2, [])], "track_id long, samples array<float>")
    rows = {r["track_id"]: r for r in mel_features(df, rate=rate).collect()}
    r = rows[1]
    assert r["n_frames"] == 1 + len(tone) // 512 and r["n_mels"] == 128
    db = np.array(r["db"]).reshape(r["n_frames"], 128)
    assert db.max() == 0.0 and db.min() >= -80.0
    centres = mel_to_hz(np.linspace(hz_to_mel(0.0), hz_to_mel(rate / 2), 130))[1:-1]
    peak_band = int(np.argmax(db[r["n_frames"] // 2]))
    assert abs(centres[peak_band] - 1000.0) < 60.0
    assert rows[2]["db"] is None


def test_mel_features_peaks_at_zero_db(spark, tiny):
    clips = {r["track_id"]: r["samples"] for r in spark.read.parquet(f"{tiny}/audio.parquet").collect()}
    rows = music.mel_features(spark, tiny).collect()
    assert rows and all(r["n_mels"] == 128 for r in rows)
    assert {r["track_id"] for r in rows} == set(clips) and any(r["db"] for r in rows)
    for r in rows:
        if not clips[r["track_id"]]:
            assert r["n_frames"] is None and r["db"] is None
            continue
        assert r["n_frames"] == 1 + len(clips[r["track_id"]]) // 512
        assert len(r["db"]) == r["n_frames"] * 128
        assert max(r["db"]) == 0.0 and min(r["db"]) >= -80.0

"""Music catalogue: typed tracks, genre-tree lookups, the genre-classification set,
co-occurrence counts and spectrogram preparation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.glm import FoldGram
from strata.operators.signal import mel_features as mel_from_samples
from strata.sources import sinks
from strata.sources.tables import read_table
from strata.session import job_dir

GENRE_LIST = r"^\[\s*(-?[0-9]+(\s*,\s*-?[0-9]+)*)?\s*\]$"
FRAMES = 640
AUDIO_RATE = 22050  # samples a second of the decoded clips


def parse_genre_list(text: Column) -> Column:
    """Genre ids of list text such as '[21, 811]' in listed order; NULL when malformed."""
    ids = F.transform(F.regexp_extract_all(text, F.lit(r"-?[0-9]+"), 0), lambda s: s.try_cast("int"))
    return F.when(text.rlike(GENRE_LIST), ids)


def typed_tracks(tracks: DataFrame) -> DataFrame:
    return tracks.select(
        "track_id", parse_genre_list(F.col("genres")).alias("genre_ids"), "genres",
        F.nullif(F.trim("genre_top"), F.lit("")).alias("genre_top"), F.col("genre_top").alias("listed_top"),
        "split", "subset", F.nullif(F.col("duration"), F.lit(0)).alias("duration"))


def track_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalogue with parsed genre lists; rows whose list does not parse go to quarantine."""
    tracks = read_table(spark, data_dir, "tracks")
    typed = typed_tracks(tracks)
    good = typed.where(F.col("genre_ids").isNotNull()).select(
        "track_id", "genre_ids", F.size("genre_ids").alias("n_genres"), "genre_top", "split", "subset",
        "duration")
    bad = typed.where(F.col("genre_ids").isNull()).select("track_id", F.col("genres").alias("raw_genres"))
    key = sinks.fingerprint(tracks, job="track_ingest")
    root = job_dir(spark, "track_ingest")
    sinks.publish(bad, f"{root}/quarantine", key)
    sinks.publish(good, f"{root}/tracks", key)
    return sinks.read_committed(spark, f"{root}/tracks", key).select(
        "track_id", "genre_ids", "n_genres", "genre_top", "split", "subset", "duration")


TRACK_INGEST_SQL = r"""
WITH t AS (SELECT *, CASE WHEN regexp_full_match(genres, '\[\s*(-?[0-9]+(\s*,\s*-?[0-9]+)*)?\s*\]')
                  THEN list_transform(regexp_extract_all(genres, '-?[0-9]+'), lambda x: CAST(x AS INTEGER)) END AS ids
           FROM tracks)
SELECT track_id, ids AS genre_ids, CAST(len(ids) AS INTEGER) AS n_genres, nullif(trim(genre_top), '') AS genre_top,
  split, subset, nullif(duration, 0) AS duration
FROM t WHERE ids IS NOT NULL
"""


def _roots(genres: DataFrame) -> DataFrame:
    return genres.where(F.col("parent") == 0).select(F.col("genre_id").alias("top_id"),
                                                     F.col("title").alias("_title"))


def lookup_from(tracks: DataFrame, genres: DataFrame) -> DataFrame:
    typed = typed_tracks(tracks)
    roots = _roots(genres)
    levels = genres.select(F.col("genre_id").alias("first_genre_id"), F.col("top_level").alias("first_top_id"))
    out = (typed.withColumn("first_genre_id", F.try_element_at("genre_ids", F.lit(1)))
           .join(roots, typed.listed_top == roots._title, "left")
           .join(levels, "first_genre_id", "left"))
    return out.select("track_id", "top_id", "first_genre_id", "first_top_id", "split", "subset")


def track_genre_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level ids of each track's top genre title and of its first listed genre."""
    out = lookup_from(read_table(spark, data_dir, "tracks"), read_table(spark, data_dir, "genres"))
    return out.select("track_id", "top_id", "first_genre_id", "first_top_id")


TRACK_GENRE_LOOKUP_SQL = r"""
WITH t AS (SELECT track_id, nullif(trim(genre_top), '') AS genre_top,
             CASE WHEN regexp_full_match(genres, '\[\s*(-?[0-9]+(\s*,\s*-?[0-9]+)*)?\s*\]')
                  THEN list_transform(regexp_extract_all(genres, '-?[0-9]+'), lambda x: CAST(x AS INTEGER)) END AS ids
           FROM tracks)
SELECT t.track_id, r.genre_id AS top_id, t.ids[1] AS first_genre_id, g.top_level AS first_top_id
FROM t LEFT JOIN genres r ON r.parent = 0 AND r.title = t.genre_top
LEFT JOIN genres g ON g.genre_id = t.ids[1]
"""


def track_genre_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot indicators of the top-level genres reached by each track's listed ids."""
    tracks = typed_tracks(read_table(spark, data_dir, "tracks"))
    genres = read_table(spark, data_dir, "genres")
    pairs = tracks.select("track_id", F.explode_outer("genre_ids").alias("genre_id"))
    reached = (pairs.join(genres.select("genre_id", "top_level"), "genre_id")
               .select("track_id", F.col("top_level").alias("top_id")).distinct()
               .withColumn("has_genre", F.lit(1)))
    # the genre tree is a small, fixed dimension: every track gets each root
    root_ids = genres.where(F.col("parent") == 0).select(F.sort_array(F.collect_list("genre_id"))).scalar()
    grid = tracks.select("track_id", F.explode(root_ids).alias("top_id"))
    return (grid.join(reached, ["track_id", "top_id"], "left").fillna(0, ["has_genre"])
            .select("track_id", "top_id", F.col("has_genre").cast("int")))


TRACK_GENRE_INDICATORS_SQL = r"""
WITH t AS (SELECT track_id, CASE WHEN regexp_full_match(genres, '\[\s*(-?[0-9]+(\s*,\s*-?[0-9]+)*)?\s*\]')
                  THEN list_transform(regexp_extract_all(genres, '-?[0-9]+'), lambda x: CAST(x AS INTEGER)) END AS ids FROM tracks),
e AS (SELECT DISTINCT t.track_id, g.top_level FROM t, unnest(t.ids) AS u(gid) JOIN genres g ON g.genre_id = u.gid),
r AS (SELECT genre_id AS top_id FROM genres WHERE parent = 0)
SELECT t.track_id, r.top_id,
  CAST(CASE WHEN e.track_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS has_genre
FROM t CROSS JOIN r LEFT JOIN e ON e.track_id = t.track_id AND e.top_level = r.top_id
"""


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks per split and top genre, with shares and ranks within the split."""
    tracks = read_table(spark, data_dir, "tracks")
    counts = tracks.groupBy("split", "genre_top").agg(F.count(F.lit(1)).alias("tracks"))
    # one row per split and genre title: an aggregated table
    per_split = Window.partitionBy("split")
    ranked = Window.partitionBy("split").orderBy(F.col("tracks").desc(), F.col("genre_top").asc_nulls_last())
    return counts.select("split", "genre_top", "tracks",
                         (F.col("tracks") / F.sum("tracks").over(per_split)).alias("share"),
                         F.row_number().over(ranked).alias("rank"))


GENRE_COUNTS_SQL = """
SELECT split, genre_top, count(*) AS tracks,
  count(*) / sum(count(*)) OVER (PARTITION BY split) AS share,
  CAST(row_number() OVER (PARTITION BY split ORDER BY count(*) DESC, genre_top ASC NULLS LAST) AS INTEGER) AS rank
FROM tracks GROUP BY split, genre_top
"""


def genre_cooccurrence(spark: SparkSession, data_dir: str, top_n: int = 50) -> DataFrame:
    """Tracks listing each ordered pair of the 50 most listed genre ids together."""
    tracks = typed_tracks(read_table(spark, data_dir, "tracks"))
    ids = tracks.select("track_id", F.array_distinct("genre_ids").alias("ids")).where(F.col("ids").isNotNull())
    per_id = ids.select(F.explode("ids").alias("g")).groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    chosen = per_id.orderBy(F.col("n").desc(), F.col("g").asc()).limit(top_n)
    chosen_ids = chosen.select(F.collect_list("g")).scalar()
    kept = ids.select(F.array_intersect("ids", chosen_ids).alias("ids")).where(F.size("ids") > 0)
    pairs = kept.select(F.explode("ids").alias("genre_a"), "ids").select(
        "genre_a", F.explode("ids").alias("genre_b"))
    out = pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("tracks"))
    return out.select(F.col("genre_a").cast("int"), F.col("genre_b").cast("int"), "tracks",
                      F.log("tracks").alias("log_tracks"))


GENRE_COOCCURRENCE_SQL = r"""
WITH t AS (SELECT track_id, list_distinct(CASE WHEN regexp_full_match(genres, '\[\s*(-?[0-9]+(\s*,\s*-?[0-9]+)*)?\s*\]')
                  THEN list_transform(regexp_extract_all(genres, '-?[0-9]+'), lambda x: CAST(x AS INTEGER)) END) AS ids FROM tracks),
e AS (SELECT track_id, unnest(ids) AS g FROM t WHERE ids IS NOT NULL),
top AS (SELECT g FROM e GROUP BY g ORDER BY count(*) DESC, g LIMIT 50),
k AS (SELECT e.track_id, e.g FROM e JOIN top ON e.g = top.g)
SELECT a.g AS genre_a, b.g AS genre_b, count(*) AS tracks, ln(count(*)) AS log_tracks
FROM k a JOIN k b ON a.track_id = b.track_id GROUP BY 1, 2
"""


def modelling_set(tracks: DataFrame, features: DataFrame, genres: DataFrame, subset: str = "small") -> DataFrame:
    feats = features.select("track_id", "mfcc_mean", "chroma_mean", "spectral_centroid_mean", "zcr_mean").distinct()
    vec = F.concat(F.transform("mfcc_mean", lambda v: v.cast("double")),
                   F.transform("chroma_mean", lambda v: v.cast("double")),
                   F.array(F.col("spectral_centroid_mean").cast("double"), F.col("zcr_mean").cast("double")))
    looked = lookup_from(tracks, genres).where((F.col("subset") == subset) & F.col("top_id").isNotNull())
    # both sides grow with the catalogue: a broadcast would take one of them through the driver
    kept = looked.join(feats.select("track_id", vec.alias("features")).hint("merge"), "track_id")
    classes = kept.select(F.sort_array(F.collect_set("top_id"))).scalar()
    return kept.select("track_id", "split", "top_id",
                       (F.array_position(classes, F.col("top_id")) - 1).cast("int").alias("label"),
                       "features")


def track_dataset(spark: SparkSession, data_dir: str, subset: str = "small") -> DataFrame:
    """The genre-classification set for one subset, written partitioned by split."""
    tracks = read_table(spark, data_dir, "tracks")
    data = modelling_set(tracks, read_table(spark, data_dir, "track_features"),
                         read_table(spark, data_dir, "genres"), subset)
    key = sinks.fingerprint(tracks, read_table(spark, data_dir, "track_features"),
                            read_table(spark, data_dir, "genres"), job="track_dataset", subset=subset)
    root = job_dir(spark, "track_dataset")
    sinks.publish(data, f"{root}/dataset", key, partition_by=["split"])
    return sinks.read_committed(spark, f"{root}/dataset", key).select(
        "track_id", "split", "top_id", "label", "features")


def _cropped(spark: SparkSession, data_dir: str):
    spec = read_table(spark, data_dir, "spectrograms")
    reason = (F.when(F.col("db").isNull() | F.col("n_frames").isNull(), "decode_failed")
              .when(F.size("db") != F.col("n_frames") * F.col("n_mels"), "malformed")
              .when(F.col("n_frames") < FRAMES, "too_short"))
    tagged = spec.withColumn("reason", reason)
    rejects = tagged.where(F.col("reason").isNotNull()).select("track_id", "n_frames", "reason")
    kept = tagged.where(F.col("reason").isNull()).select(
        "track_id", F.slice("db", 1, F.col("n_mels") * FRAMES).alias("values"))
    return spec, kept, rejects


def spectrogram_fixed_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spectrograms cropped to 640 frames; short, malformed and failed tracks are rejected."""
    spec, kept, rejects = _cropped(spark, data_dir)
    key = sinks.fingerprint(spec, job="spectrogram_fixed_length")
    root = job_dir(spark, "spectrogram_fixed_length")
    sinks.publish(rejects, f"{root}/rejects", key)
    sinks.publish(kept, f"{root}/cropped", key)
    return sinks.read_committed(spark, f"{root}/cropped", key).select("track_id", "values")


SPECTROGRAM_FIXED_LENGTH_SQL = """
SELECT track_id, db[1:n_mels * 640] AS values FROM spectrograms
WHERE db IS NOT NULL AND n_frames IS NOT NULL AND len(db) = n_frames * n_mels AND n_frames >= 640
"""


def spectrogram_log_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cropped decibel spectrograms as natural-log power: v x ln(10) / 10."""
    _spec, kept, _rejects = _cropped(spark, data_dir)
    factor = float(np.log(10.0) / 10.0)
    return kept.select("track_id", F.transform("values", lambda v: v.cast("double") * factor).alias("log_power"))


SPECTROGRAM_LOG_POWER_SQL = """
SELECT track_id, list_transform(db[1:n_mels * 640], lambda v: CAST(v AS DOUBLE) * (ln(10) / 10)) AS log_power
FROM spectrograms
WHERE db IS NOT NULL AND n_frames IS NOT NULL AND len(db) = n_frames * n_mels AND n_frames >= 640
"""


def mel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mel spectrogram of each clip of ``audio``; clips without samples have null ``n_frames`` and ``db``."""
    return mel_from_samples(read_table(spark, data_dir, "audio"), rate=AUDIO_RATE)


def genre_pca(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Variance explained by the leading principal components of the audio features."""
    data = modelling_set(read_table(spark, data_dir, "tracks"), read_table(spark, data_dir, "track_features"),
                         read_table(spark, data_dir, "genres"))
    width = 34
    cols = [F.col("features")[i].alias(f"f{i}") for i in range(width)]
    wide = data.select("track_id", *cols, F.lit(0.0).alias("_y")).persist()
    names = [f"f{i}" for i in range(width)]
    gram = FoldGram.compute(wide, names, "_y", None)
    xtx, _xty, _yty, n = gram.total()
    mean = gram.sx[0] / n
    cov = (xtx - n * np.outer(mean, mean)) / (n - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    total = float(vals.sum())
    coords = [sum((F.col(nm) - float(mean[i])) * float(vecs[i, j]) for i, nm in enumerate(names)).alias(f"pc{j + 1}")
              for j in range(k)]
    key = sinks.fingerprint(*(read_table(spark, data_dir, t) for t in ("tracks", "track_features", "genres")),
                            job="genre_pca", k=k)
    sinks.publish(wide.select("track_id", *coords), f"{job_dir(spark, 'genre_pca')}/coordinates", key)
    rows = [(j + 1, float(vals[j]), float(vals[j] / total)) for j in range(k)]
    return spark.createDataFrame(rows, "component int, explained_variance double, explained_ratio double")


def track_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks whose genre list text does not parse, with the raw text."""
    track_ingest(spark, data_dir)
    key = sinks.fingerprint(read_table(spark, data_dir, "tracks"), job="track_ingest")
    return sinks.read_committed(spark, f"{job_dir(spark, 'track_ingest')}/quarantine", key).select(
        "track_id", "raw_genres")


def spectrogram_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spectrograms left out of the cropped table, with the reason."""
    spectrogram_fixed_length(spark, data_dir)
    key = sinks.fingerprint(read_table(spark, data_dir, "spectrograms"), job="spectrogram_fixed_length")
    return sinks.read_committed(spark, f"{job_dir(spark, 'spectrogram_fixed_length')}/rejects", key).select(
        "track_id", "n_frames", "reason")

"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

A sketch has a fixed number of coordinates. In each round every shingle is hashed to
one coordinate, which keeps its smallest value; later rounds only matter for
coordinates that are still empty, and a last series of rounds addresses each
coordinate in turn, so all of them fill. Two sketches agree in about as many
coordinates as their sets' similarity says. Documents that agree in a whole band of
coordinates share a bucket and may be linked; links are confirmed on full sets.

Buckets are never expanded into pairs. Their members are first compared with one of
them, linked members become components, and only what still lies in different
components of one bucket is compared further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import unused
from strata.operators.clustering import connected_components
from strata.session import stored
from strata.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPACE = r"[\x20\x09-\x0D]+"
BANDS, ROWS = 40, 6  # two documents of similarity 0.8 share no bucket once in 190,000 times
SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
EMPTY = np.uint64(2**64 - 1)
BATCH_SHINGLES = 1 << 20


def _mixed(x: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each value."""
    x = (x ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(29))


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes of all runs of ``width`` words; fewer words are one run."""
    if not len(words):
        return np.zeros(0, np.uint64)
    width = min(width, len(words))
    run = words[:len(words) - width + 1]
    for i in range(1, width):
        run = _mixed(run, width) + words[i:len(words) - width + 1 + i]
    return np.unique(run)


def sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """The sketch of each non-empty set, one row of ``size`` coordinates."""
    result = np.full((len(sets), size), EMPTY)
    flat = result.reshape(-1)
    element = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * size):
        if not len(element):
            break
        value = _mixed(element, turn + 1)
        place = (value >> np.uint64(32)) % np.uint64(size) if turn < size else np.full(len(element), turn - size, np.uint64)
        ranked = np.uint64(turn << 32) | (value & np.uint64(0xFFFFFFFF))
        np.minimum.at(flat, owner * size + place.astype(np.int64), ranked)
        open_sets = np.unique(owner)
        full = np.ones(len(sets), bool)
        full[open_sets] = (result[open_sets] != EMPTY).all(1)
        left = ~full[owner]
        element, owner = element[left], owner[left]
    return result


def _word_hashes(text: Column) -> Column:
    words = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SPACE)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _sketched(docs: DataFrame, width: int) -> DataFrame:
    """(id, n_shingles, low, high, bands) from (id, words); low and high identify the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            values, ends = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
            start = 0
            while start < len(lists):
                stop = max(start + 1, int(np.searchsorted(ends, ends[start] + BATCH_SHINGLES)) - 1)
                sets = [shingle_set(values[ends[i]:ends[i + 1]], width) for i in range(start, stop)]
                rows = sketches(sets, BANDS * ROWS).reshape(len(sets), BANDS, ROWS)
                bands = np.zeros((len(sets), BANDS), np.uint64)
                for r in range(ROWS):
                    bands = _mixed(bands + rows[:, :, r], r)
                low = [np.sum(_mixed(s, 1)) for s in sets]
                high = [np.sum(_mixed(s, 2)) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, stop - start), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array(low, np.uint64).view(np.int64)), pa.array(np.array(high, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.reshape(-1).view(np.int64)),
                ], names=["id", "n_shingles", "low", "high", "bands"])
                start = stop

    return docs.mapInArrow(run, "id long, n_shingles long, low long, high long, bands array<long>")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """(id, shingles) from (id, words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            values, ends = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
            sets = [shingle_set(values[a:b], width).view(np.int64) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (src, dst) pairs whose full sets are similar enough."""
    both = (stored(pairs).join(sets.select(F.col("id").alias("src"), F.col("shingles").alias("a")), "src")
            .join(sets.select(F.col("id").alias("dst"), F.col("shingles").alias("b")), "dst"))
    common = F.size(F.array_intersect("a", "b"))
    return both.where(common * 100 >= (F.size("a") + F.size("b") - common) * percent).select("src", "dst")


def _merged(placed: DataFrame, links: DataFrame) -> DataFrame:
    """``placed`` (id, component) after ``links`` (src, dst) between ids have joined components.

    Only components that a link leaves take part, so later calls work on small graphs.
    """
    source = placed.select(F.col("id").alias("src"), F.col("component").alias("a"))
    target = placed.select(F.col("id").alias("dst"), F.col("component").alias("b"))
    between = stored(links.join(source, "src").join(target, "dst").where("a <> b").select("a", "b").distinct())
    edges = between.toDF("src", "dst").unionAll(between.select("b", "a"))
    joined = connected_components(edges.select(F.col("src").alias("vec_id")).distinct(), edges)
    return stored(placed.join(joined.toDF("component", "top"), "component", "left")
                  .select("id", F.coalesce("top", "component").alias("component")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS,
                    percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(id, n_shingles, component_id, kept), one row per input row.

    Documents whose sets of ``width``-word shingles have ``percent`` of their union in
    common are linked; ``component_id`` is the smallest id that links lead to. Texts
    without words are linked with nothing. Rows with a null id join the component of
    their equals but are never the one kept. Rows that repeat an id count as one
    document if their texts are equal, and are otherwise linked through that id.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    words = _word_hashes(F.col("text")).alias("words")
    sketched = stored(_sketched(source.select("id", words), width))
    rows = sketched.select("id", "n_shingles", "low", "high")
    # Equal sets are one class, represented by its smallest id.
    classes = (sketched.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())
               .groupBy("low", "high").agg(F.min("id").alias("id")))
    leaders = sketched.join(classes, ["low", "high", "id"], "left_semi")
    entries = leaders.select("id", F.posexplode("bands").alias("band", "value")).select(
        "id", F.xxhash64("band", "value").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    members = stored(entries.join(shared.select("bucket", "first"), "bucket"))
    involved = stored(members.select("id").distinct())
    sets = stored(_sets(source.join(involved, "id", "left_semi").select("id", words), width).dropDuplicates(["id"]))

    # First with the smallest member of all its buckets, then one member of each component
    # with a member of the bucket's largest component, then whatever may still be linked.
    pairs = members.groupBy("id").agg(F.min("first").alias("dst")).where("id <> dst").select(F.col("id").alias("src"), "dst")
    placed = _merged(involved.select("id", F.col("id").alias("component")), _confirmed(pairs, sets, percent))
    for candidates in (_between_components, lambda m: _by_rare_shingles(m, sets, percent)):
        undecided = stored(_open_members(members.join(placed, "id")))
        placed = _merged(placed, _confirmed(candidates(undecided), sets, percent))

    reached = classes.join(placed, "id", "left").select("low", "high", F.coalesce("component", "id").alias("component"))
    found = rows.join(stored(reached), ["low", "high"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return found.select("id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))


def _open_members(placed: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one component."""
    spread = placed.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    return placed.join(spread.select("bucket"), "bucket").select("bucket", "id", "component")


def _between_components(placed: DataFrame) -> DataFrame:
    """Per bucket: a member of each component beside one of the largest component."""
    one = placed.groupBy("bucket", "component").agg(
        F.min_by("id", F.xxhash64("id", "bucket")).alias("src"), F.count(F.lit(1)).alias("held"))
    hub = one.groupBy("bucket").agg(F.max_by(F.struct(F.col("src").alias("dst"), "component"), F.struct("held", "src")).alias("hub"))
    return (one.join(hub, "bucket").where(F.col("component") != F.col("hub.component"))
            .select("src", "hub.dst").distinct())


def _by_rare_shingles(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of different components that can be similar enough.

    If two sets of a and b shingles need c in common, then in any fixed order of all
    shingles the first a - c + 1 of one and the first b - c + 1 of the other meet. The
    order here puts last what the members of some one component share: in a large
    group of near copies a set then starts with its own edits, and a copy that is too
    far from the others has too many of them to meet any.
    """
    owned = placed.select("id", "component").distinct().join(sets, "id")
    each = owned.select("id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    held = (each.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("members"))
            .groupBy("shingle").agg(F.max("members").alias("weight"), F.count(F.lit(1)).alias("components"))
            .where("components > 1"))
    ordered = F.array_sort(F.collect_list(F.struct(F.coalesce("weight", F.lit(0)), F.col("shingle"), F.col("components"))))
    longest = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    rare = stored(
        each.join(held, "shingle", "left").groupBy("id", "component", "n").agg(ordered.alias("ordered"))
        .select("id", "component", "n", F.posexplode(F.slice("ordered", F.lit(1), longest.cast("int"))).alias("place", "s"))
        .where("s.components is not null").select("id", "component", "n", "place", "s.shingle"))
    other = rare.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("id", "component", "n", "place")])
    common = F.ceil((F.col("n") + F.col("other_n")) * percent / (100 + percent))
    may_link = (F.col("place") <= F.col("n") - common) & (F.col("other_place") <= F.col("other_n") - common)
    return (rare.join(other, "shingle").where((F.col("component") < F.col("other_component")) & may_link)
            .select(F.col("id").alias("src"), F.col("other_id").alias("dst")).distinct())


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """``docs`` without near duplicates: of each component the row with the smallest id stays.

    Rows with a null id stay, as nothing can name them; so do rows that repeat a kept id.
    """
    found = near_duplicates(docs, id_col, text, **settings)
    name = unused(docs, "dropped")
    dropped = found.where(~F.col("kept") & F.col("id").isNotNull()).select(F.col("id").alias(name)).distinct()
    return docs.join(dropped, F.col(id_col) == F.col(name), "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by their two-word shingles."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), width=2)
    return found.withColumnRenamed("id", "doc_id")

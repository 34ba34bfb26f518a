"""Deletes the passages that an earlier document holds.

A passage counts as shared when ``min_words`` words in a row are the same, wherever
its lines break. Every run of that many words belongs to the first document that
holds it, and goes from all later ones, so neither the order of passages nor how
often a document repeats them matters.

Comparing all runs would move the corpus many times over. Each run therefore has an
anchor: of the runs of half its length inside it, the one with the smallest hash.
Equal runs have equal anchors, neighbouring runs mostly share theirs, and only runs
whose anchor stands in two different texts are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import unused
from strata.operators.ordering import global_positions
from strata.session import materialize, stored
from strata.sources.tables import read_table

MIN_WORDS = 40
SPACE = " \t\n\x0b\f\r"
WORD = re.compile(f"[^{SPACE}]+")
BASE = 0x9E3779B97F4A7C15
PART_WORDS = 100_000
IS_SPACE = np.isin(np.arange(256), list(SPACE.encode()))
DELETED = "array<struct<start:int,end:int>>"


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


POWERS, INVERSE = _powers(BASE, 1 << 14), _powers(pow(BASE, -1, 1 << 64), 1 << 14)


def slice_hashes(values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hash of ``values[start:end]`` for every start and end, as a polynomial modulo 2^64."""
    count = len(values) + 1
    short = count <= len(POWERS)
    powers = POWERS[:count] if short else _powers(BASE, count)
    inverse = INVERSE[:count] if short else _powers(pow(BASE, -1, 1 << 64), count)
    sums = np.zeros(count, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverse[starts]


def word_hashes(text: bytes) -> np.ndarray:
    """Hash of every word of a UTF-8 text, in order."""
    data = np.frombuffer(text, np.uint8)
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    parts = [np.empty(0, np.uint64)]
    for i in range(0, len(starts), PART_WORDS):
        first, last = starts[i:i + PART_WORDS], ends[i:i + PART_WORDS]
        values = data[first[0]:last[-1]].astype(np.uint64) + np.uint64(1)
        parts.append(slice_hashes(values, first - first[0], last - first[0]))
    hashes = np.concatenate(parts)
    hashes ^= hashes >> np.uint64(32)  # so that sums of words do not carry over to runs
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words."""
    count = max(len(words) - size + 1, 0)
    return slice_hashes(words, slice(0, count), slice(size, size + count))


def run_anchors(words: np.ndarray, size: int) -> np.ndarray:
    """Anchor of every run of ``size`` words."""
    part = max(size // 2, 1)
    least, width, span = run_hashes(words, part), size - part + 1, 1
    while span < width:  # least[i] is the smallest of span hashes from i on
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least


def repeated_spans(text: str, starts: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Character spans to delete, given the first words of the repeated runs.

    Of the white space on both sides of a deleted passage one stays, a line break if there is one.
    """
    places = [m.span() for m in WORD.finditer(text)]
    change = np.zeros(len(places) + 1, int)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change) > 0]).astype(int)))
    spans = []
    for first, after in zip(edges[::2], edges[1::2]):
        begin, end = places[first][0], places[after - 1][1]
        before = places[first - 1][1] if first else 0
        behind = places[after][0] if after < len(places) else len(text)
        if first and (after == len(places) or ("\n" in text[end:behind] and "\n" not in text[before:begin])):
            spans.append((before, end if after < len(places) else behind))
        else:
            spans.append((begin if first else 0, behind))
    return spans


def _row_key(id_col: str, text: str) -> Column:
    return F.struct(F.col(id_col).cast("long").alias("id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("version"))


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(row, starts): first words of the runs that an earlier document holds, for each row that has any.

    Documents are ordered by id; ``row`` is the id with a hash of the text. Rows with
    a null id take no part. Of rows that repeat an id, the text with the smallest hash
    comes first.
    """
    @F.pandas_udf("size int, anchors array<long>")
    def anchors_of(body: pd.Series) -> pd.DataFrame:
        found = [(len(w), np.unique(run_anchors(w, min_words)).view(np.int64)) for w in map(word_hashes, body)]
        return pd.DataFrame(found, columns=["size", "anchors"])

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for place, body, anchors in zip(batch["place"], batch["body"], batch["anchors"]):
                words = word_hashes(body)
                at = np.flatnonzero(np.isin(run_anchors(words, min_words), anchors.astype(np.uint64)))
                yield pd.DataFrame({"place": place, "at": at.astype(np.int32), "run": run_hashes(words, min_words)[at].view(np.int64)})

    rows = docs.where(F.col(id_col).isNotNull() & F.col(text).isNotNull()).select(_row_key(id_col, text).alias("row"), F.col(text).cast("binary").alias("body"))
    texts = materialize(rows.select("row", anchors_of("body").alias("found")).where(F.col("found.size") >= min_words).select("row.*", "found.*"))

    # Copies of a whole text need no comparison: only its first row does.
    firsts = global_positions(texts.groupBy("version").agg(F.min("id").alias("id")), ["id", "version"], "place")
    copies = texts.join(firsts.select("version", F.col("id").alias("first")), "version").where("id > first").select(
        F.struct("id", "version").alias("row"), F.sequence(F.lit(0), F.col("size") - min_words).alias("starts"))

    anchors = texts.select("version", F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.min("version").alias("one"), F.max("version").alias("other")).where("one <> other")
    # Stored, as Spark splits a skewed join only between plain inputs.
    wanted = anchors.join(materialize(shared.select("anchor")), "anchor").groupBy("version").agg(F.collect_set("anchor").alias("anchors"))
    wanted = wanted.join(firsts, "version").select(F.struct("id", "version").alias("row"), "place", "anchors")
    runs = stored(rows.join(wanted, "row").select("place", "body", "anchors")
                  .mapInPandas(compared, "place long, at int, run long"))

    owners = runs.groupBy("run").agg(F.min("place").alias("owner"), F.max("place").alias("last")).where("owner < last")
    later = runs.join(materialize(owners.select("run", "owner")), "run").where("place > owner").groupBy("place").agg(F.collect_set("at").alias("starts"))
    return later.join(firsts, "place").select(F.struct("id", "version").alias("row"), "starts").unionByName(copies.dropDuplicates(["row"]))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                    report: bool = False, drop_emptied: bool = False) -> DataFrame:
    """``docs`` with repeated passages deleted from all but the first document that holds them.

    All rows and columns stay, and null texts stay null. A document that repeats
    others entirely is left empty, or goes with ``drop_emptied``. ``report`` adds the
    array column ``deleted_spans``: start and end of what was deleted, in characters.
    """
    @F.pandas_udf(f"text string, spans {DELETED}")
    def cut(body: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rest, deleted = [], []
        for whole, firsts in zip(body, starts):
            spans = [] if firsts is None else repeated_spans(whole, firsts, min_words)
            kept = zip([0, *(end for _, end in spans)], [*(start for start, _ in spans), None])
            rest.append("".join(whole[a:b] for a, b in kept) if spans else None)
            deleted.append([{"start": start, "end": end} for start, end in spans])
        return pd.DataFrame({"text": rest, "spans": deleted})

    row, starts, rest = (unused(docs, name) for name in ("row", "starts", "rest"))
    found = repeated_runs(docs, id_col, text, min_words).select(F.col("row").alias(row), F.col("starts").alias(starts))
    joined = docs.withColumn(row, _row_key(id_col, text)).join(found, row, "left")
    joined = joined.withColumn(rest, cut(F.when(F.col(starts).isNotNull(), F.col(text)), F.col(starts)))
    joined = joined.withColumn(text, F.when(F.col(starts).isNull(), F.col(text)).otherwise(F.col(f"{rest}.text")))
    if drop_emptied:
        joined = joined.where(F.col(starts).isNull() | F.col(text).rlike(r"\S"))
    return joined.select(*docs.columns, *([F.col(f"{rest}.spans").alias("deleted_spans")] if report else []))


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document holds, and the spans deleted."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeats(docs, report=True)

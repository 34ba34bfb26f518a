"""Packing token sequences along a space-filling curve.

A document's hashed word vector is projected to three dimensions, and its place
on the Hilbert curve through them is its sort key, so documents that are alike
become neighbours. After a range sort by that key each task packs its stretch of
the curve: the token ids follow one another and are cut every ``length`` ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bpe import WordCache, id_bytes, load_encoder, read_definition
from strata.sources.tables import read_table

LENGTH = 2048
END_OF_DOCUMENT = 1
DIMENSIONS, BITS = 3, 16
PIECE = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
SHORT_WORD, LONG_WORD = 8, 64  # bytes that all words, and the longer ones, are hashed by together


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``points``, whose coordinates have ``bits`` bits.

    From the coarsest cell to the finest, each coordinate's bit decides how the
    finer bits are mirrored or swapped with the first coordinate's (Skilling's
    transform); the Gray code of what remains, interleaved, is the position.
    """
    x = points.astype(np.int64).copy()
    count = x.shape[1]
    for level in range(bits - 1, 0, -1):
        finer = (1 << level) - 1
        for d in range(count):
            mirror = (x[:, d] >> level) & 1 == 1
            swap = np.where(mirror, 0, (x[:, 0] ^ x[:, d]) & finer)
            x[:, 0] ^= np.where(mirror, finer, swap)
            x[:, d] ^= swap
    for d in range(1, count):
        x[:, d] ^= x[:, d - 1]
    flips = np.zeros(len(x), np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((x[:, -1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flips[:, None]
    place = np.zeros(len(x), np.int64)
    for level in range(bits - 1, -1, -1):
        for d in range(count):
            place = place << 1 | (x[:, d] >> level) & 1
    return place


def _signs() -> np.ndarray:
    """For each hashed word, one random bit per dimension."""
    return np.random.default_rng(3).integers(0, 2, (DIMENSIONS, 1 << 16), np.int64)


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 32-bit hash of all bytes of each word; ``starts`` and ``ends`` are its places in ``data``."""
    codes = np.zeros(len(starts), np.uint32)
    for n in range(SHORT_WORD):
        at = np.minimum(starts + n, ends)  # white space ends a word
        codes = codes * np.uint32(0x01000193) + data[at]
    left = np.flatnonzero(ends - starts > SHORT_WORD)
    at = starts + SHORT_WORD
    for _ in range(SHORT_WORD, LONG_WORD):
        left = left[at[left] < ends[left]]
        if not len(left):
            break
        codes[left] = codes[left] * np.uint32(0x01000193) + data[at[left]]
        at[left] += 1
    for i in left[at[left] < ends[left]].tolist():  # few words are this long
        codes[i] = zlib.crc32(data[at[i]:ends[i]], int(codes[i]))
    return codes


def curve_keys(texts: list[str | None]) -> np.ndarray:
    """Hilbert position of each text.

    Each coordinate is the share of the text's words whose hash has that dimension's bit.
    """
    signs = _signs()
    keys = np.zeros(len(texts), np.int64)
    start, held = 0, 0
    for i, text in enumerate([*texts, None]):
        held += len(text or "")
        if held < 1 << 20 and i < len(texts):
            continue
        parts = [(t or "").encode() + b" " for t in texts[start:i + 1]]
        data = np.frombuffer(b" " + b"".join(parts), np.uint8)
        edges = np.flatnonzero(np.diff(data <= 32)) + 1
        starts, ends = edges[::2], edges[1::2]
        codes = (word_codes(data, starts, ends) * np.uint32(0x9E3779B1)) >> np.uint32(16)
        borders = np.searchsorted(starts, np.cumsum([1, *map(len, parts)]))
        size, points = np.maximum(np.diff(borders), 1), []
        for bits in signs:
            hits = np.diff(np.concatenate([[0], np.cumsum(bits[codes])])[borders])
            points.append(np.minimum(hits * ((1 << BITS) - 1) // size, (1 << BITS) - 1))
        if len(parts):
            keys[start:i + 1] = hilbert_index(np.stack(points, axis=1), BITS)[:len(texts) - start]
        start, held = i + 1, 0
    return keys


class Packer:
    """Cuts a stream of documents into sequences of ``length`` ids."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence, self.filled = length, first_sequence, 0

    def add(self, size: int) -> Iterator[tuple[int, int, int, int]]:
        """(start, length, sequence, offset) of the pieces of the next document."""
        start = 0
        while start < size:
            take = min(size - start, self.length - self.filled)
            yield start, take, self.sequence, self.filled
            start += take
            self.filled += take
            if self.filled == self.length:
                self.sequence, self.filled = self.sequence + 1, 0


def pack(docs: DataFrame, definition: str, id_col: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Pieces of documents in sequences of at most ``length`` ids.

    Returns (id, start, length, ids_crc32, doc_tokens, sequence_id, offset). A null
    text is empty and still has its closing id. Each task's last sequence may be
    shorter than the others, so padding does not grow with the documents but with
    the number of tasks. Rows with equal ids are packed one after the other.
    """
    spark = docs.sparkSession
    held = spark.sparkContext.broadcast(definition)
    key = F.pandas_udf(lambda texts: pd.Series(curve_keys(texts.tolist())), "long")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    # The id splits the documents of one place on the curve over several tasks.
    along = rows.withColumn("key", key("text")).repartitionByRange("key", "id").sortWithinPartitions("key", "id", "text")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(held.value, id_bytes)
        packer = Packer(length, TaskContext.get().partitionId() << 36)
        close = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for frame in frames:
            pieces = []
            for doc, parts in zip(frame["id"].tolist(), encoder.encode(frame["text"].tolist())):
                ids = b"".join(parts) + close
                for start, size, sequence, offset in packer.add(len(ids) // 4):
                    crc = zlib.crc32(ids[4 * start:4 * (start + size)])
                    pieces.append((doc, start, size, crc, len(ids) // 4, sequence, offset))
            yield pd.DataFrame(pieces, columns=PIECE)
        encoder.cache = WordCache()  # an idle process keeps the vocabulary only

    kind = docs.schema[id_col].dataType.simpleString()
    return along.select("id", "text").mapInPandas(run, f"id {kind}, " + ", ".join(f"`{n}` long" for n in PIECE[1:]))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences, one row per piece."""
    packed = pack(read_table(spark, data_dir, "documents"), read_definition())
    return packed.withColumnRenamed("id", "doc_id")

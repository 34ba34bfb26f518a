"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram of 3 to 5 characters of the lower-cased text is hashed to a feature. A
feature's value is its share of the text's n-grams times its naive Bayes
log-count ratio between toxic and other texts; a logistic model is trained on
those values. The weights fold into one table, so scoring is a look-up per
n-gram and a sum per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from strata.functions.hashing import uniform
from strata.llm.columns import unused
from strata.sources.tables import read_table

ORDERS = (3, 4, 5)
BITS = 18
THRESHOLD = 0.3
SAMPLE_PER_CLASS = 1500
WINDOW = 1 << 20
_FACTOR, _SPREAD = np.uint32(0x01000193), np.uint32(0x9E3779B1)


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts together, in lower case, and the offset of each text."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    offsets = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))]).astype(np.int64)
    data = b"".join(texts.cast(pa.large_binary()).to_pylist())
    if len(data) == offsets[-1]:  # one byte a character
        return np.frombuffer(data, np.uint8), offsets
    return np.frombuffer(data.decode().encode("utf-32-le"), np.uint32), offsets


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in stretches of about WINDOW bytes, each of one text or more."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    edges = [0, *(np.flatnonzero(np.diff(size // WINDOW)) + 1).tolist(), len(texts)]
    for start, end in zip(edges, edges[1:]):
        yield texts.slice(start, end - start)


def _codes(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each order n, the feature of the n-gram that starts at every character."""
    run = data.astype(np.uint32)
    for n in range(2, max(ORDERS) + 1):
        run = run[:-1] * _FACTOR + data[n - 1:] if len(run) else run
        if n in ORDERS:
            yield n, ((run ^ np.uint32(n)) * _SPREAD) >> np.uint32(32 - BITS)


def _sums(table: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: the sum of ``table`` over its n-grams, and how many n-grams it has.

    Goes through the characters window by window, so memory does not grow with the texts.
    """
    first = {n: offsets[:-1] for n in ORDERS}
    last = {n: np.maximum(offsets[1:] - n + 1, offsets[:-1]) for n in ORDERS}
    before = dict.fromkeys(ORDERS, 0.0)
    total = np.zeros(len(offsets) - 1)
    for at in range(0, len(data) + 1, WINDOW):
        for n, codes in _codes(data[at:at + WINDOW + max(ORDERS) - 1]):
            running = before[n] + np.concatenate([[0.0], np.cumsum(table[codes[:WINDOW]], dtype=np.float64)])
            before[n] = running[-1]
            for places, sign in ((last[n], 1), (first[n], -1)):
                i, j = np.searchsorted(places, [at, at + WINDOW])
                total[i:j] += sign * running[np.minimum(places[i:j] - at, len(running) - 1)]
    return total, sum(last[n] - first[n] for n in ORDERS)


def train(texts: list[str | None], toxic: np.ndarray, weight: np.ndarray, epochs: int = 15) -> tuple[np.ndarray, float]:
    """Weight per feature and intercept. ``weight`` restores each class's share of the corpus."""
    if len(np.unique(toxic)) < 2:
        share = float(np.average(toxic, weights=weight)) if len(toxic) else 0.0
        return np.zeros(1 << BITS, np.float32), float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    rows = []
    for text in texts:
        data, offsets = _characters(pa.array([text], pa.string()))
        codes = np.concatenate([c for _, c in _codes(data)] or [np.zeros(0, np.uint32)])
        feature, count = np.unique(codes, return_counts=True)
        rows.append((feature.astype(np.int64), (count / max(1, count.sum())).astype(np.float32)))
    share = [np.full(1 << BITS, 1e-7), np.full(1 << BITS, 1e-7)]
    for (feature, value), label in zip(rows, toxic):
        share[int(label)][feature] += value / np.sum(toxic == label)
    ratio = np.log(share[1] / share[0])

    # Scale so that a typical text has a feature vector of about unit length.
    scale = 1 / np.mean([np.sqrt(np.sum((v * ratio[f]) ** 2)) for f, v in rows if len(f)] or [1.0])
    scaled = [(f, v * ratio[f] * scale) for f, v in rows]
    w, b = np.zeros(1 << BITS), 0.0
    seen_w, seen_b = np.full(1 << BITS, 1e-8), 1e-8
    order = np.random.default_rng(7)
    weight = weight / weight.mean()
    for _ in range(epochs):
        picks = order.permutation(len(scaled))
        for start in range(0, len(picks), 64):
            gradient_f, gradient_v, gradient_b = [], [], 0.0
            for i in picks[start:start + 64]:
                f, v = scaled[i]
                miss = weight[i] * (1 / (1 + np.exp(-np.clip(v @ w[f] + b, -30, 30))) - toxic[i]) / 64
                gradient_f.append(f)
                gradient_v.append(miss * v)
                gradient_b += miss
            f, place = np.unique(np.concatenate(gradient_f), return_inverse=True)
            g = np.bincount(place, np.concatenate(gradient_v))
            seen_w[f] += g * g
            seen_b += gradient_b ** 2
            w[f] -= 0.3 * g / np.sqrt(seen_w[f])
            b -= 0.3 * gradient_b / np.sqrt(seen_b)
    return (w * ratio * scale).astype(np.float32), float(b)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "toxic",
        per_class: int = SAMPLE_PER_CLASS) -> tuple[np.ndarray, float]:
    """Train on about ``per_class`` labelled documents of each class, drawn by a hash of the id.

    Labels other than 0 and 1 and null ids are left out; an id with both labels
    counts as toxic. With one class only, every text scores that class's share;
    without any label the score is 0. The sample is trained on inside one task.
    """
    marked = (labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label).cast("int").alias("toxic")))
    sizes = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    chance = F.lit(0.0)
    for value, size in sizes.items():
        chance = F.when(F.col("toxic") == value, F.lit(per_class / size)).otherwise(chance)
    sample = marked.where(uniform(11, "id") < chance)  # about 2 * per_class ids, whatever the corpus size
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id")

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "text"], na_position="first")
        toxic = rows["toxic"].to_numpy()
        held = np.maximum(1, np.bincount(toxic, minlength=2))
        weight = np.array([sizes.get(0, 0), sizes.get(1, 0)]) / held
        table, bias = train(rows["text"].tolist(), toxic, weight[toxic])
        return pd.DataFrame({"table": [table.tobytes()], "bias": [bias]})

    model = texts.groupBy(F.lit(1).alias("all")).applyInPandas(learn, "table binary, bias double").first()
    if model is None:
        return train([], np.zeros(0, int), np.zeros(0))
    return np.frombuffer(model["table"], np.float32), model["bias"]


def with_score(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1 in column ``name``, replacing one of that name.

    Null and empty texts score as a text without any n-gram.
    """
    table, bias = model
    held = docs.sparkSession.sparkContext.broadcast(table)
    kept = docs.drop(name)
    place = kept.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [np.empty(0)]
            for texts in _slices(batch.column(place)):
                total, count = _sums(held.value, *_characters(texts))
                odds.append(bias + total / np.maximum(count, 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.concatenate(odds))))], names=[*batch.schema.names, name])

    return kept.mapInArrow(score, StructType([*kept.schema, StructField(name, DoubleType())]))


def accepted(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text",
             threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with their columns as they are."""
    score = unused(docs, "toxicity")
    return with_score(docs, model, text, score).where(F.col(score) < threshold).drop(score)


def train_rows(labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The labels that models may learn from; a quarter of the ids is held out for testing."""
    return labels.where(~held_out(id_col))


def held_out(id_col: str) -> Column:
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision for every document, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs, train_rows(read_table(spark, data_dir, "labels")))
    scored = with_score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

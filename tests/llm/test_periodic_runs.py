"""Periodic runs against every stretch and period tried in turn."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import periodic_runs as runs


def every_run(words, min_words, min_repeats):
    found = {}
    for period in range(1, len(words)):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if i > start and length >= max(min_words, min_repeats * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_trying_every_period():
    draw = np.random.default_rng(5)
    for case in range(600):
        words = draw.integers(0, draw.integers(1, 5), draw.integers(0, 60))
        if case % 2:
            words = np.concatenate([np.tile(words[:draw.integers(1, 9)], draw.integers(1, 9)), words])
        words = np.unique(words, return_inverse=True)[1]
        for least, times in [(6, 4), (2, 2), (1, 3)]:
            assert runs.find_runs(words, least, times) == every_run(words.tolist(), least, times), words


def test_long_texts_of_one_word_and_of_one_line():
    assert runs.find_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]
    assert runs.find_runs(np.tile(np.arange(1000), 100)) == [(0, 100_000, 1000)]
    assert runs.find_runs(np.arange(300_000)) == []


def test_positions_stay_in_order():
    places, held = np.random.default_rng(1).permutation(5000).tolist(), runs.Positions(-1)
    for place in places:
        held.add(place)
    assert list(held) == list(range(-1, 5000))
    assert [held.around(p) for p in (-1, 0, 2048, 4999)] == [(None, 0), (-1, 1), (2047, 2049), (4998, None)]


@pytest.mark.parametrize("text, n_words, found, collapsed", [
    (None, 0, [], ""), ("", 0, [], ""), (" \n\t ", 0, [], ""), ("one word  two", 2, [], "one word two"),
    ("no no no no no", 5, [], "no no no no no"), ("x no no no no no no y", 8, [(1, 6, 1)], "x no y"),
    ("é b é b\né b é b é", 9, [(0, 9, 2)], "é b")])
def test_runs_of_a_column(spark, text, n_words, found, collapsed):
    df = spark.createDataFrame([(text, 1), (text, 1)], "text string, runs int")
    rows = df.select("runs", runs.periodic_runs(F.col("text")).alias("f")).select("f.*").collect()
    assert len(rows) == 2
    for r in rows:
        assert (r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"].decode()) == (n_words, found, collapsed)


def test_strongest_run_is_exact(spark):
    draw = np.random.default_rng(2)
    sets = [[tuple(int(x) for x in draw.integers(1, 12, 3)) for _ in range(size)] for size in (0, 1, 5, 40)]
    df = spark.createDataFrame([(sorted(s),) for s in sets], "runs array<struct<start:long,length:long,period:long>>")
    for row in df.select("runs", runs.strongest(F.col("runs")).alias("best")).collect():
        ranked = sorted(row["runs"], key=lambda r: (-Fraction(r["length"], r["period"]), r["start"], r["period"]))
        assert row["best"] == (ranked[0] if ranked else None)

"""The corpus pipeline and its stages; addresses and texts are made up for these tests."""

import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import line_dedup, near_dedup, pii, spans, toxicity
from strata.sources.tables import read_table

NAMES = ["row", "starts", "rest", "toxicity", "dropped", "spans", "own", "clean", "_row", "_cut", "_toxicity", "_spans", "_starts", "_dropped"]


def test_stages_keep_columns_of_any_name(spark):
    texts = [" ".join(f"w{i * j % 101}" for j in range(60)) for i in (1, 1, 7)] + ["write to ann@example.org", None, ""]
    docs = spark.createDataFrame([(i, t, *NAMES) for i, t in enumerate(texts)], ["doc_id", "text", *NAMES])
    model = np.zeros(toxicity.fit(docs, spark.createDataFrame([(0, 1), (2, 0)], "doc_id long, toxic int"))[0].shape), -9.0
    for stage in (lambda d: toxicity.accepted(d, model), line_dedup.without_repeats, near_dedup.keep_one_of_each, pii.sanitise):
        out = stage(docs)
        assert out.columns == docs.columns
        rows = out.collect()
        assert len(rows) >= 5 and all([r[n] for n in NAMES] == NAMES for r in rows)


def test_positions_of_many_matches(spark):
    text = "é " + "".join(f"a{i}@b{i % 97}.com, x " for i in range(20_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = pii.find_personal_data(docs).first()["spans"]
    assert [(s["start"], s["end"]) for s in found] == [m.span() for m in re.finditer(r"[a-z0-9]+@[a-z0-9]+\.com", text)]
    assert pii.sanitise(docs).first()["text"] == "é " + "[EMAIL], x " * 20_000


def test_running_sums_and_cut_texts(spark):
    values = list(range(1, 1000))
    text = "".join(chr(97 + i % 26) + "é𝄞" * (i % 2) for i in range(9000))
    df = spark.createDataFrame([(values, text), ([], "")], "v array<int>, t string")
    sums = [r[0] for r in df.select(spans.running(F.col("v"), lambda a, b: a + b)).collect()]
    assert sums == [[0, *np.cumsum(values)[:-1].tolist()], []]
    for start, length in [(0, 5), (4090, 20), (4096, 4096), (8000, 9000), (17_999, 5), (18_500, 3)]:
        assert df.select(spans.cut(spans.pages(F.col("t")), F.lit(start), F.lit(length))).first()[0] == text[start:start + length]


def test_whole_pipeline(spark, tiny):
    docs = {r["doc_id"]: r["text"] for r in read_table(spark, tiny, "documents").collect()}
    pieces = corpus_pipeline.run(spark, tiny).collect()
    kept = {r["doc_id"] for r in pieces}
    assert kept <= set(docs) and len(kept) > len(docs) // 2
    filled = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 2048
    for doc in kept:
        own = sorted((r["start"], r["length"], r["doc_tokens"]) for r in pieces if r["doc_id"] == doc)
        assert [s for s, _, _ in own] == [0, *np.cumsum([n for _, n, _ in own])[:-1].tolist()]
        assert sum(n for _, n, _ in own) == own[0][2]

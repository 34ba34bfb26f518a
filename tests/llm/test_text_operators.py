import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.llm import bpe, near_dedup, packing, token_counts, toxicity
from strata.llm.line_dedup import without_repeats

ODD_TEXTS = [None, "", " \n\t ", "The the THE theory theo", "É́ naïve ΣΑΣ İstanbul", "a" * 3000, "x<|endoftext|>y <|startoftext|>",
             "tab\x1cseparated\x1f words", "日本語 テスト 12345 don't we'll", "!!??...,,;", "word " * 500, " non breaking", "🙂🙂 emoji"]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts with a repeated row, a null id and columns named like the operators' own."""
    rows = [(i, t, 1.5, "x") for i, t in enumerate(ODD_TEXTS)] + [(3, ODD_TEXTS[3], 1.5, "x"), (None, "no id", 1.5, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, spans string")


def test_encoding_equals_the_library_and_decodes_alike(odd_docs, reference):
    rows = bpe.encode_texts(odd_docs, bpe.read_definition()).collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    for row in rows:
        text = "no id" if row["id"] is None else ODD_TEXTS[row["id"]] or ""
        ids = reference.encode(text, add_special_tokens=False).ids
        assert row["ids"] == " ".join(map(str, ids)) and row["n_tokens"] == len(ids)
        assert row["decoded"] == reference.decode(ids, skip_special_tokens=False)


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="abcdeéthins .,'0ΣÅ\n", max_size=60))
def test_any_text_encodes_as_the_library_does(text):
    encoder = bpe.load_encoder(bpe.read_definition(), bpe.id_bytes)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)) if not hasattr(encoder, "library") \
        else encoder.library
    encoder.library = library
    ids = np.frombuffer(b"".join(next(iter(encoder.encode([text])))), "<u4").tolist()
    assert ids == library.encode(text, add_special_tokens=False).ids


def test_pieces_rebuild_every_document_without_gaps(odd_docs, reference):
    pieces = packing.pack(odd_docs.dropDuplicates(["doc_id"]), bpe.read_definition(), length=64).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert len(by_doc) == len(ODD_TEXTS) + 1
    for doc, own in by_doc.items():
        text = "no id" if doc is None else ODD_TEXTS[doc] or ""
        ids, at = reference.encode(text, add_special_tokens=False).ids + [1], 0
        for p in sorted(own, key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(ids)
            at += p["length"]
            assert p["ids_crc32"] == zlib.crc32(np.array(ids[p["start"]:at], "<u4").tobytes())
        assert at == len(ids)
    for parts in by_sequence.values():
        ends = np.cumsum([0, *[n for _, n in sorted(parts)]])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 64


def test_hilbert_index_steps_to_neighbours():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    place = packing.hilbert_index(grid, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_unigram_counts_equal_a_plain_viterbi():
    pieces = [p.encode() for p in ["▁", "▁the", "th", "the", "e", "t", "h", "▁th", "eo", "ry", "é", "r", "or"]]
    counter = token_counts.UnigramCounter(pieces)
    score = dict(zip(pieces, counter.score))
    words = [("▁" + w).encode() for w in ["the", "theory", "thé", "x", "ththththe", "théorie", "t" * 90]]
    found = counter.count(words)
    for word in words:
        best = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            best[end] = best[end - 1] + counter.byte_score
            for start in range(end):
                best[end] = max(best[end], best[start] + score.get(word[start:end], -np.inf))
        assert abs(found[word][1] - best[-1]) < 1e-9


def test_token_counts_cover_odd_rows(odd_docs):
    rows = token_counts.count_tokens(odd_docs, token_counts.read_pieces()).collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    assert {r["id"]: r["n_tokens"] for r in rows}[0] == 0


def test_toxicity_learns_planted_words_and_scores_odd_rows(spark, odd_docs):
    # Invented texts: the made-up words "grobal" and "fnords" mark the toxic ones.
    plain = "the quiet river runs by the old mill and turns the wheel"
    rows = [(i, f"{plain} {'you grobal fnords' if i % 2 else 'day after day'} number {i}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.with_score(docs, model).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(100, 200))
    scored = toxicity.with_score(odd_docs, model)
    assert sorted(scored.columns) == sorted(odd_docs.columns)
    assert all(0 <= r["score"] <= 1 for r in scored.collect())
    assert toxicity.with_score(docs.limit(0), toxicity.fit(docs.limit(0), labels)).count() == 0


def test_toxicity_scores_add_up_over_characters():
    texts = ["Ünïcode テスト text", None, "", "ab", "plain words", "🙂🙂🙂 é"]
    table = np.random.default_rng(2).normal(size=1 << toxicity.BITS)
    total, count = toxicity._sums(table, *toxicity._characters(pa.array(texts)))
    for text, found, size in zip(texts, total, count):
        lower, expected = (text or "").lower(), []
        for n in toxicity.ORDERS:
            for at in range(len(lower) - n + 1):
                code = 0
                for c in lower[at:at + n]:
                    code = (code * 0x01000193 + ord(c)) % 2 ** 32
                expected.append(table[((code ^ n) * 0x9E3779B1 % 2 ** 32) >> (32 - toxicity.BITS)])
        assert size == len(expected) and abs(found - sum(expected)) < 1e-9


def _exact_components(texts: dict[int, str], width: int) -> dict[int, int]:
    lower = str.maketrans(near_dedup.UPPER, near_dedup.LOWER)
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        n = min(width, len(words))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()
    label = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicates_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    texts = {}
    for group in range(4):
        base = [f"w{draw.integers(60)}" for _ in range(60)]
        for copy in range(8):  # copies that differ more and more, so that some are linked through others only
            words = list(base)
            for at in draw.integers(0, 60, copy // 2):
                words[at] = f"e{draw.integers(99)}"
            texts[group * 8 + copy] = " ".join(words)
    texts |= {100: None, 101: "", 102: "one", 103: "ONE", 104: " \n"}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, component_id int")
    found = {r["id"]: r["component_id"] for r in near_dedup.near_duplicates(docs, width=2).collect()}
    assert found == _exact_components(texts, 2)
    kept = near_dedup.keep_one_of_each(docs.unionAll(spark.createDataFrame([(None, "one", 0)], docs.schema)), width=2)
    assert {r["doc_id"] for r in kept.collect()} == set(found.values()) | {None}
    assert kept.columns == docs.columns


def test_repeated_passages_go_from_the_later_document(spark):
    passage = ["shared " * 25 + "one", "shared " * 25 + "two"]
    texts = ["\n".join(["first own line", *passage]), "\n".join(["other words", *passage, "closing words"]),
             "other words\nclosing words", None, "", "\n".join(passage)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, _lines string")
    got = {r["doc_id"]: r["text"] for r in without_repeats(docs.drop("_lines")).collect()}
    assert got == {0: texts[0], 1: "other words\nclosing words", 2: texts[2], 3: None, 4: "", 5: ""}
    assert {r["doc_id"] for r in without_repeats(docs.drop("_lines"), drop_emptied=True).collect()} == {0, 1, 2, 3, 4}


def _deduplicated(spark, *texts, **more):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in without_repeats(docs, **more).orderBy("doc_id").collect()]


def _passage(name, words=60):
    return " ".join(f"{name}{i}" for i in range(words))


def test_blocks_grow_over_common_words_in_any_order(spark):
    assert _deduplicated(spark, "1 2 3 2 4", "9 1 2 3 2 4 8", min_words=5) == ["1 2 3 2 4", "9 8"]
    assert _deduplicated(spark, "1 2", "2 1", min_words=1) == ["1 2", ""]
    assert _deduplicated(spark, "", "1", min_words=1) == ["", "1"]


def test_passages_inside_lines_are_cut(spark):
    first = "some start " + _passage("p") + " and an end"
    later = "another line " + _passage("p").replace("p30 ", "p30\n") + " goes on\nlast"
    assert _deduplicated(spark, first, later) == [first, "another line goes on\nlast"]


def test_repeated_and_swapped_passages_are_all_cut(spark):
    p, q = _passage("p"), _passage("q")
    texts = f"{p}\nbetween\n{p}\n{q}", f"one\n{p}\ntwo", f"three\n{q}\nfour\n{p}\nfive\n{p}\nsix"
    assert _deduplicated(spark, *texts) == [texts[0], "one\ntwo", "three\nfour\nfive\nsix"]


def test_passage_of_lines_known_from_different_documents_is_cut(spark):
    a, b = _passage("a", 30), _passage("b", 30)
    texts = f"{a}\nfirst", f"{b}\nsecond", f"third\n{a}\n{b}", f"fourth\n{a}\n{b}\nend"
    assert _deduplicated(spark, *texts) == [*texts[:3], "fourth\nend"]

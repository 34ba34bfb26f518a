"""Byte-pair encoding and decoding by a walk over the trie of distinct words.

The encoding of a prefix is known from its last token alone: the rest is the
encoding of what stands before that token. So each trie node keeps one token, the
one that ends there and may follow the token before it, and words with a common
prefix share all of that work. Two tokens may follow each other if merging their
joined text never merges across the border.
"""

from __future__ import annotations

import contextlib
import functools
import gc
import hashlib
import json
import os
import struct
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata.llm.tries import END, PieceAutomaton, WordTrie, by_length
from strata.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
NEVER = np.iinfo(np.int64).max
CACHE_BYTES = 24 << 20
WORD_BYTES = 200  # what a short word takes beside its characters
SLICE_CHARS = 1 << 21


def byte_symbols() -> dict[str, int]:
    """Byte of each character in the vocabulary: printable Latin-1 stands for itself, the rest follows from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordBpe:
    """Encoder for a vocabulary whose words end in a marked token; white space is dropped."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"\s", SPACES))
        self.breaks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

        byte_of = byte_symbols()
        pieces: list[tuple[int, ...] | None] = [None] * (max(self.names) + 1)
        for token, i in model["vocab"].items():
            body = token.removesuffix(suffix)
            if body:
                pieces[i] = tuple(byte_of[c] for c in body) + (END,) * (body != token)
        count = len(pieces)
        merges = np.array([[model["vocab"][a], model["vocab"][b], model["vocab"][a + b]] for a, b in model["merges"]])
        keys = merges[:, 0] * count + merges[:, 1]
        order = np.argsort(keys)
        self.count, self.keys, self.ranks = count, keys[order], order
        made = np.full(count, NEVER)
        made[merges[:, 2]] = np.arange(len(merges))
        parts = np.full((count, 2), -1)
        parts[merges[:, 2]] = merges[:, :2]
        # What a token's left or right edge was at each stage of its merging, and until which merge.
        self.left_edge, self.right_edge = self._edges(parts[:, 0], made), self._edges(parts[:, 1], made)
        torn = self._crosses(merges[:, 0], merges[:, 1], whole=False)
        for (a, b, c), gone in zip(merges.tolist(), torn.tolist()):
            if gone or pieces[a] is None or pieces[b] is None:
                pieces[c] = None
        self.automaton = PieceAutomaton(pieces)
        self.seen_key, self.seen = np.full(1 << 20, -1), np.zeros(1 << 20, bool)

    @staticmethod
    def _edges(part: np.ndarray, made: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        token, until = np.arange(len(part)), np.full(len(part), NEVER)
        edges = []
        while (token >= 0).any():
            edges.append((token, until))
            until = np.where(token >= 0, made[token], NEVER)
            token = np.where(token >= 0, part[token], -1)
        return edges

    def _crosses(self, left: np.ndarray, right: np.ndarray, whole: bool = True) -> np.ndarray:
        """Whether merging left + right merges across their border; ``whole`` counts merging the two themselves."""
        found = np.zeros(len(left), bool)
        for i, (tokens_l, until_l) in enumerate(self.right_edge):
            a, a_until = tokens_l[left], until_l[left]
            if not (a >= 0).any():
                break
            for j, (tokens_r, until_r) in enumerate(self.left_edge):
                if not whole and i == j == 0:
                    continue
                b = tokens_r[right]
                at = np.flatnonzero((a >= 0) & (b >= 0) & ~found)
                if not len(at):
                    break
                key = a[at] * self.count + b[at]
                place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                rank = np.where(self.keys[place] == key, self.ranks[place], NEVER)
                found[at] = (rank < a_until[at]) & (rank <= until_r[right[at]]) & (rank < NEVER)
        return found

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_crosses`` negated, remembering the latest pairs."""
        key = left.astype(np.int64) * self.count + right
        slot = self._slot(key)
        result, unknown = self.seen[slot], self.seen_key[slot] != key
        if unknown.any():
            new, place = np.unique(key[unknown], return_inverse=True)
            fits = ~self._crosses(new // self.count, new % self.count)
            result[unknown] = fits[place]
            slot = self._slot(new)
            order = np.argsort(slot, kind="stable")
            last = np.append(slot[order][1:] != slot[order][:-1], True)  # one pair for each slot
            self.seen_key[slot[order][last]], self.seen[slot[order][last]] = new[order][last], fits[order][last]
        return result

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return (key * 0x9E3779B1 >> 7) & (len(self.seen) - 1)

    def _last(self, before: np.ndarray, rows: np.ndarray, length: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """The last token of each prefix: the first of its pieces that may follow what stands before it."""
        piece, left = piece.copy(), np.arange(len(rows))
        while len(left):
            size = self.automaton.size[piece[left]]
            start = length[left] - size
            previous = before[rows[left], start]
            fits = start == 0
            inner = np.flatnonzero(~fits)
            fits[inner] = self._may_follow(previous[inner], piece[left[inner]])
            left = left[~fits]
            piece[left] = self.automaton.shorter[piece[left]]
        return piece

    def encode(self, words: list[bytes]) -> dict[bytes, list[int]]:
        """Token ids of distinct, non-empty words."""
        found: dict[bytes, list[int]] = {}
        for group in by_length(words):
            trie = WordTrie(group)
            last = np.full((len(group), trie.width + 1), -1, np.int32)
            state = np.zeros(len(group), np.int32)
            for depth, nodes, rows, node in trie.levels():
                state[nodes] = self.automaton.step(state[nodes], trie.byte[nodes, depth - 1])
                last[nodes, depth] = self._last(last, nodes, np.full(len(nodes), depth),
                                                self.automaton.longest[state[nodes]])
                state[rows], last[rows, depth] = state[node], last[node, depth]
            rows = np.arange(len(group))
            token = self._last(last, rows, trie.length, self.automaton.longest[self.automaton.step(state, END)])
            at, backwards = trie.length.copy(), []
            while len(rows):
                backwards.append((rows, token))
                at[rows] -= self.automaton.size[token]
                rows = rows[at[rows] > 0]
                token = last[rows, at[rows]]
            row = np.concatenate([r for r, _ in backwards][::-1])
            ids = np.concatenate([t for _, t in backwards][::-1])[np.argsort(row, kind="stable")].tolist()
            start = 0
            for word, size in zip(group, np.bincount(row, minlength=len(group)).tolist()):
                found[word] = ids[start:start + size]
                start += size
        return found


def split_words(text: str) -> list[str]:
    """Runs without white space; unlike ``str.split``, the separators 1C to 1F are not white space."""
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return regex.findall(f"[^{SPACES}]+", text)
    return text.split()


@contextlib.contextmanager
def collection_paused() -> Iterator[None]:
    """Python's cycle collector would walk all cached words again and again while new ones are made."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


class WordCache:
    """What is known of the latest words: when it is full, the words not used since it last was are forgotten."""

    def __init__(self, size: int = CACHE_BYTES):
        self.size, self.held, self.now, self.before = size, 0, {}, {}

    def missing(self, words: set[str]) -> list[str]:
        """Words to be learned; what is known of the others moves to ``now``."""
        if self.held > self.size:
            self.held, self.now, self.before = 0, {}, self.now
        new = words - self.now.keys()
        self.held += sum(map(len, new)) + WORD_BYTES * len(new)
        old = new & self.before.keys()
        self.now.update((w, self.before[w]) for w in old)
        return list(new - old)


class TextEncoder:
    """Encodes texts from their distinct words; ``view`` turns a word's ids into what is kept of them."""

    def __init__(self, bpe: WordBpe, view: Callable[[WordBpe, list[int]], tuple | bytes]):
        self.bpe, self.view, self.cache = bpe, view, WordCache()
        self.lines = regex.compile(bpe.words.pattern + "|\n")

    def _special_parts(self, word: str) -> list[int]:
        """Ids of a word that holds special tokens: those stand for themselves, whatever is around them."""
        ids = []
        for part in filter(None, self.bpe.breaks.split(word)):
            if part in self.bpe.special:
                ids.append(self.bpe.special[part])
            else:
                ids += self._ids([part])[0]
        return ids

    def _ids(self, words: list[str]) -> list[list[int]]:
        # A capital sigma has one lower-case form here, wherever it stands.
        low = unicodedata.normalize("NFC", "\n".join([*words, ""])).replace("\u03a3", "\u03c3").lower()
        parts = self.lines.findall(low)
        ids = self.bpe.encode([p.encode() for p in set(parts) - {"\n"}])
        ids = {p.decode(): found for p, found in ids.items()}
        result, own = [], []
        for part in parts:
            if part == "\n":
                result.append(own)
                own = []
            else:
                own = own + ids[part] if own else ids[part]
        return result

    def _learn(self, new: list[str]) -> None:
        marked = [w for w in new if "<|" in w and self.bpe.breaks.search(w)]
        plain = list(set(new) - set(marked)) if marked else new
        self.cache.now.update((w, self.view(self.bpe, ids)) for w, ids in zip(plain, self._ids(plain)))
        self.cache.now.update((w, self.view(self.bpe, self._special_parts(w))) for w in marked)

    def encode(self, texts: list[str | None]) -> Iterator[list]:
        """For each text, what is kept of each of its words, in order."""
        start, size = 0, 0
        for i, text in enumerate([*texts, None]):
            size += len(text or "")
            if size < SLICE_CHARS and i < len(texts):
                continue
            split = [split_words(t or "") for t in texts[start:i + 1]]
            with collection_paused():
                self._learn(self.cache.missing(set().union(*split)))
            known = self.cache.now
            for words in split:
                yield [known[w] for w in words]
            start, size = i + 1, 0


def id_bytes(bpe: WordBpe, ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit ids."""
    return struct.pack(f"<{len(ids)}I", *ids)


def written_ids(bpe: WordBpe, ids: list[int]) -> tuple[str, str]:
    """Decimal ids, and the tokens they name."""
    return " ".join(map(str, ids)), " ".join([bpe.names[i] for i in ids])


@functools.lru_cache(maxsize=2)
def load_encoder(definition: str, view: Callable[[WordBpe, list[int]], tuple | bytes]) -> TextEncoder:
    """The encoder of a tokenizer definition; a Python process keeps it, with its words, from task to task."""
    return TextEncoder(WordBpe(definition), view)


def read_definition(folder: str | None = None) -> str:
    """The tokenizer file's text, read by the driver; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text: str = "text",
                 digests: bool = False) -> DataFrame:
    """Token ids of every text and the text they decode to: (id, n_tokens, ids, decoded).

    ``ids`` are decimal numbers joined by spaces; ``decoded`` joins the tokens by
    spaces, as a vocabulary without a decoder does. With ``digests`` both are
    their SHA-256 instead, so that no text leaves the task. Null and empty texts
    have no tokens. Every row gives one row, repeated and null ids included.
    """
    held = docs.sparkSession.sparkContext.broadcast(definition)
    kind = docs.schema[id_col].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(held.value, written_ids)
        finish = (lambda t: hashlib.sha256(t.encode()).hexdigest()) if digests else str
        for batch in batches:
            rows = []
            for words in encoder.encode(batch.column(1).to_pylist()):
                written, names = " ".join([w[0] for w in words]), " ".join([w[1] for w in words])
                rows.append((written.count(" ") + 1 if written else 0, finish(written), finish(names)))
            count, written, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(count, pa.int64()), pa.array(written, pa.string()),
                                              pa.array(decoded, pa.string())], names=["id", "n_tokens", "ids", "decoded"])

    schema = StructType([StructField("id", kind), StructField("n_tokens", LongType()), StructField("ids", StringType()),
                         StructField("decoded", StringType())])
    return docs.select(F.col(id_col), F.col(text)).mapInArrow(run, schema)


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(docs, read_definition(), digests=True).select(
        F.col("id").alias("doc_id"), "n_tokens", F.col("ids").alias("ids_sha256"), F.col("decoded").alias("decoded_sha256"))

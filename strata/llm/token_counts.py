"""Token counts under a unigram vocabulary, by dynamic programming over a trie of words.

The best segmentation of a prefix ends in some piece and continues the best
segmentation of what stands before it. Distinct words share a trie, so this
forward score is computed once per shared prefix; each word's count is stored at
its end and texts add up the counts of their words.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from strata.llm.bpe import SLICE_CHARS, WordCache, collection_paused, split_words
from strata.llm.tries import PieceAutomaton, WordTrie, by_length
from strata.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"


def read_pieces(folder: str | None = None) -> list[bytes]:
    """The text pieces of the vocabulary file, most frequent first; ``folder`` defaults to TOKENIZER_DIR."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ids.sort(key=lambda i: (-model.get_score(i), i))
    return [model.id_to_piece(i).encode() for i in ids]


class UnigramCounter:
    """Most likely segmentation of words into pieces.

    The vocabulary states only the pieces' order, so a piece's probability falls with
    its rank by Zipf's law. A byte that no piece covers is a token of its own, less
    likely than any piece.
    """

    def __init__(self, pieces: list[bytes]):
        self.score = -np.log(np.arange(len(pieces)) + 2.0) - np.log(np.log(len(pieces) + 2.0))
        self.byte_score = float(self.score.min(initial=0.0)) - 10.0
        self.automaton = PieceAutomaton([tuple(p) for p in pieces])

    def count(self, words: list[bytes]) -> dict[bytes, tuple[int, float]]:
        """(tokens, score) of distinct, non-empty words; of equal scores the longer last piece wins."""
        found: dict[bytes, tuple[int, float]] = {}
        for group in by_length(words):
            trie = WordTrie(group)
            best = np.zeros((len(group), trie.width + 1))
            tokens = np.zeros((len(group), trie.width + 1), np.int64)
            state = np.zeros(len(group), np.int32)
            for depth, nodes, rows, node in trie.levels():
                state[nodes] = self.automaton.step(state[nodes], trie.byte[nodes, depth - 1])
                score = np.full(len(nodes), -np.inf)
                number = np.zeros(len(nodes), np.int64)
                piece, left = self.automaton.longest[state[nodes]], np.arange(len(nodes))
                while True:
                    left = left[piece[left] >= 0]
                    if not len(left):
                        break
                    before = depth - self.automaton.size[piece[left]]
                    total = best[nodes[left], before] + self.score[piece[left]]
                    wins = total > score[left]
                    score[left[wins]] = total[wins]
                    number[left[wins]] = tokens[nodes[left[wins]], before[wins]] + 1
                    piece[left] = self.automaton.shorter[piece[left]]
                single = best[nodes, depth - 1] + self.byte_score
                wins = single > score
                score[wins], number[wins] = single[wins], tokens[nodes[wins], depth - 1] + 1
                best[nodes, depth], tokens[nodes, depth] = score, number
                state[rows], best[rows, depth], tokens[rows, depth] = state[node], best[node, depth], tokens[node, depth]
            ends = np.arange(len(group)), trie.length
            found.update(zip(group, zip(tokens[ends].tolist(), best[ends].tolist())))
        return found


@functools.lru_cache(maxsize=1)
def _counter(pieces: tuple[bytes, ...]) -> tuple[UnigramCounter, WordCache]:
    """A Python process keeps the vocabulary and the counted words from task to task."""
    return UnigramCounter(list(pieces)), WordCache()


def count_tokens(docs: DataFrame, pieces: list[bytes], id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_words, n_tokens, score) per row: tokens and log-likelihood of the best segmentation.

    Words are runs without white space, each opened by the vocabulary's word mark.
    Null and empty texts count 0. Every row gives one row, repeated and null ids
    included; further columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(tuple(pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, cache = _counter(held.value)
        for batch in batches:
            texts, rows, start, size = batch.column(1).to_pylist(), [], 0, 0
            for i, body in enumerate([*texts, None]):
                size += len(body or "")
                if size < SLICE_CHARS and i < len(texts):
                    continue
                split = [split_words(t or "") for t in texts[start:i + 1]]
                new = {w: (WORD_START + w).encode() for w in cache.missing(set().union(*split))}
                known = cache.now
                with collection_paused():
                    counted = counter.count(list(new.values()))
                    known.update((w, counted[b]) for w, b in new.items())
                for words in split:
                    found = [known[w] for w in words]
                    rows.append((len(words), sum(n for n, _ in found), float(sum(s for _, s in found))))
                start, size = i + 1, 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.float64())))],
                names=["id", "n_words", "n_tokens", "score"])

    schema = StructType([StructField("id", docs.schema[id_col].dataType), StructField("n_words", LongType()),
                         StructField("n_tokens", LongType()), StructField("score", DoubleType())])
    return docs.select(F.col(id_col), F.col(text)).mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, tokens and segmentation score of every document."""
    return count_tokens(read_table(spark, data_dir, "documents"), read_pieces()).withColumnRenamed("id", "doc_id")

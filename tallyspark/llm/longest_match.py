"""Count word pieces by longest match in linear time, without building them.

The vocabulary is a trie. Where a word leaves it, a failure link leads to the
node from which reading goes on, and a stored count says how many pieces are
finished on the way there. Each character is read once, whatever the length
of the pieces. Greedy longest-first matching gives the same counts.

A character without a piece counts as its UTF-8 bytes.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.vocabulary import SPACE, Vocabulary, read_vocabulary
from tallyspark.sources.tables import read_table

# Counts a task remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 300_000
LONGEST_REMEMBERED = 64


class PieceCounter:
    """Trie with failure links over the pieces of one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        pieces = {p for p in vocabulary.pieces if p}
        # Single characters inside pieces are always readable, as bytes if need be.
        cost = {c: len(c.encode()) for p in pieces for c in p} | dict.fromkeys(pieces, 1)
        self.next: list[dict[str, int]] = [{}]
        self.link, self.done = [-1], [0]
        value = [0]
        for piece, pieces_out in cost.items():
            node = 0
            for char in piece:
                if char not in self.next[node]:
                    self.next[node][char] = len(self.next)
                    self.next.append({})
                    value.append(0)
                node = self.next[node][char]
            value[node] = pieces_out
        self.link, self.done = [0] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for parent in level:
                for char, node in self.next[parent].items():
                    below.append(node)
                    if value[node]:
                        self.done[node] = value[node]
                        continue
                    at, count = self.link[parent], self.done[parent]
                    while char not in self.next[at]:
                        at, count = self.link[at], count + self.done[at]
                    self.link[node], self.done[node] = self.next[at][char], count
            level = below
        self.known: dict[bytes, int] = {}

    def count(self, word: str) -> int:
        """Number of pieces of one word, read with the leading word mark."""
        following, link, done = self.next, self.link, self.done
        node = count = 0
        for char in SPACE + word:
            while char not in following[node]:
                if not node:
                    count += len(char.encode())
                    break
                count += done[node]
                node = link[node]
            else:
                node = following[node][char]
        while node:
            count += done[node]
            node = link[node]
        return count

    def count_text(self, words: list[bytes]) -> int:
        """Number of pieces of all words of a text."""
        known, total = self.known, 0
        for word in words:
            count = known.get(word)
            if count is None:
                count = self.count(word.decode())
                if len(word) <= LONGEST_REMEMBERED:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    known[word] = count
            total += count
        return total


@lru_cache(maxsize=2)
def _counter(vocabulary: Vocabulary) -> PieceCounter:
    """The counter of a vocabulary, built once in each Python worker."""
    return PieceCounter(vocabulary)


def count_pieces(text: Column, vocabulary: Vocabulary) -> Column:
    """Words of a text and their pieces, as a struct of ``n_words`` and ``n_tokens``.

    Words are runs of characters other than ASCII white space. A null text
    counts as an empty one: no words, no pieces.
    """

    @F.arrow_udf("n_words bigint, n_tokens bigint")
    def measure(texts: pa.Array) -> pa.Array:
        counter = _counter(vocabulary)
        words = [(t or b"").split() for t in texts.cast(pa.binary()).to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([len(w) for w in words], pa.int64()),
             pa.array([counter.count_text(w) for w in words], pa.int64())],
            names=["n_words", "n_tokens"])

    return measure(text)


def count_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_tokens``."""
    counts = count_pieces(F.col("text"), read_vocabulary(model))
    return docs.select("doc_id", counts.alias("c")).select("doc_id", "c.*")


def token_counts(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Word-piece length of every document, for budgets and batch planning."""
    return count_documents(read_table(spark, data_dir, "documents"), model)

"""SentencePiece encoding and decoding as a weighted finite-state transducer.

Three machines are composed with each text. The normaliser turns spaces into
marks and adds a leading one. The piece machine reads characters along the
vocabulary and writes a piece id at each complete piece. Byte
fallback writes the UTF-8 bytes of a character that no piece covers. The
encoding is the cheapest path, sums of weights being compared by minimum (the
tropical semiring).

A unigram vocabulary weighs an arc by the piece's negative score. A merge
(BPE) vocabulary allows two pieces side by side only if no merge would have
joined characters across their border: that arc weighs nothing, any other one
is missing. The one path left is the sequence that merging gives.

No piece reads on past the end of a word, so the machine restarts at each
word, and a task keeps the paths of the words it has met.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.vocabulary import SPACE, Vocabulary, merge, read_vocabulary
from tallyspark.sources.tables import read_table

# Paths a task remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 800_000
LONGEST_REMEMBERED = 64


class KnownPaths(dict):
    """Piece ids of words, found when first asked for and kept for short words.

    No piece reads across two characters that are neighbours in none. So a last
    sign such as a comma is looked up apart, and its word is searched once.
    """

    def __init__(self, find: Callable[[str], list[int]], neighbours: set[str]):
        super().__init__()
        self.find, self.neighbours = find, neighbours

    def __missing__(self, word: str) -> bytes:
        if (1 < len(word) <= LONGEST_REMEMBERED and word[-1] != SPACE
                and word[-2:] not in self.neighbours):
            path = self[word[:-1]] + self[word[-1]]
        else:
            path = array("i", self.find(word)).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = path
        return path


class PieceTransducer:
    """The composed machine of one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.byte_ids, self.is_bpe = vocabulary.byte_ids, vocabulary.is_bpe
        self.pieces = vocabulary.pieces
        self.weight = [-s for s in vocabulary.scores]
        self.length = [len(p or "") for p in self.pieces]
        self.ids = {p: i for i, p in enumerate(self.pieces) if p}
        self.ranks = {p: self.weight[i] for p, i in self.ids.items()}
        self.alphabet = {p for p in self.ids if len(p) == 1}
        # Reads a word once and writes every piece that ends at each character.
        self.reader = ahocorasick.Automaton()
        for piece, number in self.ids.items():
            if vocabulary.built[number]:
                self.reader.add_word(piece, number)
        self.reader.make_automaton()
        inner = {c for p in self.ids if len(p) > 1 for c in p}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("a piece reads on past the end of a word")
        # A line feed outside every longer piece ends a word as a space does.
        self.lines_apart = "\n" not in inner
        self.words = re.compile(f"{SPACE}*[^{SPACE}\n]+|\n|{SPACE}+" if self.lines_apart
                                else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.widest = max(len(p) for p in self.ids if not p.strip(SPACE)) if SPACE in self.ids else 0
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.edges: dict[tuple[str, bool], list[tuple[str, float, float]]] = {}
        self.known = KnownPaths(self.shortest_path, {p[i:i + 2] for p in self.ids for i in range(len(p) - 1)})
        # Bytes of each piece for decoding, the space marks read as spaces.
        self.output = [(p or "").replace(SPACE, " ").encode() for p in self.pieces]
        for value, number in enumerate(self.byte_ids):
            self.output[number] = bytes([value])

    def _edge(self, piece: str, right: bool) -> list[tuple[str, float, float]]:
        """What stood at one end of a piece while it was merged, latest first.

        Each entry is a part with the ranks of the merges that built and consumed it.
        """
        key = (piece, right)
        if key not in self.edges:
            found, until = [], inf
            while len(piece) > 1:
                built = self.ranks[piece]
                found.append((piece, built, until))
                piece, until = merge(piece, self.ranks, whole=False)[right], built
            self.edges[key] = [*found, (piece, -inf, until)]
        return self.edges[key]

    def may_follow(self, first: int, second: int) -> bool:
        """Whether merging leaves a border between two neighbouring pieces."""
        ranks, key = self.ranks, (first, second)
        if key not in self.neighbours:
            self.neighbours[key] = not any(
                a + b in ranks and max(built, born, ranks[a + b]) < left_until
                and max(built, born, ranks[a + b]) <= right_until
                for a, built, left_until in self._edge(self.pieces[first], True)
                for b, born, right_until in self._edge(self.pieces[second], False))
        return self.neighbours[key]

    def shortest_path(self, word: str) -> list[int]:
        """Piece ids of a normalised word on its cheapest path."""
        if not self.alphabet.issuperset(word):
            # Bytes stand for a character without a piece; both sides are words of their own.
            path, start = [], 0
            for end, char in enumerate(word):
                if char not in self.alphabet:
                    path += self.shortest_path(word[start:end])
                    path += [self.byte_ids[b] for b in char.encode()]
                    start = end + 1
            return path + self.shortest_path(word[start:])
        if not self.is_bpe:
            return self._lightest_path(word)
        return self._after_spaces(word) if word.startswith(SPACE * 2) else self._open_path(word)

    def _lightest_path(self, word: str) -> list[int]:
        """The path of least total weight, its arcs relaxed from left to right."""
        cost, last = [0.0] + [inf] * len(word), [-1] * (len(word) + 1)
        for end, piece in self.reader.iter(word):
            total = cost[end + 1 - self.length[piece]] + self.weight[piece]
            if total < cost[end + 1]:
                cost[end + 1], last[end + 1] = total, piece
        return self._trace(last)

    def _open_path(self, word: str) -> list[int]:
        """The path of a merge vocabulary, whose arcs weigh nothing or are missing.

        Each beginning of a word has one path, so the first arc that fits is kept.
        """
        neighbours, length = self.neighbours, self.length
        last = [-1] * (len(word) + 1)
        for end, piece in self.reader.iter(word):
            end += 1
            if last[end] < 0:
                start = end - length[piece]
                if start:
                    fits = neighbours.get((last[start], piece))
                    if fits is None:
                        fits = self.may_follow(last[start], piece)
                    if not fits:
                        continue
                last[end] = piece
        return self._trace(last)

    def _trace(self, last: list[int]) -> list[int]:
        """The pieces of a path, from the last piece of each beginning of the word."""
        path, end = [], len(last) - 1
        while end:
            path.append(last[end])
            end -= self.length[last[end]]
        return path[::-1]

    def _after_spaces(self, word: str) -> list[int]:
        """Path of a word after several spaces in a merge vocabulary.

        Runs of spaces merge last and at equal ranks, where their order decides.
        """
        bare = word.lstrip(SPACE)
        run, path = word[:len(word) - len(bare)], []
        if bare:
            path = self._open_path(SPACE + bare)
            if self.pieces[path[0]] == SPACE:
                path = path[1:]
            else:
                run = run[1:]
        return [self.ids[SPACE * size] for size, count in self.merge_spaces(len(run))
                for _ in range(count)] + path

    def merge_spaces(self, length: int) -> list[tuple[int, int]]:
        """What merging makes of a run of spaces: sizes of pieces, and how many of each follow.

        Equal neighbours merge from the left, all at one rank, so a run of equal
        pieces is halved in one step unless a piece just made would merge first.
        If that gives a widest piece, which never merges, before untouched spaces,
        these go the same way.
        """
        def rank(*sizes: int) -> float:
            return self.ranks.get(SPACE * sum(sizes), inf) if sum(sizes) <= self.widest else inf

        runs = [(1, length)] if length else []
        while True:
            options = [(rank(size, size), 2 * i) for i, (size, count) in enumerate(runs) if count > 1]
            options += [(rank(a, b), 2 * i + 1) for i, ((a, _), (b, _)) in enumerate(zip(runs, runs[1:]))]
            lowest, place = min(options, default=(inf, 0))
            if lowest == inf:
                return runs
            i, border = divmod(place, 2)
            size, count = runs[i]
            if border:
                other, more = runs[i + 1]
                new = [(size, count - 1), (size + other, 1), (other, more - 1)]
                runs[i:i + 2] = new
            else:
                sooner = min(rank(2 * size, size), rank(2 * size, 2 * size),
                             rank(runs[i - 1][0], 2 * size) if i else inf) <= lowest
                pairs = 1 if sooner else count // 2
                runs[i:i + 1] = [(2 * size, pairs), (size, count - 2 * pairs)]
            joined: list[tuple[int, int]] = []
            for size, count in runs:
                if joined and joined[-1][0] == size:
                    joined[-1] = (size, joined[-1][1] + count)
                elif count:
                    joined.append((size, count))
            runs = joined
            if len(runs) == 2 and runs[0][0] == self.widest and runs[1][0] == 1:
                same = max(runs[1][1] // self.widest - 2, 0)
                runs = [(self.widest, runs[0][1] + same), (1, runs[1][1] - same * self.widest)]

    def encode(self, text: str) -> bytes:
        """Piece ids of a text as 32-bit integers; an empty text has none."""
        return b"".join(map(self.known.__getitem__, self.split(text))) if text else b""

    def split(self, text: str) -> list[str]:
        """The words of a text, each with the space marks before it."""
        marked = SPACE + text.replace(" ", SPACE)
        if SPACE * 2 in marked or "\0" in marked:
            return self.words.findall(marked)
        # Without runs of spaces, plain splits find the same words sooner.
        marked = marked.replace(SPACE, f"\0{SPACE}")
        return (marked.replace("\n", "\0\n\0") if self.lines_apart else marked).split("\0")

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids; broken bytes become replacement characters."""
        output = self.output
        return b"".join([output[i] for i in ids]).decode(errors="replace")[1:]


@lru_cache(maxsize=2)
def _machine(vocabulary: Vocabulary) -> PieceTransducer:
    """The machine of a vocabulary, built once in each Python worker."""
    return PieceTransducer(vocabulary)


def encode_text(text: Column, vocabulary: Vocabulary) -> Column:
    """Piece ids of a text as an array. A null text counts as an empty one, which has no ids."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        machine = _machine(vocabulary)
        coded = [machine.encode(t or "") for t in texts.to_pylist()]
        offsets = np.zeros(len(coded) + 1, np.int32)
        np.cumsum([len(c) // 4 for c in coded], out=offsets[1:])
        return pa.ListArray.from_arrays(
            pa.array(offsets), pa.array(np.frombuffer(b"".join(coded), np.int32)))

    return encode(text)


def decode_pieces(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of an array of piece ids; null gives an empty text."""

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        machine = _machine(vocabulary)
        values, offsets = arrays.values.to_numpy(), arrays.offsets.to_numpy()
        return pa.array([machine.decode(values[a:b].tolist())
                         for a, b in zip(offsets, offsets[1:])], pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Documents with their piece ids in ``token_ids`` and the count in ``n_tokens``.

    Columns of these names that the documents already have are replaced.
    """
    vocabulary = read_vocabulary(model)
    return (docs.withColumn("token_ids", encode_text(F.col("text"), vocabulary))
            .withColumn("n_tokens", F.size("token_ids").cast("bigint")))


def encoded_corpus(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and say whether its text came back.

    A text that holds the space mark itself comes back with a space there, so
    ``restored`` is false.
    """
    vocabulary = read_vocabulary(model)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = encode_documents(docs, model)
    return coded.select(
        "doc_id", "n_tokens", "token_ids",
        (decode_pieces(F.col("token_ids"), vocabulary)
         == F.coalesce("text", F.lit(""))).alias("restored"))

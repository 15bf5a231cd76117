"""Score documents by the likelihood of all their subword segmentations.

An existing piece vocabulary gives the arcs of a lattice over each word. The
probability of a word is the sum over every way to build it from pieces, found
by a forward recursion in log space; that of a document is the product over
its words and its end. Pieces never cross words, so each different word is
scored once for the whole corpus.

The vocabulary's own scores order the pieces and give the first weights. The
training documents then correct them: each pass counts how often the lattice
uses a piece in all training words and turns the counts into probabilities.

A word that training has seen is one more arc of its own, weighed by its
frequency in documents of the same class (their language) and in all. The
lattice keeps the share that words met only once suggest for new words. A
document is scored under the class that its frequent words fit best, times the
share of that class, so the scores stay probabilities.

Beside it stands a plain word model with add-one smoothing as a yardstick.
Words are runs of characters other than ASCII white space with A-Z in lower
case; each document ends with one more token. A null text is an empty one: it
has only that token.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from math import log, log10

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arcs import PieceReader
from tallyspark.llm.vocabulary import SPACE, Vocabulary, read_vocabulary
from tallyspark.session import checkpoint_root
from tallyspark.sources.tables import read_table

# Passes over the training words that refine the piece weights.
PASSES = 2
# Words more frequent than one in this many tokens travel to every task, so
# there are never more of them than this number.
FREQUENT_ONE_IN = 2_000_000
# Pieces' worth of trust in the vocabulary's own weights.
PRIOR_PIECES = 10_000.0
# Classes with word frequencies of their own; the others share one more.
MOST_CLASSES = 15
# Of the share of seen words, how much follows the class rather than all documents.
OWN_CLASS = 0.95
# Different words a task counts before it hands them on.
COUNTED_WORDS = 400_000
# Characters of words whose lattices are worked out together.
LATTICE_CHARS = 500_000

_END = b""


@lru_cache(maxsize=2)
def _reader(vocabulary: Vocabulary) -> PieceReader:
    """The reader of a vocabulary, built once in each Python worker."""
    return PieceReader(vocabulary.pieces)


class Lattice:
    """All segmentations of many words."""

    def __init__(self, words: list[str], vocabulary: Vocabulary):
        self.arcs = _reader(vocabulary).arcs([SPACE + w for w in words])
        self.reach = np.full(self.arcs.places, -np.inf)

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability over all its segmentations."""
        arcs, reach = self.arcs, self.reach
        reach[arcs.first] = 0.0
        for a, b in arcs.levels:
            total = reach[arcs.start[a:b]] + weights[arcs.piece[a:b]]
            ends = arcs.end[a:b]
            heads = np.flatnonzero(np.diff(ends, prepend=-1))
            top = np.maximum.reduceat(total, heads)
            spread = np.repeat(top, np.diff(heads, append=b - a))
            reach[ends[heads]] = top + np.log(np.add.reduceat(np.exp(total - spread), heads))
        return reach[arcs.final]

    def usage(self, weights: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur ``times`` times."""
        self.forward(weights)
        arcs, mass = self.arcs, np.zeros(self.arcs.places)
        used = np.zeros(len(arcs.piece))
        mass[arcs.final] = times
        for a, b in reversed(arcs.levels):
            start, end = arcs.start[a:b], arcs.end[a:b]
            share = mass[end] * np.exp(
                self.reach[start] + weights[arcs.piece[a:b]] - self.reach[end])
            used[a:b] = share
            mass[start] += share
        return np.bincount(arcs.piece, used, len(weights))


def first_weights(vocabulary: Vocabulary) -> np.ndarray:
    """Log probabilities from the vocabulary's scores.

    Scores of a unigram vocabulary are log probabilities already. A merge
    vocabulary only ranks its pieces; frequencies fall with the rank. Bytes
    share a small part of the whole.
    """
    usable = np.array([bool(p) for p in vocabulary.pieces])
    scores = np.array(vocabulary.scores)
    if vocabulary.is_bpe:
        scores = -np.log(np.argsort(np.argsort(-scores, kind="stable")) + 10.0)
    share = np.where(usable, np.exp(scores), 0.0)
    return _with_bytes(share / share.sum(), 1e-5)


def _with_bytes(share: np.ndarray, of_bytes: float) -> np.ndarray:
    with np.errstate(divide="ignore"):
        pieces = np.log(share * (1 - of_bytes))
    return np.concatenate([pieces, np.arange(5) * log(of_bytes / 256)])


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[list[str], pa.RecordBatch]]:
    """Rows of a batch in runs of bounded text, with their words."""
    words = [w.decode() for w in batch["word"].to_pylist()]
    begin = size = 0
    for i, word in enumerate(words):
        size += len(word)
        if size >= LATTICE_CHARS:
            yield words[begin:i + 1], batch.slice(begin, i + 1 - begin)
            begin, size = i + 1, 0
    if begin < len(words):
        yield words[begin:], batch.slice(begin)


def class_names(docs: DataFrame) -> list[str]:
    """The most frequent classes of the training documents; all others share one more."""
    rows = (docs.where(~F.col("held_out") & F.col("class").isNotNull())
            .groupBy("class").count().orderBy(F.desc("count"), "class").limit(MOST_CLASSES))
    return [r["class"] for r in rows.collect()]


def word_counts(docs: DataFrame, classes: list[str]) -> DataFrame:
    """Every different ``word`` of the corpus with its counts in training documents.

    ``n`` counts all of them and ``by_class`` those of each class. The empty
    word stands for the ends of documents. Words are counted within each task
    before they are shuffled.
    """
    number = {name: i for i, name in enumerate(classes)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict[int, Counter] = defaultdict(Counter)

        def handed() -> Iterator[pa.RecordBatch]:
            for kind, words in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(words), pa.binary()), pa.array([kind] * len(words), pa.int32()),
                     pa.array(list(words.values()), pa.int64())], names=["word", "kind", "n"])
            counts.clear()

        for batch in batches:
            for text, kind, waits in zip(batch["text"].cast(pa.binary()).to_pylist(),
                                         batch["class"].to_pylist(),
                                         batch["held_out"].to_pylist()):
                words = (text or b"").lower().split()
                words.append(_END)
                if waits:
                    counts[0].update(dict.fromkeys(words, 0))
                else:
                    counts[number.get(kind, len(classes))].update(words)
                if sum(map(len, counts.values())) >= COUNTED_WORDS:
                    yield from handed()
        yield from handed()

    return (docs.select("text", "class", "held_out")
            .mapInArrow(count, "word binary, kind int, n bigint")
            .groupBy("word").agg(
                F.sum("n").alias("n"),
                F.array(*[F.sum(F.when(F.col("kind") == i, F.col("n")).otherwise(0))
                          for i in range(len(classes) + 1)]).alias("by_class")))


def learn_weights(words: DataFrame, vocabulary: Vocabulary, passes: int = PASSES) -> np.ndarray:
    """Log probabilities of the pieces, learnt from word counts.

    What comes back to the caller is one number for each piece.
    """
    prior = first_weights(vocabulary)
    size = len(vocabulary.pieces)
    weights = prior
    for _ in range(passes):
        current = weights

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            used = np.zeros(size + 5)
            for batch in batches:
                for run, rows in _chunks(batch):
                    used += Lattice(run, vocabulary).usage(
                        current, rows["n"].to_numpy().astype(float))
            seen = np.flatnonzero(used)
            yield pa.RecordBatch.from_arrays(
                [pa.array(seen.astype(np.int32)), pa.array(used[seen])], names=["piece", "used"])

        rows = (words.where((F.col("n") > 0) & (F.col("word") != _END))
                .mapInArrow(expect, "piece int, used double")
                .groupBy("piece").agg(F.sum("used").alias("used")).collect())
        used = np.zeros(size + 5)
        for row in rows:
            used[row["piece"]] = row["used"]
        of_bytes = float(used[size:] @ np.arange(5)) + 1.0
        pieces = used[:size] + PRIOR_PIECES * np.exp(prior[:size])
        weights = _with_bytes(pieces / pieces.sum(), of_bytes / (of_bytes + pieces.sum()))
    return weights


def score_words(words: DataFrame, vocabulary: Vocabulary, weights: np.ndarray,
                totals: np.ndarray, novel: float) -> DataFrame:
    """The log10 probability of each word in each class, beside its count.

    ``totals`` are the training tokens of each class and ``novel`` the share
    of tokens that come from the lattice.
    """
    own = (1 - novel) * OWN_CLASS / np.maximum(totals, 1)
    shared = (1 - novel) * (1 - OWN_CLASS) / max(totals.sum(), 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, rows in _chunks(batch):
                new = Lattice(run, vocabulary).forward(weights) + log(novel)
                kinds = rows["by_class"].flatten().to_numpy().reshape(len(run), -1)
                with np.errstate(divide="ignore"):
                    seen = np.log(kinds * own + rows["n"].to_numpy()[:, None] * shared)
                logs = (np.logaddexp(seen, new[:, None]) / log(10)).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [rows["word"], rows["n"], pa.ListArray.from_arrays(
                        pa.array(np.arange(len(run) + 1, dtype=np.int32) * logs.shape[1]),
                        pa.array(logs.ravel()))], names=["word", "n", "scores"])

    return words.mapInArrow(score, "word binary, n bigint, scores array<float>")


def score_documents(docs: DataFrame, held_out: Column, model: str | None = None,
                    kind: str = "lang") -> DataFrame:
    """Score every document by a model of the documents that are not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (the word model) and ``score``
    (the lattice), both log10 probabilities of the whole text. ``kind`` names
    the column of classes for training. Rows with a repeated ``doc_id`` are
    scored as one document.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    vocabulary = read_vocabulary(model)
    docs = docs.select("doc_id", "text", F.col(kind).alias("class"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    classes = class_names(docs)
    counts = word_counts(docs, classes).persist(StorageLevel.DISK_ONLY)
    try:
        seen = F.col("n") > 0
        totals = counts.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(seen).alias("v"),
            F.count_if(F.col("n") == 1).alias("once"),
            *[F.coalesce(F.sum(F.col("by_class")[i]), F.lit(0)).alias(f"n{i}")
              for i in range(len(classes) + 1)]).first()
        by_class = np.array([totals[f"n{i}"] for i in range(len(classes) + 1)], float)
        novel = min(0.5, max(1e-4, totals["once"] / max(totals["n"], 1))) if totals["n"] else 1.0
        words = score_words(counts, vocabulary, learn_weights(counts, vocabulary),
                            by_class, min(novel, 1 - 1e-9)).checkpoint()
    finally:
        counts.unpersist()
    # Fewer than FREQUENT_ONE_IN words can be that frequent.
    frequent = words.where(F.col("n") * FREQUENT_ONE_IN > totals["n"]).toArrow()
    known = spark.sparkContext.broadcast((
        {w: i for i, w in enumerate(frequent["word"].to_pylist())}, frequent["n"].to_numpy(),
        frequent["scores"].combine_chunks().flatten().to_numpy().reshape(-1, len(by_class))))
    prior = np.log10((by_class + 1) / (by_class + 1).sum())
    below = log10(totals["n"] + totals["v"] + 1)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score the frequent words of each text, choose its class, hand on its rare words."""
        places, n, scores = known.value
        logs = np.log10(n + 1.0)
        for batch in batches:
            rows, rare, ends = [], [], [0]
            for text in batch["text"].cast(pa.binary()).to_pylist():
                tokens = (text or b"").lower().split()
                tokens.append(_END)
                found, often = [], []
                for word, times in Counter(tokens).items():
                    place = places.get(word)
                    if place is None:
                        rare.append((word, times))
                    else:
                        found.append(place)
                        often.append(times)
                at, times = np.array(found, int), np.array(often, float)
                total = times @ scores[at] + prior
                best = int(total.argmax())
                rows.append((len(tokens), int(times @ (n[at] > 0)),
                             float(times @ logs[at]) - len(tokens) * below,
                             float(total[best]), best))
                ends.append(len(rare))
            sums = [pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int32()))]
            left, often = zip(*rare) if rare else ((), ())
            rare_words = pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(left, pa.binary()), pa.array(often, pa.int32())],
                    names=["word", "times"]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], *sums, rare_words],
                names=["doc_id", "held_out", "n_tokens", "n_known", "base", "total", "best", "rare"])

    parts = docs.select("doc_id", "held_out", "text").mapInArrow(
        split, f"doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, n_tokens bigint, "
               "n_known bigint, base double, total double, best int, "
               "rare array<struct<word:binary,times:int>>")
    # One row for each rare word; the first of a document carries its sums.
    leads = F.coalesce(F.col("at"), F.lit(0)) == 0
    single = parts.select("*", F.posexplode_outer("rare").alias("at", "one")).select(
        "doc_id", "held_out", "best", F.col("one.word").alias("word"),
        F.col("one.times").alias("times"),
        *[F.when(leads, F.col(c)).alias(c) for c in ("n_tokens", "n_known", "base", "total")])
    times = F.coalesce("times", F.lit(0))
    scored = single.join(words.withColumnRenamed("n", "n_word"), "word", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.coalesce("n_known", F.lit(0)) + F.when(F.col("n_word") > 0, times).otherwise(0))
        .alias("n_known"),
        (F.coalesce("base", F.lit(0.0)) + times * F.log10(F.coalesce("n_word", F.lit(0)) + 1))
        .alias("base"),
        (F.coalesce("total", F.lit(0.0))
         + times * F.coalesce(F.col("scores")[F.col("best")], F.lit(0.0))).alias("total"))
    return scored.groupBy("doc_id", "held_out").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(totals["n"]).cast("bigint").alias("train_tokens"),
        F.sum("base").alias("base_score"), F.sum("total").alias("score"))


def corpus_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the corpus, a seventh of the documents being held out of training by their id."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(docs, held_out)

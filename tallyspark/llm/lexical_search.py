"""Rank all documents for each item of a query set by the terms they share.

A document's impact vector holds, for each term of the query set, the term's
weight (rare terms weigh more) times how strongly the document uses it, long
documents being damped. A score is the sum of the impacts of an item's terms.

Vectors are ordered by length and read in buckets, longest first. By the
Cauchy-Schwarz inequality no score exceeds the vector's length times the
square root of the item's terms, so a bucket too short to reach the item's
k-th best score is passed over. In the others the rarest terms are summed
first, and the same bound on what is left rules most vectors out. The rest are
scored exactly, in integers.

Terms are runs of letters and digits, every character beyond ASCII being one;
only A-Z are put in lower case. Null and empty texts have no terms, belong to
no ranking and count in no statistic. Repeated documents each have a rank.
Items with the same id are one item; items without known terms get no row.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.session import new_work_dir
from tallyspark.sources.tables import read_table

BEST = 50
# Text of the items searched together; the driver and each task hold one such block.
BLOCK_BYTES = 32 << 20
# Terms of an item that are summed before most documents are ruled out.
FOCUS_TERMS = 12
# Share by which lengths are rounded up, more than double precision can lose.
SLACK = 1e-9

# Turns A-Z into a-z and all other ASCII signs but digits and a-z into spaces.
_READ = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order."""
    return (text or "").encode().translate(_READ).split()


class Items(NamedTuple):
    """Some items of the query set: their ids, and their terms as places in ``terms``."""

    ids: list[int | None]
    found: list[np.ndarray]
    terms: dict[bytes, int]


def item_blocks(items: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[Items]:
    """The items in blocks of about ``block_bytes`` of text, one item at least."""
    rows = (items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").distinct()
            .orderBy("item_id").toLocalIterator())
    block, size = Items([], [], {}), 0
    for item_id, group in groupby(rows, key=lambda row: row["item_id"]):
        own = set()
        for row in group:
            size += len(row["text"] or "")
            own.update(terms_of(row["text"]))
        block.ids.append(item_id)
        block.found.append(np.array(
            [block.terms.setdefault(t, len(block.terms)) for t in sorted(own)], np.int64))
        if size >= block_bytes:
            yield block
            block, size = Items([], [], {}), 0
    if block.ids:
        yield block


def _lists(values: np.ndarray, sizes: list[int] | np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def count_terms(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Per document with a term: ``n_terms`` in all, and which of ``terms`` it has how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, places, counts, lengths = [], [], [], []
            for text in batch.column(1).to_pylist():
                words = terms_of(text)
                own = Counter(filter(terms.__contains__, words))
                lengths.append(len(words))
                sizes.append(len(own))
                places.extend(map(terms.__getitem__, own))
                counts.extend(own.values())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()),
                 _lists(np.array(places, np.int32), sizes),
                 _lists(np.array(counts, np.int64), sizes)],
                names=["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        count, "doc_id bigint, n_terms bigint, terms array<int>, counts array<bigint>").where(
        "n_terms > 0")


def weigh_terms(counted: DataFrame, n_terms: int, n_docs: int) -> np.ndarray:
    """Weight of each of the ``n_terms`` terms, from the documents that hold it."""
    held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(t, 0) + 1)))
                     for t in range(n_terms)], np.int64)


def impact_vectors(counted: DataFrame, weights: np.ndarray, n_docs: int, all_terms: int
                   ) -> DataFrame:
    """Impacts of each document's terms, and the length of that vector."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy()
            sizes = np.diff(terms.offsets.to_numpy())
            places = terms.flatten().to_numpy()
            damped = 50 + 50 * batch.column("n_terms").to_numpy() * n_docs // all_terms
            impacts = weights[places] * (
                1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(damped, sizes)))
            squares = np.bincount(np.repeat(np.arange(len(sizes)), sizes),
                                  impacts.astype(float) ** 2, len(sizes))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.sqrt(squares) * (1 + SLACK)),
                 _lists(places, sizes), _lists(impacts, sizes)],
                names=["doc_id", "length", "terms", "impacts"])

    return counted.mapInArrow(
        weigh, "doc_id bigint, length double, terms array<int>, impacts array<bigint>").where(
        "length > 0")


class Bucket:
    """Impact vectors of a batch, longest first, readable by document and by term."""

    def __init__(self, batch: pa.RecordBatch):
        ids = batch.column("doc_id")
        order = np.argsort(-batch.column("length").to_numpy(), kind="stable")
        batch = batch.take(pa.array(order))
        self.lengths = batch.column("length").to_numpy()
        self.ids, self.no_id = (batch.column("doc_id").fill_null(0).to_numpy(),
                                ids.take(pa.array(order)).is_null().to_numpy(zero_copy_only=False))
        terms = batch.column("terms")
        places = terms.flatten().to_numpy()
        rows = np.repeat(np.arange(len(order)), np.diff(terms.offsets.to_numpy()))
        by_term = np.argsort(places, kind="stable")
        self.rows = rows[by_term]
        self.impacts = batch.column("impacts").flatten().to_numpy()[by_term]
        self.known, starts = np.unique(places[by_term], return_index=True)
        self.ends = np.append(starts, len(places))

    def holders(self, term: int, below: int) -> tuple[np.ndarray, np.ndarray]:
        """Those of the first ``below`` documents that hold a term, and their impacts."""
        at = np.searchsorted(self.known, term)
        if at == len(self.known) or self.known[at] != term:
            return self.rows[:0], self.impacts[:0]
        low, high = self.ends[at], self.ends[at + 1]
        high = low + np.searchsorted(self.rows[low:high], below)
        return self.rows[low:high], self.impacts[low:high]

    def search(self, terms: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents whose score is ``least`` or more, and their scores.

        ``terms`` are in order of weight, the heaviest first.
        """
        below = int(np.searchsorted(-self.lengths * math.sqrt(len(terms)), -least, side="right"))
        score = np.zeros(below, np.int64)
        squares = np.zeros(below)
        focus, others = terms[:FOCUS_TERMS], terms[FOCUS_TERMS:]
        for term in focus if below else ():
            rows, impacts = self.holders(term, below)
            score[rows] += impacts
            squares[rows] += impacts.astype(float) ** 2
        rest = np.sqrt(len(others) * np.maximum(self.lengths[:below] ** 2 - squares, 0))
        able = score + rest >= least
        for term in others if able.any() else ():
            rows, impacts = self.holders(term, below)
            hold = able[rows]
            score[rows[hold]] += impacts[hold]
        found = np.flatnonzero(able & (score >= least))
        return found, score[found]


def search_buckets(vectors: DataFrame, items: Items, weights: np.ndarray, least: list[int],
                   best: int) -> DataFrame:
    """The ``best`` documents of each task for each item, if they score ``least`` or more."""
    found_terms = [t[np.argsort(-weights[t], kind="stable")] for t in items.found]
    ids = items.ids

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = list(least)
        nothing = np.zeros(0, np.int64)
        held = [(nothing, nothing, nothing)] * len(ids)
        for batch in batches:
            bucket = Bucket(batch)
            for item, terms in enumerate(found_terms):
                rows, scores = bucket.search(terms, bounds[item])
                if not len(rows):
                    continue
                new = (-scores, ~bucket.no_id[rows] * 1, bucket.ids[rows])
                negative, has_id, doc_ids = (np.concatenate(p) for p in zip(held[item], new))
                order = np.lexsort((doc_ids, has_id, negative))[:best]
                held[item] = negative[order], has_id[order], doc_ids[order]
                if len(order) == best:
                    bounds[item] = max(bounds[item], -int(negative[order[-1]]))
        for item_id, (negative, has_id, doc_ids) in zip(ids, held):
            yield pa.RecordBatch.from_arrays(
                [pa.array([item_id] * len(doc_ids), pa.int64()),
                 pa.array(doc_ids, pa.int64(), mask=has_id == 0), pa.array(-negative, pa.int64())],
                names=["item_id", "doc_id", "score"])

    return vectors.mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def rank_found(found: DataFrame, best: int) -> DataFrame:
    """Number each item's documents by score, then id, and keep the ``best``."""
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "item_id", "rank", "doc_id", "score")


def search_block(docs: DataFrame, items: Items, best: int = BEST) -> DataFrame:
    """Rank the documents for one block of items.

    Vectors are written ordered by length, then searched twice: the longest ones
    alone give each item a score to reach, so that the tasks of the second search
    pass over most buckets from the start.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "search")
    count_terms(docs, items.terms).write.parquet(f"{work}/counted")
    counted = spark.read.parquet(f"{work}/counted")
    n_docs, all_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    weights = weigh_terms(counted, len(items.terms), n_docs)
    impacts = impact_vectors(counted, weights, n_docs, all_terms)
    (impacts.repartitionByRange(F.desc("length"), "doc_id")
     .sortWithinPartitions(F.desc("length"), "doc_id")
     .withColumn("bucket", F.spark_partition_id()).write.parquet(f"{work}/vectors"))
    vectors = spark.read.parquet(f"{work}/vectors")

    def search(some: DataFrame, least: list[int]) -> DataFrame:
        return rank_found(search_buckets(some.drop("bucket"), items, weights, least, best), best)

    first = search(vectors.where("bucket = 0"), [1] * len(items.ids)).where(
        F.col("rank") == best).select("item_id", "score")
    reached = dict(first.collect())
    return search(vectors, [reached.get(i, 1) for i in items.ids])


def search_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item, as ``item_id``, ``rank``, ``doc_id``, ``score``."""
    found = [search_block(docs, block, best) for block in item_blocks(items)]
    nothing = docs.sparkSession.createDataFrame(
        [], "item_id bigint, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.union, found) if found else nothing


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents nearest to each benchmark item, for contamination and retrieval checks."""
    return search_documents(read_table(spark, data_dir, "documents"),
                            read_table(spark, data_dir, "benchmark"))

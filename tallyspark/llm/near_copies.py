"""Find near-duplicate documents by joining MinHash signatures on their parts.

A document is the set of its word shingles. Its signature has 50 lanes of 16
bits, each from the smallest value of one hash function, so two documents
agree in a lane about as often as their sets overlap. The lanes are split into
10 parts of 5. Two signatures that differ in at most 19 lanes differ in at
most one lane of some part (pigeonhole), so every part is indexed once for
each lane that may be wrong, by the other four. No such pair is missed.

Pairs found this way are confirmed on the full sets. At a similarity of 0.8
about one pair in a million differs by two lanes in all ten parts. Before texts
are fetched, a small sketch rules most other pairs out: it holds the parity of
the hashes that fall on each of its bits, so two sketches never differ in more
bits than their sets in members. No similar pair fails this test.

Documents with equal sets are one node of the graph from the start. Within a
bucket, all nodes are first compared with its smallest one. Afterwards only
nodes that are still in different components are compared, so a bucket full
of copies costs as many comparisons as it has members, not its square.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.session import checkpoint_root
from tallyspark.sources.tables import read_table

LANES = 50
PART_LANES = 5
SKETCH_NUMBERS = 8
SIMILAR_PERCENT = 80

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(7).integers(1, 2**63, LANES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(raw: bytes, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    Words are runs of bytes other than ASCII white space, A-Z in lower case. A
    text of fewer words than ``size`` is one shingle; one without words has none.
    """
    words = raw.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for at in range(size):
        total = (total ^ (total >> np.uint64(29))) * _MIX + hashes[at:at + len(total)]
    return np.unique(total)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The 16-bit lanes of a set of hashes."""
    least = np.full(LANES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 4096):
        values = hashes[at:at + 4096, None] * _FACTORS
        np.minimum(least, values.min(axis=0), out=least)
    return ((least * _MIX) >> np.uint64(48)).astype(np.uint16).view(np.int16)


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """For each of 512 bits, whether an odd number of hashes falls on it."""
    counts = np.bincount((hashes >> np.uint64(40)).astype(np.int64) % (64 * SKETCH_NUMBERS),
                         minlength=64 * SKETCH_NUMBERS)
    return np.packbits((counts % 2).astype(np.uint8)).view(np.int64)


def _lists(rows: list[np.ndarray], width: int, kind: type) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.arange(len(rows) + 1, dtype=np.int32) * width),
        pa.array(np.concatenate(rows) if rows else np.empty(0, kind)))


def shingle_signature(text: Column, size: int) -> Column:
    """Number of shingles, a digest of their set, the lanes of its signature, and its sketch."""

    @F.arrow_udf("n_shingles bigint, digest binary, lanes array<smallint>, sketch array<bigint>")
    def sign(texts: pa.Array) -> pa.Array:
        counts, digests, lanes, sketches = [], [], [], []
        for raw in texts.cast(pa.binary()).to_pylist():
            hashes = shingle_hashes(raw or b"", size)
            counts.append(len(hashes))
            digests.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
            lanes.append(signature(hashes))
            sketches.append(parity_sketch(hashes))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
             _lists(lanes, LANES, np.int16), _lists(sketches, SKETCH_NUMBERS, np.int64)],
            names=["n_shingles", "digest", "lanes", "sketch"])

    return sign(text)


def similar_texts(first: Column, second: Column, size: int, percent: int) -> Column:
    """Whether the shingle sets of two texts overlap by at least ``percent`` of their union."""

    @F.arrow_udf("boolean")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        found, known, ours = [], None, None
        for a, b in zip(left.cast(pa.binary()).to_pylist(), right.cast(pa.binary()).to_pylist()):
            if a != known:
                known, ours = a, shingle_hashes(a, size)
            theirs = shingle_hashes(b, size)
            common = len(np.intersect1d(ours, theirs, assume_unique=True))
            found.append(100 * common >= percent * (len(ours) + len(theirs) - common))
        return pa.array(found, pa.bool_())

    return compare(first, second)


def _index_keys(lanes: Column) -> Column:
    """One key for each part and each lane of it that may be wrong."""
    def key(i: Column) -> Column:
        start = i - i % PART_LANES
        return F.xxhash64(i, F.concat(
            F.slice(lanes, start + 1, i % PART_LANES),
            F.slice(lanes, i + 2, PART_LANES - 1 - i % PART_LANES)))

    return F.transform(F.sequence(F.lit(0), F.lit(LANES - 1)), key)


def _may_be_similar(percent: int) -> Column:
    """Whether the sets behind ``about_a`` and ``about_b`` can be similar, by size and sketch."""
    a, b = F.col("about_a"), F.col("about_b")
    differing = sum((F.bit_count(a["sketch"][i].bitwiseXOR(b["sketch"][i]))
                     for i in range(SKETCH_NUMBERS)), F.lit(0))
    sizes = a["n_shingles"] + b["n_shingles"]
    return ((100 * F.least(a["n_shingles"], b["n_shingles"])
             >= percent * F.greatest(a["n_shingles"], b["n_shingles"]))
            & ((100 + percent) * differing <= (100 - percent) * sizes))


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs of nodes whose full sets are similar."""
    return (pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
            .where(similar_texts(F.col("text_a"), F.col("text_b"), size, percent))
            .select("a", "b").checkpoint())


def group_near_copies(docs: DataFrame, size: int = 5, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per document with the group of near copies it belongs to.

    Documents are linked when their sets of ``size``-word shingles overlap by
    at least ``percent`` of the union; groups are what links connect. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of
    the group) and ``kept`` (true for that document alone).

    Null texts and texts without words are linked with nothing. Rows without a
    ``doc_id`` are left out, as they cannot be named; of rows with the same
    ``doc_id`` each is returned, in one group if their texts are similar.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    signed = docs.select("doc_id", shingle_signature(F.col("text"), size).alias("s")).select(
        "doc_id", "s.*").checkpoint()
    nodes = (signed.where("n_shingles > 0").groupBy("digest")
             .agg(F.min("doc_id").alias("node"), F.first("lanes").alias("lanes"),
                  F.first(F.struct("n_shingles", "sketch")).alias("about")).checkpoint())
    texts, about = docs.where(F.col("text").isNotNull()), nodes.select("node", "about")

    keys = nodes.select("node", F.explode(_index_keys(F.col("lanes"))).alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most"))
    index = keys.join(shared.where("least < most").select("key", "least"), "key").checkpoint()
    first = index.where("node > least").select(F.col("least").alias("a"), F.col("node").alias("b"))
    near = (first.distinct().join(about.toDF("a", "about_a"), "a")
            .join(about.toDF("b", "about_b"), "b").where(_may_be_similar(percent)))
    links = _confirmed(near.select("a", "b"), texts, size, percent)
    groups = connected_components(links)

    # What is left to compare: nodes of a bucket in different components. The
    # component of the smallest node is the large one where there are copies.
    placed = index.join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    mixed = placed.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.max(F.when(F.col("node") == F.col("least"), F.col("component"))).alias("main"))
    left = (placed.where("node > least").join(mixed.where("low < high").select("key", "main"), "key")
            .join(about, "node").select("key", "node", "component", "main", "about").checkpoint())
    others = left.where("component <> main").select(
        "key", F.col("node").alias("a"), F.col("component").alias("of_a"), F.col("about").alias("about_a"))
    members = left.select("key", "main", F.col("node").alias("b"), F.col("component").alias("of_b"),
                          F.col("about").alias("about_b"))
    second = others.join(members, (others["key"] == members["key"]) & (F.col("of_a") != F.col("of_b"))
                         & ((F.col("of_b") == F.col("main")) | (F.col("a") < F.col("b")))
                         & _may_be_similar(percent))
    second = second.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    groups = connected_components(links.union(_confirmed(second, texts, size, percent)))

    member = nodes.join(groups, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id"))
    joined = signed.join(member, "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         (F.col("doc_id") == component).alias("kept"))


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The documents without those that nearly copy an earlier one, with all their columns."""
    dropped = group_near_copies(docs, size, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the corpus into near copies by four-word shingles."""
    return group_near_copies(read_table(spark, data_dir, "documents"), size=4)

"""Remove passages that other documents contain already.

Texts are cut into variable chunks with a gear rolling hash of the last 16
bytes: of any ``REACH`` places in a row, the one with the smallest hash is a
cut. A cut depends on the text around it alone, so text inserted earlier moves
the chunks but leaves them equal, and no stretch of ``REACH`` bytes is without
one.

A single chunk proves little. So each chunk is compared together with those
after it, up to ``RUN_BYTES`` at least: such a run counts as repeated if one
earlier document, or the text itself further up, holds the whole of it. The
document with the smallest id keeps a run, later ones lose it. Overlapping
runs are removed together if they span ``LEAST_REMOVED`` bytes.

A shared passage of at least ``sure_bytes()``, which 50 words of prose exceed,
is always found. At both of its ends, the part up to a common cut stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.tables import read_table

HASHED_BYTES = 16
REACH = 48
RUN_BYTES = 64
LEAST_REMOVED = 100

_GEAR = np.random.default_rng(11).integers(0, 2**32, 256, np.uint32)


def sure_bytes() -> int:
    """Length from which a shared passage is found wherever its cuts fall."""
    return HASHED_BYTES - 1 + 2 * REACH + RUN_BYTES + LEAST_REMOVED


def cut_chunks(raw: bytes, reach: int = REACH) -> np.ndarray:
    """Borders of the chunks of a text, its ends included; characters stay whole."""
    data = np.frombuffer(raw, np.uint8)
    rolled = _GEAR[data]
    for step in (1, 2, 4, 8):
        rolled[step:] += rolled[:-step] << np.uint32(step)
    least = rolled.astype(np.uint64) << np.uint64(32) | np.arange(len(data), dtype=np.uint64)
    width = 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    places = (least & np.uint64(2**32 - 1)).astype(np.int64) + 1
    cuts = places[np.flatnonzero(np.diff(places, prepend=-1))]
    # Text that repeats itself at short range has equal hashes everywhere: one cut per reach is enough.
    order = np.arange(len(cuts))
    alike = (np.diff(cuts, prepend=-reach) < reach) & (np.diff(rolled[cuts - 1], prepend=0) == 0)
    stretch = (cuts - cuts[np.maximum.accumulate(np.where(alike, 0, order))]) // reach if len(cuts) else cuts
    cuts = cuts[~alike | (np.diff(stretch, prepend=0) != 0)]
    cuts = cuts[cuts < len(data)]
    return np.concatenate([[0], cuts[(data[cuts] & 0xC0) != 0x80], [len(data)]])


def run_ends(cuts: np.ndarray, least: int = RUN_BYTES) -> np.ndarray:
    """For each chunk, the end of the shortest run from it on that has ``least`` bytes.

    Runs at the end of a text that are too short have none, so there are fewer ends than chunks.
    """
    ends = np.searchsorted(cuts, cuts[:-1] + least)
    return cuts[ends[ends < len(cuts)]]


def run_digests(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit digest for each run."""
    return np.fromiter((xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist())),
                       np.uint64, len(ends)).view(np.int64)


def repeated_spans(raw: bytes, elsewhere: np.ndarray, least: int = LEAST_REMOVED
                   ) -> list[tuple[int, int]]:
    """Byte spans covered by runs that occur elsewhere, or earlier in the same text."""
    cuts = cut_chunks(raw)
    ends = run_ends(cuts)
    starts = cuts[:len(ends)]
    digests = run_digests(raw, starts, ends)
    again = np.ones(len(digests), bool)
    again[np.unique(digests, return_index=True)[1]] = False
    again |= np.isin(digests, elsewhere)
    spans: list[tuple[int, int]] = []
    for a, b in zip(starts[again].tolist(), ends[again].tolist()):
        if spans and a < spans[-1][1]:
            spans[-1] = (spans[-1][0], b)
        else:
            spans.append((a, b))
    return [(a, b) for a, b in spans if b - a >= least]


def text_runs(text: Column) -> Column:
    """Distinct digests of the runs of a text; none for a null or short one."""

    @F.arrow_udf("array<bigint>")
    def cut(texts: pa.Array) -> pa.Array:
        found = []
        for raw in texts.cast(pa.binary()).to_pylist():
            cuts = cut_chunks(raw or b"")
            ends = run_ends(cuts)
            found.append(np.unique(run_digests(raw or b"", cuts[:len(ends)], ends)))
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(
            pa.array(offsets), pa.array(np.concatenate([*found, np.empty(0, np.int64)])))

    return cut(text)


def remove_spans(text: Column, elsewhere: Column) -> Column:
    """The text without its repeated passages, and the passages themselves."""

    @F.arrow_udf("text string, passages array<string>")
    def remove(texts: pa.Array, known: pa.Array) -> pa.Array:
        left, removed = [], []
        values, offsets = known.values.to_numpy(), known.offsets.to_numpy()
        for raw, a, b in zip(texts.cast(pa.binary()).to_pylist(), offsets, offsets[1:]):
            if not raw:
                left.append(raw)
                removed.append([])
                continue
            spans = repeated_spans(raw, values[a:b])
            starts, ends = [0, *(e for _, e in spans)], [*(s for s, _ in spans), len(raw)]
            left.append(b"".join(raw[s:e] for s, e in zip(starts, ends)))
            removed.append([raw[s:e].decode() for s, e in spans])
        return pa.StructArray.from_arrays(
            [pa.array(left, pa.binary()).cast(pa.string()),
             pa.array(removed, pa.list_(pa.string()))], names=["text", "passages"])

    return remove(text, elsewhere)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document with its text less the passages of earlier documents.

    Returns ``doc_id``, ``text``, ``repeats`` (whether anything was removed),
    ``removed_chars`` and the removed ``passages`` in order. A null text stays
    null. Documents without an id, or with one id, are never each other's
    earlier documents. A full copy of an earlier document ends up empty.
    """
    docs = docs.select("doc_id", "text")
    runs = docs.select("doc_id", F.explode(text_runs(F.col("text"))).alias("digest"))
    holders = (runs.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
               .where("first < last").select("digest", "first"))
    later = (runs.join(holders, "digest").where("doc_id > first")
             .groupBy("doc_id").agg(F.collect_set("digest").alias("elsewhere")))
    nothing = F.array().cast("array<bigint>")
    cleaned = docs.join(later, "doc_id", "left").select(
        "doc_id", remove_spans(F.col("text"), F.coalesce("elsewhere", nothing)).alias("c"))
    removed = F.aggregate("c.passages", F.lit(0).cast("bigint"), lambda n, p: n + F.length(p))
    return cleaned.select("doc_id", "c.text", (F.size("c.passages") > 0).alias("repeats"),
                          removed.alias("removed_chars"), "c.passages")


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with every repeated passage left in its first document only."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))

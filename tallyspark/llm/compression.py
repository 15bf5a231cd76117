"""Quality rules from compression: reject repetitive or incompressible text.

Natural prose compresses to a predictable share of its size, and the share
falls as the text grows. Text far below the band of its length repeats
itself; text far above it is noise such as base64 or encrypted data. The
whole document is judged, and so is every fixed chunk of it, so that one bad
section in a long document is seen too.

A null text counts as an empty one. An empty text has no ratio and no words,
so no compression limit rejects it, but the word rule does.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.tables import read_table

# (texts of at least this many bytes, lowest ratio, highest ratio): compressed
# size over size at the default zstandard level. Short texts carry the frame
# header, so their upper limit is open.
#
# Alphabetic prose of these lengths measures 0.63, 0.57, 0.51, 0.48, 0.45, 0.44 and 0.42 on average,
# and scripts with three bytes a sign up to 0.1 more. Base64 stays above 0.75 at any length; a form
# letter with a new number in each phrase falls below 0.2.
BANDS = (
    (0, 0.0, 9.0),
    (256, 0.42, 0.90),
    (512, 0.38, 0.81),
    (1024, 0.35, 0.74),
    (2048, 0.33, 0.70),
    (4096, 0.31, 0.67),
    (8192, 0.29, 0.64),
    (16384, 0.26, 0.62),
)
CHUNK_BYTES = 4096
# A document goes when more than this share of its chunks is out of band.
MAX_BAD_CHUNKS = 0.3

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SPACES = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_STATS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
_RATIOS = ("ratio double, min_chunk_ratio double, max_chunk_ratio double, "
           "n_chunks bigint, n_bad_chunks bigint, in_band boolean")


def _records(rows: list[tuple], ddl: str) -> pa.Array:
    """Rows as an Arrow struct array with the fields of a Spark DDL string."""
    kinds = {"bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
    fields = [part.split() for part in ddl.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.StructArray.from_arrays(
        [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)],
        names=[name for name, _ in fields])


def repeated_words(words: Sequence[bytes]) -> int:
    """Words covered by a three-word window that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if seen[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def word_statistics(text: Column) -> Column:
    """Word, symbol, repeated-line and repeated-window counts of a text, as a struct.

    Words are runs of characters other than ASCII white space.
    """

    @F.arrow_udf(_STATS)
    def measure(texts: pa.Array) -> pa.Array:
        lengths = pc.utf8_length(texts).to_pylist()
        rows = []
        for raw, chars in zip(texts.cast(pa.binary()).to_pylist(), lengths):
            raw = raw or b""
            words = raw.split()
            lines = [line for line in raw.split(b"\n") if line.strip()]
            rows.append((
                len(words),
                (chars or 0) - (len(raw) - len(raw.translate(None, _SPACES))),
                len(raw) - len(raw.translate(None, _SYMBOLS)),
                len(lines) - len(set(lines)),
                repeated_words(words),
            ))
        return _records(rows, _STATS)

    return measure(text)


def _limits(size: int, bands: Sequence[tuple[int, float, float]]) -> tuple[float, float]:
    return next((low, high) for least, low, high in reversed(bands) if size >= least)


def judge_ratios(raw: bytes, compressor: zstandard.ZstdCompressor,
                 bands: Sequence[tuple[int, float, float]] = BANDS,
                 chunk_bytes: int = CHUNK_BYTES,
                 max_bad_chunks: float = MAX_BAD_CHUNKS) -> tuple:
    """Ratios of one text and of its chunks, and whether they lie in their bands.

    A last chunk of under half the chunk size is judged with the one before.
    """
    if not raw:
        return None, None, None, 0, 0, True

    def share(part: bytes) -> tuple[float, bool]:
        ratio = len(compressor.compress(part)) / len(part)
        low, high = _limits(len(part), bands)
        return ratio, low <= ratio <= high

    whole, fits = share(raw)
    cuts = list(range(0, max(1, len(raw) - chunk_bytes // 2), chunk_bytes))
    if len(cuts) == 1:
        return whole, whole, whole, 1, int(not fits), fits
    parts = [share(raw[a:b]) for a, b in zip(cuts, [*cuts[1:], len(raw)])]
    ratios, bad = [r for r, _ in parts], sum(not ok for _, ok in parts)
    return (whole, min(ratios), max(ratios), len(parts), bad,
            fits and bad <= max_bad_chunks * len(parts))


def compression_bands(text: Column, bands: Sequence[tuple[int, float, float]] = BANDS,
                      chunk_bytes: int = CHUNK_BYTES,
                      max_bad_chunks: float = MAX_BAD_CHUNKS) -> Column:
    """Compression ratios of a text and ``in_band``, the verdict on them, as a struct."""

    @F.arrow_udf(_RATIOS)
    def judge(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor()
        return _records([
            judge_ratios(raw or b"", compressor, bands, chunk_bytes, max_bad_chunks)
            for raw in texts.cast(pa.binary()).to_pylist()
        ], _RATIOS)

    return judge(text)


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per document: word statistics, compression ratios and ``kept``.

    ``base_failed`` marks texts of under 50 words or with over half their
    words in repeated windows; ``kept`` needs that rule and the bands to pass.
    Only ``doc_id`` and ``text`` are read, so further columns do no harm.
    """
    judged = docs.select("doc_id", word_statistics(F.col("text")).alias("s"),
                         compression_bands(F.col("text")).alias("c"))
    failed = ((F.col("s.n_words") < MIN_WORDS)
              | (100 * F.col("s.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("s.n_words")))
    return judged.select("doc_id", "s.*", failed.alias("base_failed"),
                         (~failed & F.col("c.in_band")).alias("kept"), "c.*")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass every quality rule, with all their columns."""
    stats, ratios = word_statistics(F.col("text")), compression_bands(F.col("text"))
    return docs.where(
        (stats["n_words"] >= MIN_WORDS)
        & (100 * stats["n_repeat_words"] <= MAX_REPEATED_PERCENT * stats["n_words"])
        & ratios["in_band"])


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of the corpus by its words and compression ratios."""
    return judge_documents(read_table(spark, data_dir, "documents"))

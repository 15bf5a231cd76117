"""Store a corpus as token ids in grammar-compressed shards, readable in parts.

Texts are encoded with a byte-level merge vocabulary, each document ending with
an end id. Documents are written in order of their ids. A shard takes whole
documents until it holds ``SHARD_TOKENS`` ids, then Re-Pair replaces frequent
pairs of neighbouring ids by new symbols, again and again, in rounds: each round
takes the most frequent partner of every symbol. The shard keeps one rule per
new symbol, how many ids each symbol stands for, and what is left of the
sequence. With these lengths a reader finds any stretch of ids and expands only
the symbols that cover it.

Shards are rows of a Parquet table. Symbols take two bytes, so a vocabulary may
have 65,536 ids. A null text counts as an empty one: it gives the end id alone.
Documents with the same id follow each other; a null id comes first.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyspark.llm.batches import batches_of, rows_of
from tallyspark.session import new_work_dir
from tallyspark.sources.tables import read_table

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
SHARD_TOKENS = 1 << 20
SYMBOLS = 1 << 16
# A pair needs so many uses in a shard to get a rule.
LEAST_USES = 32
# The share of symbols that a round must save for another one to follow.
WORTHWHILE = 0.02

# Words whose ids a task remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 1_500_000
LONGEST_REMEMBERED = 64

SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTERS = "A-Za-zÀ-ÖØ-öø-ʯЀ-ҁҊ-ԯ"
# Parts of a text that the vocabulary's own splitting never joins: a new part begins
# where space follows something else, or where a sign that is no letter ends a word.
_PARTS = re.compile(f"[{SPACES}]*[{LETTERS}]+(?=[\x00-@])|[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")


# Byte-level vocabularies write printable bytes as the Latin-1 signs of their numbers, and
# the others, in order, as the signs from 256 on.
BYTE_SIGNS = {byte: 256 + n for n, byte in enumerate(
    b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}
BLANK = chr(BYTE_SIGNS[ord(" ")])
# White space other than single blanks and line feeds, which :func:`split_text` leaves to _PARTS.
_OTHER_SPACE = re.compile("[\0\t\x0b-\r" + SPACES[4:] + "]")
_RUNS = ("  ", " \n", "\n ", "\n\n")


def split_text(text: str) -> list[str]:
    """Parts of a text that can be encoded one by one; a blank belongs to the part after it."""
    if any(run in text for run in _RUNS) or _OTHER_SPACE.search(text):
        return _PARTS.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


class PartIds(dict):
    """Ids of the parts of texts, two bytes each, worked out when first asked for."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        # Control strings inside a text are ordinary text.
        self.tokenizer.encode_special_tokens = True
        self.merges = self.tokenizer.model

    def __missing__(self, part: str) -> bytes:
        if part.removeprefix(" ").isalpha():
            # Letters, perhaps after a blank, are one word: the merges can read it as it is.
            signs = (part.replace(" ", BLANK) if part.isascii()
                     else part.encode().decode("latin-1").translate(BYTE_SIGNS))
            ids = array("H", [token.id for token in self.merges.tokenize(signs)]).tobytes()
        else:
            # A word and the signs after it are looked up apart, so each word is encoded once.
            words = _PARTS.findall(part)
            ids = (b"".join(map(self.__getitem__, words)) if len(words) > 1 else
                   array("H", self.tokenizer.encode(part, add_special_tokens=False).ids).tobytes())
        if len(part) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[part] = ids
        return ids


class TextEncoder:
    """Encodes texts part by part, remembering the parts it has met."""

    def __init__(self, definition: str):
        self.known = PartIds(definition)

    def encode(self, text: str) -> bytes:
        """Ids of a text and the end id, two bytes each."""
        return (b"".join(map(self.known.__getitem__, split_text(text)))
                + END_ID.to_bytes(2, "little"))


@lru_cache(maxsize=2)
def _encoder(definition: str) -> TextEncoder:
    """The encoder of a vocabulary, built once in each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return TextEncoder(definition)


class Grammar(NamedTuple):
    """A sequence of ids, compressed. Symbols below ``len(ids)`` are ids, the others pairs."""

    ids: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` to ``stop``; only symbols between the two are expanded."""
        ends = np.cumsum(self.lengths[self.symbols], dtype=np.int64)
        stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
        if start >= stop:
            return np.zeros(0, "<u4")
        first, last = np.searchsorted(ends, [start, stop - 1], side="right")
        wanted, before = self.symbols[first:last + 1], int(ends[first - 1]) if first else 0
        spelt = self._spell(np.unique(wanted).tolist())
        place, names = np.zeros(SYMBOLS, np.int64), list(spelt)
        place[names[1:]] = np.cumsum(self.lengths[names[:-1]])
        # Where each id of a symbol stands in ``letters``: its place plus how far the symbol is read.
        sizes = self.lengths[wanted]
        begins = ends[first:last + 1] - before - sizes
        letters = np.frombuffer(b"".join(spelt.values()), "<u4")
        found = letters[np.repeat(place[wanted] - begins, sizes) + np.arange(ends[last] - before)]
        return found[start - before:stop - before]

    def _spell(self, symbols: list[int]) -> dict[int, bytes]:
        """What each symbol stands for, as ids of four bytes. Rules only use earlier symbols."""
        size, rules = len(self.ids), self.rules.tolist()
        needed, waiting = set(symbols), list(symbols)
        while waiting:
            symbol = waiting.pop()
            for part in rules[symbol - size] if symbol >= size else ():
                if part not in needed:
                    needed.add(part)
                    waiting.append(part)
        plain = self.ids.astype("<u4")
        spelt: dict[int, bytes] = {}
        for symbol in sorted(needed):
            if symbol < size:
                spelt[symbol] = plain[symbol].tobytes()
            else:
                left, right = rules[symbol - size]
                spelt[symbol] = spelt[left] + spelt[right]
        return spelt


def frequent_pairs(sequence: np.ndarray, least: int) -> np.ndarray:
    """Each symbol's most frequent successor, if the two meet ``least`` times or more.

    Pairs come as ``first << 16 | second``, the most frequent one first.
    """
    pairs = sequence[:-1].astype(np.uint32) << np.uint32(16) | sequence[1:]
    pairs.sort()
    ends = np.append(np.flatnonzero(pairs[1:] != pairs[:-1]), len(pairs) - 1)
    uses, pairs = np.diff(ends, prepend=-1), pairs[ends]
    often = uses >= least
    uses, pairs = uses[often], pairs[often]
    order = np.argsort(-uses, kind="stable")
    _, best = np.unique(pairs[order] >> np.uint32(16), return_index=True)
    return pairs[order][np.sort(best)]


def replace_pairs(sequence: np.ndarray, pairs: np.ndarray, first_name: int) -> np.ndarray:
    """Put the names ``first_name``, ... in the place of pairs; where pairs overlap, the first wins."""
    first, second = pairs >> np.uint32(16), pairs & np.uint32(SYMBOLS - 1)
    partner, name = np.full(SYMBOLS, -1, np.int32), np.zeros(SYMBOLS, np.uint16)
    partner[first], name[first] = second, np.arange(first_name, first_name + len(pairs))
    at = np.flatnonzero(partner[sequence[:-1]] == sequence[1:])
    place = np.arange(len(at))
    begins = np.diff(at, prepend=-2) != 1
    at = at[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
    shorter = sequence.copy()
    shorter[at] = name[sequence[at]]
    stays = np.ones(len(sequence), bool)
    stays[at + 1] = False
    return shorter[stays]


def compress(ids: np.ndarray, least: int = LEAST_USES, worthwhile: float = WORTHWHILE) -> Grammar:
    """Re-Pair: name frequent pairs until too little is gained or no name is left."""
    met = np.zeros(SYMBOLS, bool)
    met[ids] = True
    alphabet = np.flatnonzero(met)
    place = np.zeros(SYMBOLS, np.uint16)
    place[alphabet] = np.arange(len(alphabet))
    sequence, rules, names = place[ids], [np.zeros(0, np.uint32)], len(alphabet)
    while len(sequence) > 1:
        pairs = frequent_pairs(sequence, least)[:SYMBOLS - names]
        if not len(pairs):
            break
        before = len(sequence)
        sequence = replace_pairs(sequence, pairs, names)
        rules.append(pairs)
        names += len(pairs)
        if before - len(sequence) < worthwhile * before:
            break
    named = np.concatenate(rules)
    rule_parts = np.stack([named >> np.uint32(16), named & np.uint32(SYMBOLS - 1)], 1).astype("<u2")
    lengths, done = np.ones(names, "<u4"), len(alphabet)
    for pairs in rules:
        parts = rule_parts[done - len(alphabet):done - len(alphabet) + len(pairs)]
        lengths[done:done + len(pairs)] = lengths[parts[:, 0]] + lengths[parts[:, 1]]
        done += len(pairs)
    return Grammar(alphabet.astype("<u2"), rule_parts, lengths, sequence.astype("<u2"))


SHARD_DDL = ("part int, shard int, first_token bigint, n_tokens bigint, doc_ids array<bigint>, "
             "doc_tokens array<bigint>, ids binary, rules binary, lengths binary, symbols binary")
_SHARD_TYPE = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("first_token", pa.int64()),
    ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int64())),
    *[(name, pa.binary()) for name in ("ids", "rules", "lengths", "symbols")]])


def _shards(rows: Iterator[tuple], definition: str) -> Iterator[tuple]:
    """Shards of one part from its ``(part, doc_id, text)`` rows, which are in order."""
    encoder = _encoder(definition)
    number = first = 0
    doc_ids: list[int | None] = []
    coded: list[bytes] = []
    held = 0

    def shard() -> tuple:
        grammar = compress(np.frombuffer(b"".join(coded), "<u2"))
        return (part, number, first, held, doc_ids, [len(c) // 2 for c in coded],
                *[array.tobytes() for array in grammar])

    for part, doc_id, text in rows:
        doc_ids.append(doc_id)
        coded.append(encoder.encode(text or ""))
        held += len(coded[-1]) // 2
        if held >= SHARD_TOKENS:
            yield shard()
            number, first, held, doc_ids, coded = number + 1, first + held, 0, [], []
    if coded:
        yield shard()


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encode all documents and write their ids to the new table ``path``.

    ``tokenizer`` is the definition file of a byte-level merge vocabulary. The
    file is read here and sent to the tasks. Documents are dealt into ranges of
    their ids, called parts; each part is sorted and written by one task.
    """
    file = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    vocabulary = Tokenizer.from_file(file)
    if vocabulary.get_vocab_size() > SYMBOLS:
        raise ValueError(f"the vocabulary has more than {SYMBOLS} ids")
    definition = vocabulary.to_str()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(_shards(rows_of(batches), definition), _SHARD_TYPE, size=1)

    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                 F.xxhash64("text").alias("tie"))
     .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
     .select(F.spark_partition_id().alias("part"), "doc_id", "text")
     .mapInArrow(pack, SHARD_DDL).write.parquet(path))


def shard_grammar(ids: bytes, rules: bytes, lengths: bytes, symbols: bytes) -> Grammar:
    """The grammar of a stored shard."""
    return Grammar(np.frombuffer(ids, "<u2"), np.frombuffer(rules, "<u2").reshape(-1, 2),
                   np.frombuffer(lengths, "<u4"), np.frombuffer(symbols, "<u2"))


_READ_TYPE = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("begin", pa.int64()),
                        ("n_tokens", pa.int64()), ("token_ids", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` counts the ids of all documents before it; ``token_ids`` are
    unsigned little-endian numbers of four bytes, the end id included.
    """
    shards = spark.read.parquet(path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for part, _, begin, _, doc_ids, sizes, *grammar in rows_of(batches):
                ids, at = shard_grammar(*grammar).expand(), 0
                for doc_id, size in zip(doc_ids, sizes):
                    yield part, doc_id, begin + at, size, ids[at:at + size].tobytes()
                    at += size

        return batches_of(rows(), _READ_TYPE)

    found = shards.mapInArrow(
        unpack, "part int, doc_id bigint, begin bigint, n_tokens bigint, token_ids binary")
    # One row per part, and a part is the work of one task.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return found.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("offset") + F.col("begin")).alias("start"), "n_tokens", "token_ids")


def stored_corpus(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and give each one's place and checksum."""
    path = f"{new_work_dir(spark, 'tokens')}/shards"
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))

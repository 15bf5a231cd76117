"""Fingerprints of documents as sums over their paragraphs.

A paragraph is a line. Each is hashed to a wide vector, and the fingerprint of
a document is the sum of the vectors, every lane modulo a power of two. So the
order of paragraphs does not matter, two fingerprints are equal if the
documents have the same paragraphs the same number of times, and paragraphs
can be added or taken away without the rest of the text.

The first four lanes sum 60-bit hashes of the paragraph; they decide equality.
Further lanes hold one bit from each clause of the paragraph. Their sums differ
little between documents that share most clauses and independently otherwise,
which gives an estimate of likeness with an error of about a tenth. Clauses end
at punctuation and after some words or characters, chosen by their hash, so a
text without punctuation has clauses too and an edit changes only those near it.

Everything runs as Spark expressions. A null text counts as an empty one, which
has one empty paragraph.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.llm.expressions import let

EXACT_LANES = 4
EXACT_BITS = 60
# Three counters of 19 bits share a number; one bit between them takes the carry.
STRIDE = 20
PER_NUMBER = 3
SEEDS = 2

_EXACT = 2**EXACT_BITS - 1
_ONES = sum(1 << STRIDE * i for i in range(PER_NUMBER))
_COUNTERS = (2**(STRIDE - 1) - 1) * _ONES
# Punctuation of any script, but no marks that stand inside words.
_CLAUSE_ENDS = r"[\p{Po}|\n&&[^'’\"#%&*/@\\]]+"
# One word in so many ends a clause too. Longer words are taken by character.
WORDS_TO_END = 8
LONGEST_WORD = 20
LONGEST_CLAUSE = 64


def _sum(values: Column, keep: int) -> Column:
    """Sum with every lane of a number modulo its power of two."""
    return F.aggregate(values, F.lit(0).cast("bigint"),
                       lambda total, x: (total + x).bitwiseAND(F.lit(keep)))


def _hashes(parts: Column, seed: int, keep: int) -> Column:
    return F.transform(parts, lambda part: F.xxhash64(F.lit(seed), part).bitwiseAND(F.lit(keep)))


def _count_bits(hashes: Column) -> Column:
    """How many hashes have each of their 60 lowest bits, three counts to a number."""
    def shifted(by: int) -> Column:
        return F.transform(
            hashes, lambda h: F.shiftrightunsigned(h, by).bitwiseAND(F.lit(_ONES)))

    return F.array(*[_sum(shifted(by), _COUNTERS) for by in range(STRIDE)])


def _clauses(text: Column) -> Column:
    """Short pieces of a text that end where its punctuation or words tell, not at a distance."""
    def marked(unit: Column, gap: str) -> Column:
        ends = F.pmod(F.xxhash64(unit), F.lit(WORDS_TO_END)) == 0
        return F.concat(unit, F.when(ends, F.lit(f"{gap}\n")).otherwise(F.lit(gap)))

    def word(w: Column) -> Column:
        return F.when(w.isin("", "\n"), w).when(F.length(w) > LONGEST_WORD, F.array_join(
            F.transform(F.split(w, ""), lambda c: marked(c, "")), "")).otherwise(marked(w, " "))

    words = F.split(F.regexp_replace(text, _CLAUSE_ENDS, " \n "), " ")
    return F.regexp_extract_all(
        F.array_join(F.transform(words, word), ""), F.lit(rf"[^\n]{{1,{LONGEST_CLAUSE}}}"), F.lit(0))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of numbers."""
    text = F.coalesce(text, F.lit(""))

    def exact(lines: Column) -> Column:
        return F.array(*[_sum(_hashes(lines, i, _EXACT), _EXACT) for i in range(EXACT_LANES)])

    def counters(clauses: Column) -> Column:
        """The number of clauses, then how many have each bit of each of their hashes."""
        return F.concat(F.array(F.size(clauses).cast("bigint")), *[
            let(_hashes(clauses, i, -1), _count_bits) for i in range(SEEDS)])

    return F.concat(let(F.split(text, "\n", -1), exact), let(_clauses(text), counters))


def _moduli(at: Column) -> Column:
    return F.when(at < EXACT_LANES, F.lit(_EXACT)).when(
        at == EXACT_LANES, F.lit(2**31 - 1)).otherwise(F.lit(_COUNTERS))


def add_fingerprints(first: Column, second: Column) -> Column:
    """Fingerprint of the paragraphs of both documents together."""
    return F.transform(F.zip_with(first, second, lambda a, b: a + b),
                       lambda x, at: x.bitwiseAND(_moduli(at)))


def take_fingerprint(whole: Column, part: Column) -> Column:
    """Fingerprint of what is left of a document without some of its paragraphs."""
    # Borrow from the bit above each lane, so that no lane takes from its neighbour.
    guarded = F.transform(whole, lambda x, at: x + F.when(
        at < EXACT_LANES, F.lit(_EXACT + 1)).when(at == EXACT_LANES, F.lit(2**31))
        .otherwise(F.lit(_ONES << (STRIDE - 1))))
    return F.transform(F.zip_with(guarded, part, lambda a, b: a - b),
                       lambda x, at: x.bitwiseAND(_moduli(at)))


def fingerprint_text(vector: Column) -> Column:
    """A fingerprint as hexadecimal text."""
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def _balanced(vector: Column) -> Column:
    """Each counter less its expected value, half the number of clauses."""
    numbers = F.slice(vector, EXACT_LANES + 2, SEEDS * STRIDE)
    middle = F.element_at(vector, EXACT_LANES + 1) / 2
    return F.flatten(F.transform(numbers, lambda x: F.array(*[
        F.shiftrightunsigned(x, STRIDE * i).bitwiseAND(F.lit(2**(STRIDE - 1) - 1)) - middle
        for i in range(PER_NUMBER)])))


def _product(first: Column, second: Column) -> Column:
    return F.aggregate(F.zip_with(first, second, lambda a, b: a * b), F.lit(0.0), lambda t, x: t + x)


def likeness(first: Column, second: Column) -> Column:
    """Estimated share of clauses two documents have in common, from 0 to 1."""
    def compare(a: Column, b: Column) -> Column:
        size = F.sqrt(_product(a, a) * _product(b, b))
        return F.when(size == 0, 0.0).otherwise(
            F.greatest(F.lit(0.0), F.least(F.lit(1.0), _product(a, b) / size)))

    return F.when(first == second, 1.0).otherwise(let(
        _balanced(first), lambda a: let(_balanced(second), lambda b: compare(a, b))))

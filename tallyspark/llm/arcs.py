"""The pieces found in many words at once, as arcs of one graph.

Both the likelihood lattice and the encoding transducer walk this graph. The
words stand in one long text, so every place in it belongs to one word. Arcs
are grouped into levels by the place in their word where they end: an arc only
starts where arcs of earlier levels end, so a level is worked out at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np


class WordArcs(NamedTuple):
    """Arcs sorted by level and word. ``first`` and ``final`` are the ends of each word."""

    piece: np.ndarray
    start: np.ndarray
    end: np.ndarray
    levels: list[tuple[int, int]]
    first: np.ndarray
    final: np.ndarray
    places: int
    codes: np.ndarray


class PieceReader:
    """Finds every piece of a vocabulary in a text by reading it once.

    A character that is no piece itself gets an arc with an id past the
    vocabulary: its size plus the one to four bytes that spell the character.
    """

    def __init__(self, pieces: Sequence[str | None]):
        self.size = len(pieces)
        self.machine = ahocorasick.Automaton()
        for number, piece in enumerate(pieces):
            if piece:
                self.machine.add_word(piece, number)
        self.machine.make_automaton()
        self.lengths = np.array([len(p or "") for p in pieces] + [1] * 5)
        self.single = np.array(sorted(ord(p) for p in pieces if p and len(p) == 1), np.uint32)

    def arcs(self, words: Sequence[str]) -> WordArcs:
        """The arcs of at least one word; no word is empty or holds a plain space."""
        text = " ".join(words)
        found = list(self.machine.iter(text))
        flat = np.fromiter(chain.from_iterable(found), np.int64, 2 * len(found))
        last, piece = flat[0::2], flat[1::2]
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        strange = np.flatnonzero(~np.isin(codes, self.single) & (codes != ord(" ")))
        if len(strange):
            width = 1 + sum((codes[strange] >= top).astype(int) for top in (0x80, 0x800, 0x10000))
            last = np.concatenate([last, strange])
            piece = np.concatenate([piece, self.size + width])
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        final = np.cumsum(sizes + 1) - 1
        first = final - sizes
        place = (np.arange(len(text) + 1) - np.repeat(first, sizes + 1))[last]
        order = np.lexsort((last, place))
        piece, end, place = piece[order], last[order] + 1, place[order]
        heads = np.flatnonzero(np.diff(place, prepend=-1))
        return WordArcs(piece, end - self.lengths[piece], end,
                        list(zip(heads, [*heads[1:], len(end)])), first, final,
                        len(text) + 1, codes)

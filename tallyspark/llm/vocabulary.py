"""Piece vocabularies of SentencePiece model files, as plain data.

The file is read once where the job is planned; operators ship the few
hundred kilobytes to the tasks, so executors need no access to it.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import sentencepiece

# The mark that stands for a space, and that starts a word.
SPACE = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
# Characters that a normaliser with compatibility rules would rewrite.
_PROBE = "ﬁＡ①½"


class Vocabulary(NamedTuple):
    """Pieces by id (None for control, unknown and byte pieces), their scores, and byte ids.

    A merge (BPE) vocabulary also says which pieces merging can build at all.
    """

    pieces: tuple[str | None, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]
    is_bpe: bool
    built: tuple[bool, ...]


def model_path(path: str | None = None) -> str:
    """The given model file, or the default one in the folder ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a model whose normaliser only marks spaces and adds a leading one.

    Raises ``ValueError`` for models with character rewriting rules, collapsed
    spaces or no byte fallback, since their pieces cannot give a text back.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path(path))
    if model.normalize(f"{_PROBE}  a") != f"{SPACE}{_PROBE}{SPACE * 2}a":
        raise ValueError("the model's normaliser rewrites text; only space marks are supported")
    size = model.vocab_size()
    byte_ids = [i for i in range(size) if model.is_byte(i)]
    if len(byte_ids) != 256:
        raise ValueError("the model has no byte fallback")
    plain = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                  or model.is_unused(i)) for i in range(size)]
    scores = tuple(model.get_score(i) for i in range(size))
    pieces = tuple(model.id_to_piece(i) if ok else None for i, ok in enumerate(plain))
    is_bpe = all(s == int(s) for s in scores)
    ranks = {p: -s for p, s in zip(pieces, scores) if p}
    built = tuple(bool(p) and (not is_bpe or len(merge(p, ranks)) == 1) for p in pieces)
    return Vocabulary(pieces, scores, tuple(byte_ids), is_bpe, built)


def merge(text: str, ranks: dict[str, float], whole: bool = True) -> list[str]:
    """Merge the characters of a short text, the pair of lowest rank and place first.

    Without ``whole``, the last two parts of the text are left apart.
    """
    parts = list(text)
    while len(parts) > (1 if whole else 2):
        options = [(ranks[a + b], i)
                   for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not options:
            break
        _, i = min(options)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts

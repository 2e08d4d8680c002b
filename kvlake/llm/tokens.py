"""Token ids of whole texts by a tokenizer file, encoding each word once."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from kvlake.llm.word_ids import ID_TYPE, WordIds

__all__ = ["ID_TYPE", "WordTokenizer", "worker_tokenizer"]

_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+").fullmatch
"""A byte-level BPE never splits a space and letters before it merges."""


def _byte_symbols() -> np.ndarray:
    """The character that stands for each byte in the vocabulary of a byte-level BPE."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = np.zeros(256, dtype="<u4")
    table[printable] = printable
    others = np.flatnonzero(table == 0)
    table[others] = 256 + np.arange(len(others))
    return table


_SYMBOLS = _byte_symbols()


class WordTokenizer:
    """Encodes texts with a ``tokenizers`` file and remembers the ids of words.

    The file must hold a byte-level BPE without normaliser.  Strings of
    special tokens in a text are ordinary text.
    """

    def __init__(self, path: str, slots: int = 1 << 22):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._words = WordIds(self._learn, slots)

    def _learn(self, parts: list[str]) -> Iterator[bytes]:
        """The ids of each part; words go straight to the merges, only the others are searched for places to split."""
        plain = [_WORD(p) is not None for p in parts]
        words = "\0".join([p for p, ok in zip(parts, plain, strict=True) if ok]).encode()
        symbols = _SYMBOLS[np.frombuffer(words, dtype=np.uint8)].tobytes().decode("utf-32-le").split(chr(_SYMBOLS[0]))
        merged = self._tokenizer.model.tokenize
        in_words = (array("I", [token.id for token in merged(word)]).tobytes() for word in symbols)
        others = [p for p, ok in zip(parts, plain, strict=True) if not ok]
        alone = (np.array(r.ids, dtype=ID_TYPE).tobytes() for r in self._tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return (next(in_words if ok else alone) for ok in plain)

    def encode_flat(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after another, and where each text's ids begin (and the end)."""
        return self._words.encode(texts)

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        return self._words.encode_each(texts)


_loaded: dict[str, WordTokenizer] = {}


def worker_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, kept from task to task."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]

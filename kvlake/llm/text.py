"""Vectorised word handling for Arrow batches of texts.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  Words, lines and word windows get 64-bit
fingerprints computed with array arithmetic on the UTF-8 bytes, without one
Python object per word: a run of items is fingerprinted as the difference of
two running sums, scaled back by an inverse power of the base.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
"""Texts are handled in slices of about this many bytes, which bounds the arrays built from them."""

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.default_rng(20240229).integers(0, 1 << 64, 256, dtype=np.uint64)
_tables: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    table = _tables.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, SLICE_BYTES * 2), base, dtype=np.uint64)
        steps[0] = 1
        table = _tables[base] = np.multiply.accumulate(steps)
    return table[:n]


def run_prints(codes: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Fingerprint of each non-empty run ``codes[start:stop]``; equal runs get equal values anywhere."""
    terms = codes * _powers(_BASE, len(codes))
    sums = np.cumsum(terms, dtype=np.uint64)
    total = sums[stop - 1] - sums[start] + terms[start]
    return mix(total * _powers(_INVERSE, len(codes))[start])


def span_prints(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Fingerprint of each non-empty span of bytes."""
    return run_prints(_BYTE_CODES[data], start, stop)


@dataclass
class Words:
    """The words of a slice of texts: byte ranges, fingerprints and where each text begins."""

    data: np.ndarray
    """UTF-8 bytes of all texts, one after another."""
    bounds: np.ndarray
    """Byte offset of each text, and the end."""
    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray
    """Number of words before each text, and in total."""
    prints: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def count_bytes(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each text has."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(sums[self.bounds])

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of every window of ``n`` words inside one text."""
        last = np.repeat(self.first[1:], self.counts) - n
        begin = np.flatnonzero(np.arange(len(self.start)) <= last)
        if not len(begin):
            return begin, np.zeros(0, dtype=np.uint64)
        return begin, run_prints(self.prints, begin, begin + n)

    def covered(self, begin: np.ndarray, n: int) -> np.ndarray:
        """Which words lie in a window of ``n`` words that starts at one of ``begin``."""
        steps = np.zeros(len(self.start) + 1, dtype=np.int64)
        np.add.at(steps, begin, 1)
        np.add.at(steps, begin + n, -1)
        return np.cumsum(steps[:-1]) > 0


def read_words(texts: pa.Array) -> Words:
    """Find the words of every text; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint8), np.zeros(1, np.int64), none, none, np.zeros(1, np.int64), none.astype(np.uint64))
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    word = ~_SPACE[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    full = np.flatnonzero(np.diff(bounds))
    begins[bounds[full]] = word[bounds[full]]
    ends[bounds[full + 1] - 1] = word[bounds[full + 1] - 1]
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    prints = run_prints(_BYTE_CODES[data], start, stop) if len(start) else np.zeros(0, np.uint64)
    return Words(data, bounds, start, stop, np.searchsorted(start, bounds), prints)


def line_prints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and fingerprint of every line that has a word; lines end at a newline or with the text."""
    data, bounds = words.data, words.bounds
    if not len(words.start):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    newline = np.flatnonzero(data == 10)
    start = np.union1d(bounds[:-1][np.diff(bounds) > 0], newline + 1)
    start = start[start < len(data)]
    stop = np.append(start[1:], len(data))
    stop = stop - (data[stop - 1] == 10)
    has_word = np.searchsorted(words.start, start) < np.searchsorted(words.start, stop)
    start, stop = start[has_word], stop[has_word]
    return np.searchsorted(bounds, start, side="right") - 1, run_prints(_BYTE_CODES[data], start, stop)


def field(batch: pa.RecordBatch, path: str) -> pa.Array:
    """A column, or a field of a struct column as ``column.field``."""
    column, *inner = path.split(".", 1)
    return pc.struct_field(batch.column(column), inner) if inner else batch.column(column)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have about ``limit`` bytes together."""
    sizes = pc.fill_null(pc.binary_length(field(batch, column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(batch)], strict=True):
        if b > a:
            yield batch.slice(a, b - a)

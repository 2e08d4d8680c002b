"""Token ids of whole texts by looking up each word in arrays.

A byte-level BPE joins neither across white space that follows a word nor a
letter with the punctuation or the newline next to it, so a text can be cut there and every part
encoded on its own.  Parts recur, hence each worker
encodes a part once.  Parts are known by a 64-bit fingerprint of their bytes,
and their ids lie in one array, without a Python object for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from kvlake.llm.text import SLICE_BYTES, span_prints

ID_TYPE = np.dtype("<u4")


def _ends_in_space() -> np.ndarray:
    """For the last two bytes before white space: whether they may end in white space, also beyond ASCII."""
    table = np.zeros((256, 256), dtype=bool)
    table[:, [9, 10, 11, 12, 13, 32]] = True
    for char in [*"\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000", *map(chr, range(0x2000, 0x200B))]:
        table[tuple(char.encode()[-2:])] = True
    return table


def _ends_in_letter() -> np.ndarray:
    """For the last two bytes before punctuation: whether they end in a letter of ASCII or Latin-1."""
    table = np.zeros((256, 256), dtype=bool)
    table[:, [*range(65, 91), *range(97, 123)]] = True
    for char in map(chr, range(0xC0, 0x100)):
        table[tuple(char.encode())] = char.isalpha()
    return table


_SPACE_BEFORE, _LETTER_BEFORE = _ends_in_space(), _ends_in_letter()
_BYTES = np.arange(256)
_PUNCTUATION = np.isin(_BYTES, list(b".,;:!?)#$%&*"))
_LETTER = np.isin(_BYTES | 32, np.arange(97, 123)) & (_BYTES < 128)
_MAY_BEGIN = _PUNCTUATION | np.isin(_BYTES, [10, 32])


class WordIds:
    """Looks up the ids of texts; ``learn`` gives those of texts seen for the first time.

    ``slots`` is a power of two; parts may fill half of them, then all are forgotten.
    """

    def __init__(self, learn: Callable[[list[str]], Iterable[bytes]], slots: int = 1 << 21):
        self._learn, self._slots = learn, slots
        self._forget()

    def _forget(self) -> None:
        self._prints = np.zeros(self._slots, dtype=np.uint64)  # 0: free
        self._where = np.zeros(self._slots, dtype=np.int64)  # where the ids begin, times 2 ** 32, and their number
        self._ids = np.zeros(1 << 16, dtype=ID_TYPE)
        self._n_ids = self._n_parts = 0

    def _find(self, prints: np.ndarray) -> np.ndarray:
        """The slot that holds each fingerprint, or the free one where it belongs."""
        slot = (prints & np.uint64(self._slots - 1)).astype(np.int64)
        held = self._prints[slot]
        left = np.flatnonzero((held != prints) & (held != 0))
        while len(left):
            slot[left] = (slot[left] + 1) & (self._slots - 1)
            held = self._prints[slot[left]]
            left = left[(held != prints[left]) & (held != 0)]
        return slot

    def _add(self, prints: np.ndarray, encoded: list[bytes]) -> None:
        """Remember the ids of new parts."""
        sizes = np.array([len(e) // ID_TYPE.itemsize for e in encoded], dtype=np.int64)
        ends = self._n_ids + np.cumsum(sizes)
        if ends[-1] > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros(max(int(ends[-1]), len(self._ids)), dtype=ID_TYPE)])
        self._ids[self._n_ids : ends[-1]] = np.frombuffer(b"".join(encoded), dtype=ID_TYPE)
        self._n_ids, self._n_parts = int(ends[-1]), self._n_parts + len(prints)
        left = np.arange(len(prints))
        while len(left):
            slot = self._find(prints[left])
            self._prints[slot] = prints[left]  # of several for one slot the last stays, the others go on
            own = self._prints[slot] == prints[left]
            self._where[slot[own]] = ((ends - sizes) << 32 | sizes)[left[own]]
            left = left[~own]

    def encode(self, texts: pa.Array | list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one text after another, and where each text's ids begin (and the end)."""
        texts = (texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())).cast(pa.large_string()).fill_null("")
        if not len(texts):
            return np.zeros(0, dtype=ID_TYPE), np.zeros(1, dtype=np.int64)
        _, offsets, buffer = texts.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(buffer or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        cuts = np.flatnonzero(_MAY_BEGIN[data])
        cuts = cuts[cuts > 1]
        before = data[cuts - 2], data[cuts - 1]
        cuts = cuts[np.where(_PUNCTUATION[data[cuts]], _LETTER_BEFORE[before], ~_SPACE_BEFORE[before])]
        lines = cuts[data[cuts] == 10] + 1  # after one newline without other white space
        lines = lines[lines < len(data)]
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[cuts] = begins[bounds] = begins[lines[_LETTER[data[lines]]]] = True
        start = np.flatnonzero(begins[:-1])
        stop = np.append(start[1:], len(data))
        ids, sizes = [], [np.zeros(1, dtype=np.int64)]
        groups = np.searchsorted(start, np.arange(0, len(data) + SLICE_BYTES, SLICE_BYTES))
        for a, b in zip(groups, groups[1:]):
            if b > a:
                base, end = start[a], stop[b - 1]
                found, counts = self._encode_parts(data[base:end], start[a:b] - base, stop[a:b] - base)
                ids.append(found)
                sizes.append(counts)
        total = np.cumsum(np.concatenate(sizes))
        return np.concatenate(ids or [np.zeros(0, dtype=ID_TYPE)]), total[np.searchsorted(start, bounds)]

    def _encode_parts(self, data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = np.maximum(span_prints(data, start, stop), np.uint64(1))
        slot = self._find(prints)
        new = np.flatnonzero(self._prints[slot] != prints)
        if len(new):
            if self._n_parts + len(new) > self._slots // 2 and self._n_parts:
                self._forget()
                return self._encode_parts(data, start, stop)
            own, first = np.unique(prints[new], return_index=True)
            raw, new = data.tobytes(), new[first]
            parts = [raw[a:b].decode(errors="replace") for a, b in zip(start[new].tolist(), stop[new].tolist())]
            self._add(own, list(self._learn(parts)))
            slot = self._find(prints)
        where = self._where[slot]
        counts = where & 0xFFFFFFFF
        ends = np.cumsum(counts)
        return self._ids[np.repeat((where >> 32) - ends + counts, counts) + np.arange(ends[-1])], counts

    def encode_each(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        ids, cuts = self.encode(texts)
        data, cuts = ids.tobytes(), (cuts * ID_TYPE.itemsize).tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

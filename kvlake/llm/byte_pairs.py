"""Byte-level BPE by a rank file, with a segment tree over the byte positions of each piece.

Encoding a piece joins, as long as there is one, the pair of neighbouring
tokens with the lowest rank, the leftmost first.  A segment tree over the
piece's bytes holds the rank of the pair that begins at each position, its root
the next pair to join.  A join changes three leaves: its own, that of the token
it swallows and that of the token before it.  The trees of many pieces are
arrays side by side, so that one array operation does a step of all of them.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from kvlake.llm.storage import small_batches
from kvlake.llm.text import slices
from kvlake.llm.word_ids import ID_TYPE, WordIds

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""How texts are cut into pieces; tokens never reach from one piece into another."""

NONE = -1
NO_PAIR = 1 << 62
BLOCK = 1 << 20
"""A tree array has about so many elements at most."""
LONG_PIECE = 1024


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairEncoder:
    """Token ids of texts and back."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self._pairs = pairs
        self._keys = np.array(sorted(pairs), dtype=np.int64)
        self._ranks = np.array([pairs[k] for k in self._keys.tolist()], dtype=np.int64)
        self._findall = regex.compile(SPLIT_PATTERN).findall
        texts = [(t.decode(errors="ignore"), t, r) for t, r in ranks.items()]
        self._tokens = {text: np.array([r], ID_TYPE).tobytes() for text, t, r in texts if text.encode() == t}
        self._words = WordIds(self._by_pieces)

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        return self._words.encode_each(texts)

    def _by_pieces(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, piece by piece; a piece that is a token itself needs no joins."""
        split = list(map(self._findall, texts))
        known = self._tokens | dict(self._encoded(list(set(chain.from_iterable(split)) - self._tokens.keys())))
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]

    def _encoded(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each piece with its ids; pieces of about the same length share the steps."""
        data = [p.encode() for p in pieces]
        sizes = np.array([len(d) for d in data], dtype=np.int64)
        for i in np.flatnonzero(sizes > LONG_PIECE).tolist():
            yield pieces[i], self._join_long(data[i])
        size, least = 4, 0
        while size <= LONG_PIECE:
            same = np.flatnonzero((sizes > least) & (sizes <= size))
            for part in np.array_split(same, len(same) * size // BLOCK + 1):
                rows = part.tolist()
                if rows:
                    flat = np.frombuffer(b"".join([data[i].ljust(size, b"\0") for i in rows]), dtype=np.uint8)
                    tokens = self._byte_ids[flat].reshape(len(rows), size)
                    tokens[np.arange(size) >= sizes[part][:, None]] = NONE
                    yield from zip([pieces[i] for i in rows], _rows(self._join(tokens)), strict=True)
            size, least = size * 2, size

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, ``NO_PAIR`` where they don't join."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where((self._keys[at] == keys) & (left >= 0), self._ranks[at], NO_PAIR)

    def _join(self, tokens: np.ndarray) -> np.ndarray:
        """Join the pairs of each row, whose length is a power of two; joined tokens leave ``NONE`` behind."""
        n, size = tokens.shape
        width = size + 2  # the last two positions stand for "after the end" and "before the start"
        token = np.full((n, width), NONE, dtype=np.int64)
        token[:, :size] = tokens
        following = np.tile(np.arange(1, width + 1), (n, 1))
        previous = np.tile(np.arange(-1, width - 1), (n, 1))
        previous[:, 0] = size + 1
        # a leaf holds rank * size + position, so the smallest value is the leftmost lowest rank
        position = np.arange(size)
        tree = np.full((n, 2 * size), NO_PAIR, dtype=np.int64)
        ranks = self._pair_ranks(token[:, :size], token[:, 1 : size + 1])
        tree[:, size:] = np.where(ranks < NO_PAIR, ranks * size + position, NO_PAIR)
        level = size // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2
        token, following, previous, tree = (x.ravel() for x in (token, following, previous, tree))

        row = np.arange(n)
        while True:
            best = tree[row * 2 * size + 1]
            going = best < NO_PAIR
            row, best = row[going], best[going]
            if not len(row):
                return token.reshape(n, width)[:, :size]
            base = row * width
            at, rank = best % size, best // size
            gone, before = following[base + at], previous[base + at]
            after = following[base + gone]
            token[base + at], token[base + gone] = rank, NONE
            following[base + at], previous[base + after] = after, at
            own = self._pair_ranks(rank, token[base + after])
            earlier = self._pair_ranks(token[base + before], rank)
            node = row * 2 * size
            leaf_before = np.where(before < size, size + before, 0)  # node 0 belongs to no tree
            tree[node + size + gone] = NO_PAIR
            tree[node + size + at] = np.where(own < NO_PAIR, own * size + at, NO_PAIR)
            tree[node + leaf_before] = np.where(earlier < NO_PAIR, earlier * size + before, NO_PAIR)
            node, leaf = np.concatenate([node] * 3), np.concatenate([size + gone, size + at, leaf_before])
            for _ in range(size.bit_length() - 1):
                leaf = leaf >> 1
                tree[node + leaf] = np.minimum(tree[node + 2 * leaf], tree[node + 2 * leaf + 1])

    def _join_long(self, data: bytes) -> bytes:
        """The same for one long piece, whose joins can't share steps with others."""
        n = len(data)
        size = 1 << (n - 1).bit_length()
        token = array("q", self._byte_ids[np.frombuffer(data, dtype=np.uint8)].tolist() + [NONE, NONE])
        following, previous = array("q", range(1, n + 3)), array("q", range(-1, n + 1))
        previous[0] = n + 1
        tree = array("q", [NO_PAIR]) * (2 * size)
        pairs = self._pairs

        def leaf(at: int) -> int:
            left, right = token[at], token[following[at]]
            rank = pairs.get(left << 32 | right, NO_PAIR) if left >= 0 and right >= 0 else NO_PAIR
            return rank * size + at if rank < NO_PAIR else NO_PAIR

        for i in range(n):
            tree[size + i] = leaf(i)
        for i in range(size - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])
        while tree[1] < NO_PAIR:
            rank, at = divmod(tree[1], size)
            gone, before = following[at], previous[at]
            after = following[gone]
            token[at], token[gone] = rank, NONE
            following[at], previous[after] = after, at
            for i in (gone, at, before):
                if i < n:
                    node = size + i
                    tree[node] = leaf(i)
                    while node > 1:
                        node >>= 1
                        tree[node] = min(tree[2 * node], tree[2 * node + 1])
        ids = np.frombuffer(token, dtype=np.int64)
        return ids[ids >= 0].astype(ID_TYPE).tobytes()

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype=ID_TYPE).tolist()))


def _rows(tokens: np.ndarray) -> list[bytes]:
    """The ids that are left in each row."""
    alive = tokens >= 0
    cuts = np.concatenate([[0], np.cumsum(alive.sum(axis=1))]) * ID_TYPE.itemsize
    data, cuts = tokens[alive].astype(ID_TYPE).tobytes(), cuts.tolist()
    return [data[a:b] for a, b in zip(cuts, cuts[1:])]


_loaded: dict[str, PairEncoder] = {}


def worker_encoder(path: str) -> PairEncoder:
    """The encoder of this Python worker, kept from task to task."""
    if path not in _loaded:
        _loaded[path] = PairEncoder(path)
    return _loaded[path]


def _mapped(df: DataFrame, source: str, target: str, convert) -> DataFrame:
    """``df`` with the column ``source`` replaced by the binary column ``target`` that ``convert`` makes of its values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "value"):
                values = pa.array(convert(rows.column("value").to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column("row"), values], ["row", "value"])

    kept = [f for f in df.schema if f.name != source]
    session: SparkSession = df.sparkSession
    small_batches(session)
    packed = df.selectExpr(f"struct({', '.join(f'`{f.name}`' for f in kept)}) AS row", f"`{source}` AS value")
    out = packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, value binary")
    return out.selectExpr("row.*", f"value AS `{target}`")


def encoded(docs: DataFrame, ranks: str) -> DataFrame:
    """Replace ``text`` by ``ids``, its token ids as little-endian unsigned 32-bit integers.

    ``ranks`` is the path of a rank file, which every worker reads.  Every row
    stays, repeated ones too, with all its other columns; a null or empty text
    has no ids.  Memory is bounded by the longest text, not by a group of rows.
    """
    return _mapped(docs, "text", "ids", lambda texts: worker_encoder(ranks).encode(texts))


def decoded(rows: DataFrame, ranks: str) -> DataFrame:
    """Replace ``ids`` by ``text``, the UTF-8 bytes that they stand for; null ids give no bytes."""
    return _mapped(rows, "ids", "text", lambda ids: [worker_encoder(ranks).decode(i or b"") for i in ids])

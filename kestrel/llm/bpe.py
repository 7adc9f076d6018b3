"""Byte-level byte-pair encoding with a given rank file, and decoding.

A text is split into pieces by the tokenizer's pattern. Each piece starts as its single bytes; the
neighbouring pair with the lowest rank, the leftmost of equals, is merged until no pair has a rank.
A segment tree over the byte positions holds the lowest pair rank of every range: its root names
the next merge, and a merge changes only the leaves of the merged pair's live neighbours. Many
pieces are merged side by side, one tree each, in numpy arrays.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: The split pattern that goes with the public byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_PAIR = np.iinfo(np.int64).max
#: A task keeps the ids of pieces it has merged, up to about so many bytes of memory, then starts anew.
REMEMBERED_BYTES = 32 << 20
BYTES_PER_PIECE = 240


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """The pairs of tokens that may be merged, with the rank of the result."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            (ranks[token[:i]] << 32) | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.keys = np.array(sorted(pairs), np.int64)
        self.values = np.array([pairs[k] for k in self.keys.tolist()], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, or ``NO_PAIR``."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.values[at], NO_PAIR)

    def decode(self, ids: bytes | None) -> bytes:
        """The bytes that little-endian unsigned 32-bit ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def merge_pieces(pieces: list[bytes], merges: Merges) -> list[np.ndarray]:
    """The token ids of each piece (at least one byte long), merged side by side."""
    out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(pieces)
    widths: dict[int, list[int]] = {}
    for i, piece in enumerate(pieces):
        widths.setdefault(max(2, 1 << (len(piece) - 1).bit_length()), []).append(i)
    for width, members in widths.items():
        rows = max(1, (1 << 19) // width)
        for first in range(0, len(members), rows):
            some = members[first : first + rows]
            for i, ids in zip(some, _merge_equal_widths([pieces[i] for i in some], width, merges), strict=True):
                out[i] = ids
    return out


def _merge_equal_widths(pieces: list[bytes], width: int, merges: Merges) -> list[np.ndarray]:
    def leaf(rank: np.ndarray, position: np.ndarray) -> np.ndarray:
        known = rank != NO_PAIR
        return np.where(known, np.where(known, rank, 0) * width + position, NO_PAIR)

    n = len(pieces)
    lengths = np.fromiter(map(len, pieces), np.int64, n)
    filled = np.arange(width) < lengths[:, None]
    ids = np.zeros((n, width), np.int64)
    ids[filled] = merges.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    live = filled.copy()
    after = np.tile(np.arange(1, width + 1), (n, 1))
    before = np.tile(np.arange(-1, width - 1), (n, 1))
    # Leaves hold rank * width + position, so the smallest is the leftmost pair of lowest rank.
    tree = np.full((n, 2 * width), NO_PAIR, np.int64)
    rank = merges.rank(ids[:, :-1], ids[:, 1:])
    rank[~filled[:, 1:]] = NO_PAIR
    tree[:, width:-1] = leaf(rank, np.arange(width - 1))
    level = width
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2

    def set_leaf(row: np.ndarray, position: np.ndarray, value: np.ndarray) -> None:
        node = position + width
        tree[row, node] = value
        while node[0] > 1:
            up = node >> 1
            tree[row, up] = np.minimum(tree[row, node], tree[row, node ^ 1])
            node = up

    row = np.flatnonzero(tree[:, 1] != NO_PAIR)
    while len(row):
        best = tree[row, 1]
        merged, left = best // width, best % width
        right = after[row, left]
        beyond = after[row, right]
        ids[row, left] = merged
        live[row, right] = False
        after[row, left] = beyond
        more = beyond < lengths[row]
        before[row[more], beyond[more]] = left[more]
        set_leaf(row, right, np.full(len(row), NO_PAIR))
        ahead = np.full(len(row), NO_PAIR)
        if more.any():
            ahead[more] = merges.rank(merged[more], ids[row[more], beyond[more]])
        set_leaf(row, left, leaf(ahead, left))
        behind = before[row, left]
        has = behind >= 0
        if has.any():
            set_leaf(row[has], behind[has], leaf(merges.rank(ids[row[has], behind[has]], merged[has]), behind[has]))
        row = row[tree[row, 1] != NO_PAIR]
    flat, ends = ids[live], np.cumsum(live.sum(axis=1))
    return np.split(flat, ends[:-1])


class Encoder:
    """Encodes texts one by one and remembers the pieces that it has merged."""

    def __init__(self, merges: Merges, pattern: str = SPLIT_PATTERN):
        self.merges, self.split = merges, regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; new pieces of all texts
        are merged together."""
        pieces = [self.split(text or "") for text in texts]
        if missing := set().union(*pieces).difference(self.known):
            self._learn(list(missing))
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]

    def forget_if_full(self) -> None:
        if self.known_bytes > REMEMBERED_BYTES:
            self.known.clear()
            self.known_bytes = 0

    def _learn(self, pieces: list[str]) -> None:
        raw = [p.encode() for p in pieces]
        self.known_bytes += BYTES_PER_PIECE * len(raw) + 4 * sum(map(len, raw))
        whole = [self.merges.ranks.get(b) for b in raw]
        self.known.update((p, w.to_bytes(4, "little")) for p, w in zip(pieces, whole, strict=True) if w is not None)
        open_ = [i for i, w in enumerate(whole) if w is None]
        for i, ids in zip(open_, merge_pieces([raw[i] for i in open_], self.merges), strict=True):
            self.known[pieces[i]] = ids.astype("<u4").tobytes()


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [(f, c) for f, c in zip(batch.schema, batch.columns, strict=True) if f.name != name]
    return pa.RecordBatch.from_arrays([c for _, c in kept] + [values], names=[f.name for f, _ in kept] + [name])


def _schema_with(schema: T.StructType, name: str) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != name] + [T.StructField(name, T.BinaryType())])


def encode_texts(
    df: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "token_ids", pattern: str = SPLIT_PATTERN,
    decoded_col: str | None = None,
) -> DataFrame:
    """``df`` with the token ids of ``text_col`` in a binary column of little-endian unsigned
    32-bit integers.

    A null or empty text has no ids. With ``decoded_col``, that column has the bytes decoded from the ids
    again. Columns of ``df`` with these names are replaced, ``text_col`` too if it is named again.
    """
    merges = df.sparkSession.sparkContext.broadcast(Merges(read_ranks(ranks_path)))
    schema = _schema_with(df.schema, ids_col)
    if decoded_col:
        schema = _schema_with(schema, decoded_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(merges.value, pattern)
        for whole in batches:
            for first in range(0, whole.num_rows, 512):
                batch = whole.slice(first, 512)
                texts = batch.column(batch.schema.get_field_index(text_col)).to_pylist()
                encoder.forget_if_full()
                ids = encoder.encode_all(texts)
                batch = _with_column(batch, ids_col, pa.array(ids, pa.binary()))
                if decoded_col:
                    batch = _with_column(batch, decoded_col, pa.array(map(merges.value.decode, ids), pa.binary()))
                yield batch

    return df.mapInArrow(encode, schema)


def decode_ids(df: DataFrame, ranks_path: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``df`` with the bytes that the ids in ``ids_col`` stand for; a null has none."""
    merges = df.sparkSession.sparkContext.broadcast(Merges(read_ranks(ranks_path)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index(ids_col)).to_pylist()
            yield _with_column(batch, bytes_col, pa.array(map(merges.value.decode, ids), pa.binary()))

    return df.mapInArrow(decode, _schema_with(df.schema, bytes_col))

"""Packing documents' token ids into training sequences of one length.

Documents longer than a sequence are cut, losing nothing. All pieces are then placed longest first,
each into the open sequence with the least room that still holds it. A segment tree over the
possible amounts of room finds that sequence in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.bytestrings import text_buffers

#: Ids of the byte tokenizer: padding, end of text, and 2 + the value of each byte.
PAD, END, FIRST_BYTE = 0, 1, 2

PACKED = (
    "pack_id string, length int, input_ids binary, cu_seqlens array<int>, position_ids binary, "
    "doc_ids array<bigint>, doc_starts array<bigint>"
)


def byte_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all rows' bytes with an end mark after each row, and the offsets of the rows."""
    ends = offsets + np.arange(len(offsets))
    ids = np.full(ends[-1], END, np.uint16)
    ids[np.arange(len(data)) + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))] = data.astype(np.uint16) + FIRST_BYTE
    return ids, ends


class RoomTree:
    """Open sequences by their room; finds the smallest room that is at least a given length."""

    def __init__(self, length: int):
        self.width = 1 << length.bit_length()
        self.tree = [0] * (2 * self.width)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def put(self, sequence: int, room: int) -> None:
        self.open[room].append(sequence)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """A sequence with the least room of at least ``length``, and that room."""
        tree, node = self.tree, length + self.width
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.width:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        room = node - self.width
        self._count(room, -1)
        return self.open[room].pop(), room

    def _count(self, room: int, change: int) -> None:
        node = room + self.width
        while node:
            self.tree[node] += change
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """The pieces in each sequence; every length lies between 1 and ``capacity``."""
    rooms, packs = RoomTree(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = rooms.take(length)
        if found is None:
            found = (len(packs), capacity)
            packs.append([])
        packs[found[0]].append(piece)
        if found[1] > length:
            rooms.put(found[0], found[1] - length)
    return packs


def pack_documents(
    df: DataFrame,
    sequence_length: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenize: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]] = byte_tokens,
    tokens_per_group: int = 1 << 22,
) -> DataFrame:
    """One row per training sequence: ``pack_id, length, input_ids, cu_seqlens, position_ids,
    doc_ids, doc_starts``.

    ``input_ids`` and ``position_ids`` are ``sequence_length`` little-endian unsigned 16-bit
    integers, so the column is the rows of a matrix; ids after ``length`` are padding. Positions
    start from 0 with each document piece. ``cu_seqlens`` are the pieces' borders, and
    ``doc_starts`` says at which token of its document each piece begins.

    Documents are packed in groups of about ``tokens_per_group`` tokens as they are read, without a
    shuffle. A null or empty text is an end mark alone; a null id stays null. An empty table gives
    no sequence. ``pack_id`` is unique and depends on the packed pieces.
    """
    source = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def pack(ids: list, starts: list[int], pieces: list[np.ndarray]) -> Iterator[dict]:
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        for members in best_fit_decreasing(lengths, sequence_length):
            row, position = np.zeros((2, sequence_length), "<u2")
            borders = np.concatenate([[0], np.cumsum(lengths[members])])
            for piece, at in zip(members, borders, strict=False):
                row[at : at + lengths[piece]] = pieces[piece]
                position[at : at + lengths[piece]] = np.arange(lengths[piece])
            yield {
                "pack_id": f"{ids[members[0]]}-{starts[members[0]]}-{len(members)}-{borders[-1]}",
                "length": int(borders[-1]),
                "input_ids": row.tobytes(),
                "cu_seqlens": borders.tolist(),
                "position_ids": position.tobytes(),
                "doc_ids": [ids[m] for m in members],
                "doc_starts": [starts[m] for m in members],
            }

    schema = pa.schema(
        [("pack_id", pa.string()), ("length", pa.int32()), ("input_ids", pa.binary()), ("cu_seqlens", pa.list_(pa.int32())),
         ("position_ids", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64()))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, starts, pieces, held = [], [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            rows = list(pack(ids, starts, pieces))
            for first in range(0, len(rows), 1024):
                yield pa.RecordBatch.from_pylist(rows[first : first + 1024], schema=schema)

        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                tokens, borders = tokenize(*text_buffers(batch.column("text")))
                for doc, begin, end in zip(batch.column("id").to_pylist(), borders[:-1].tolist(), borders[1:].tolist(), strict=True):
                    for at in range(begin, end, sequence_length):
                        ids.append(doc)
                        starts.append(at - begin)
                        pieces.append(tokens[at : min(end, at + sequence_length)])
                held += len(tokens)
                if held >= tokens_per_group:
                    yield from flush()
                    ids, starts, pieces, held = [], [], [], 0
        if pieces:
            yield from flush()

    return source.mapInArrow(run, PACKED)

"""Removal of passages that an earlier document already has, byte for byte.

Every byte covered by a string of 50 bytes that also starts in a document with a smaller id goes.
Each 50-byte window of a document is assigned to its anchor, the 24 bytes in it with the smallest
hash. Equal windows have equal anchors, so only documents that share an anchor need comparing.

* Windows of one anchor overlap and form a stretch. A stretch that an earlier document has as a
  whole is removed as a whole.
* Where an anchor stands in different stretches, these are sorted as suffixes from the anchor on,
  and once more read backwards. Two suffixes are compared by the hash of their beginnings: prefix
  polynomial hashes and a binary search give the length of their common beginning, and the next byte
  decides. What neighbours have in common, checked byte by byte, tells on both sides of the anchor
  which stretches share how much, and so which windows are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.bytestrings import BYTE_CODES, MULTIPLIER, mix, powers, row_chunks, text_buffers
from kestrel.session import materialize

LENGTH, ANCHOR = 50, 24
CHOICES = LENGTH - ANCHOR + 1
#: Filters of anchors are 2**27 bits, 16 MB, whatever the corpus.
FILTER_BITS = 27
ANCHORS_PER_BUCKET = 1 << 19
#: Bytes worked on at once, so that the arrays stay in a core's cache.
CHUNK = 1 << 17
#: Stretches sorted at once, or all of one anchor.
SORTED = 1 << 16
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))

STRETCH = np.dtype([("anchor", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("at", "<i8"), ("size", "<i4"), ("back", "<i4")])
#: A stretch with its bytes; windows of one anchor span 76 bytes at most.
LONGEST = 2 * LENGTH - ANCHOR
WRITTEN = np.dtype([*STRETCH.descr, ("text", "u1", (LONGEST,))])


@lru_cache(maxsize=2)
def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(size), powers(size, INVERSE)


class PrefixHashes:
    """Polynomial hashes of all substrings of ``data``, each from two prefix sums."""

    def __init__(self, data: np.ndarray):
        up, self.down = _power_tables(1 << len(data).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * up[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """``row, first, last, at, anchor, content`` of every run of windows with one anchor: where its
    first and last window and the anchor start in ``data``, and hashes of the anchor and of the
    whole stretch."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    hashes = PrefixHashes(data)
    grams = (hashes.sums[ANCHOR:] - hashes.sums[:-ANCHOR]) * hashes.down[: len(data) - ANCHOR + 1]
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while 2 * span <= CHOICES:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(data) - LENGTH + 1], least[CHOICES - span :])
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    counts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    window = np.arange(len(row)) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)
    if not len(window):
        return none, none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    chosen = chosen[window]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(chosen) != 0) | (np.diff(row) != 0)]))
    first, last, at = window[new], window[np.append(new[1:], len(window)) - 1], chosen[new]
    content = mix(hashes(first, last + LENGTH) + (last - first).astype(np.uint64) * MULTIPLIER + (at - first).astype(np.uint64))
    return row[new], first, last, at, mix(grams[at]), content


def _documents_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of some documents, their stretches, and where each stretch starts in ``bytes``."""
    for batch in batches:
        data, offsets = text_buffers(batch.column("text"))
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for begin, end in row_chunks(offsets, CHUNK):
            part, borders = data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin]
            row, first, last, at, anchor, content = stretches(part, borders)
            out = np.zeros(len(row), STRETCH)
            out["anchor"], out["content"], out["doc"] = anchor, content, ids[begin:end][row]
            out["at"], out["size"], out["back"] = first - borders[row], last - first + LENGTH, at - first
            yield part, out, first


def _in_filter(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    place = (anchors >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1


def _by_bucket(records: np.ndarray, anchors: np.ndarray, buckets_log2: int) -> list[pa.Array]:
    """Buckets of anchors and the packed records of each."""
    bucket = (anchors >> np.uint64(64 - buckets_log2)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    values, starts = np.unique(bucket[order], return_index=True)
    return [pa.array(values), pa.array([p.tobytes() for p in np.split(records[order], starts[1:])], pa.binary())]


def _bits(anchors: np.ndarray, buckets_log2: int) -> bytes:
    """The part of a filter that belongs to one bucket, with a bit for each anchor."""
    bits = np.zeros(1 << (FILTER_BITS - buckets_log2), bool)
    bits[((anchors >> np.uint64(64 - FILTER_BITS)) & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def _filter(parts: DataFrame, buckets_log2: int) -> np.ndarray:
    size = 1 << (FILTER_BITS - 3 - buckets_log2)
    out = np.zeros(size << buckets_log2, np.uint8)
    for bucket, bits in parts.select("bucket", "bits").toLocalIterator():
        out[bucket * size : (bucket + 1) * size] = np.frombuffer(bits, np.uint8)
    return out


def _shared_anchors(documents: DataFrame, buckets_log2: int) -> np.ndarray:
    """A filter of the anchors that occur more than once; those of a single document do no harm."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            anchors = np.concatenate(held)
            short = (anchors >> np.uint64(32 - buckets_log2)).astype("<u4")
            return pa.RecordBatch.from_arrays(_by_bucket(short, anchors, buckets_log2), names=["bucket", "packed"])

        for _, found, _ in _documents_stretches(batches):
            held.append(found["anchor"].copy())
            if sum(map(len, held)) > 1 << 22:
                yield packed()
                held = []
        if held:
            yield packed()

    def count(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = np.concatenate([np.frombuffer(b, "<u4") for batch in batches for b in batch.column("packed").to_pylist()])
        values, counts = np.unique(anchors, return_counts=True)
        again = values[counts > 1].astype(np.uint64) << np.uint64(32 - buckets_log2)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([_bits(again, buckets_log2)], pa.binary())], names=["bucket", "bits"])

    sent = documents.mapInArrow(send, "bucket bigint, packed binary")
    return _filter(sent.groupBy("bucket").applyInArrow(count, "bucket bigint, bits binary"), buckets_log2)


def _earlier(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``found`` sorted by content and document, and which stretches an earlier document has."""
    found = found[np.lexsort((found["doc"], found["content"], found["anchor"]))]
    new = np.concatenate([[True], (np.diff(found["content"]) != 0) | (np.diff(found["anchor"]) != 0)])
    smallest = found["doc"][np.flatnonzero(new)][np.cumsum(new) - 1]
    return found, found["doc"] > smallest


def _spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Overlapping or touching spans of each document joined into one, as rows."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    # Ends grow with starts here, as the windows of a stretch all start before those of the next.
    new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])]) if len(doc) else np.zeros(0, bool)
    firsts = np.flatnonzero(new)
    ends = np.maximum.reduceat(end, firsts) if len(firsts) else end
    return pa.RecordBatch.from_arrays([pa.array(doc[firsts]), pa.array(start[firsts]), pa.array(ends)], names=["doc_id", "start", "end"])


def suffix_order(data: np.ndarray, starts: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``starts`` that sort their suffixes by the first 50 bytes within each of ``groups``
    (ascending), and how many of these bytes each has in common with the one before it.

    A bottom-up mergesort of all groups at once. Merging finds each suffix's place in the
    neighbouring run by binary search; comparing two suffixes is a binary search as well, for the
    length of their common beginning. The first of a group has nothing in common.
    """
    hashes = PrefixHashes(data)

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        length = np.zeros(len(a), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            longer = np.minimum(length + step, LENGTH)
            length = np.where(hashes(a, a + longer) == hashes(b, b + longer), longer, length)
        return length

    first = np.searchsorted(groups, groups, "left")
    end = np.searchsorted(groups, groups, "right")
    rank = np.arange(len(starts)) - first
    order, width, largest = np.arange(len(starts)), 1, int((end - first).max(initial=0))
    while width < largest:
        run = rank // width
        low = np.minimum(first + (run ^ 1) * width, end)
        high = np.minimum(low + width, end)
        left, right = low.copy(), high.copy()
        while (open_ := np.flatnonzero(left < right)).size:
            middle = (left[open_] + right[open_]) // 2
            mine, other = starts[order[open_]], starts[order[middle]]
            same = common(mine, other)
            at = np.minimum(same, LENGTH - 1)
            before = np.where(same == LENGTH, run[open_] & 1 == 1, data[other + at] < data[mine + at])
            left[open_] = np.where(before, middle + 1, left[open_])
            right[open_] = np.where(before, right[open_], middle)
        merged = np.empty_like(order)
        merged[first + run // 2 * 2 * width + rank % width + left - low] = order
        order, width = merged, 2 * width
    shared = np.zeros(len(order), np.int64)
    near = np.flatnonzero(groups[1:] == groups[:-1]) + 1
    for begin in range(0, len(near), 1 << 14):
        some = near[begin : begin + (1 << 14)]
        mine, other = (data[starts[order[k], None] + np.arange(LENGTH)] for k in (some, some - 1))
        differ = mine != other
        shared[some] = np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH)
    return order, shared


def _repeated_windows(found: np.ndarray) -> pa.RecordBatch:
    """Spans of the windows in written stretches that a stretch of an earlier document has as well.

    A window reaches from some bytes before its anchor to some bytes after it. Two stretches share
    it when they agree that far on both sides.
    """
    n, data = len(found), found["text"].reshape(-1)
    found_anchor = np.cumsum(np.concatenate([[0], np.diff(found["anchor"]) != 0]))
    back, size, doc = (found[name].astype(np.int64) for name in ("back", "size", "doc"))
    at = np.arange(n) * LONGEST + back
    backwards = np.concatenate([data[::-1], np.zeros(LENGTH, np.uint8)])
    after, shared_after = suffix_order(data, at, found_anchor)
    before, shared_before = suffix_order(backwards, len(data) - at - ANCHOR, found_anchor)

    first, last = np.full(n, LENGTH), np.full(n, -1)
    by_doc, alike = np.argsort(doc, kind="stable"), np.zeros((2, n), np.int64)
    for distance in range(CHOICES):
        alike[0, after] = np.cumsum(shared_after < LENGTH - distance)
        alike[1, before] = np.cumsum(shared_before < ANCHOR + distance)
        some = by_doc[(back >= distance)[by_doc] & (back - distance + LENGTH <= size)[by_doc]]
        window = alike[0, some] * (n + 1) + alike[1, some]
        order = np.argsort(window, kind="stable")
        some, window = some[order], window[order]
        new = np.diff(window, prepend=-1) != 0
        gone = some[doc[some] > doc[some[new]][np.cumsum(new) - 1]]
        first[gone] = np.minimum(first[gone], back[gone] - distance)
        last[gone] = np.maximum(last[gone], back[gone] - distance)
    # Windows of one stretch overlap, so those that go are one span.
    gone = last >= 0
    start = found["at"].astype(np.int64)
    return _spans(doc[gone], (start + first)[gone], (start + last + LENGTH)[gone])


def _records(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> np.ndarray:
    return np.concatenate([np.frombuffer(b, kind) for batch in batches for b in batch.column("packed").to_pylist() if b])


SPAN = "doc_id bigint, start bigint, end bigint"


def _with_nulls(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    columns = [batch.column(f.name) if f.name in batch.schema.names else pa.nulls(batch.num_rows, f.type) for f in schema]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, start, end``: byte ranges of each text that earlier documents have; they may overlap.

    Each task first settles what repeats among its own documents and sends one copy of the rest, so
    a passage that a third of all documents share meets as many times as there are tasks.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets_log2 = max(1, (total // (CHOICES // 2) // ANCHORS_PER_BUCKET).bit_length())
    context = documents.sparkSession.sparkContext
    shared = context.broadcast(_shared_anchors(documents, buckets_log2))
    integer = pa.int64()
    sent = pa.schema([("bucket", integer), ("packed", pa.binary()), ("doc_id", integer), ("start", integer), ("end", integer)])
    settled = pa.schema([("bucket", integer), ("bits", pa.binary()), ("doc_id", integer), ("start", integer), ("end", integer)])

    def sender(bits, kind: np.dtype, with_spans: bool):
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[np.ndarray] = []

            def settle() -> Iterator[pa.RecordBatch]:
                found, gone = _earlier(np.concatenate(held))
                if with_spans:
                    yield _with_nulls(_spans(found["doc"][gone], found["at"][gone], (found["at"] + found["size"])[gone]), sent)
                packed = _by_bucket(found[~gone], found["anchor"][~gone], buckets_log2)
                yield _with_nulls(pa.RecordBatch.from_arrays(packed, names=["bucket", "packed"]), sent)

            for data, found, first in _documents_stretches(batches):
                chosen = np.flatnonzero(_in_filter(bits.value, found["anchor"]))
                if not len(chosen):
                    continue
                some = np.zeros(len(chosen), kind)
                for name in STRETCH.names:
                    some[name] = found[name][chosen]
                if "text" in kind.names:
                    some["text"] = data[np.minimum(first[chosen, None] + np.arange(LONGEST), len(data) - 1)]
                held.append(some)
                if sum(map(len, held)) * kind.itemsize > 1 << 24:
                    yield from settle()
                    held = []
            if held:
                yield from settle()

        return send

    def whole(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, gone = _earlier(_records(batches, STRETCH))
        yield _with_nulls(_spans(found["doc"][gone], found["at"][gone], (found["at"] + found["size"])[gone]), settled)
        left = found[~gone]
        differ = (left["anchor"][1:] == left["anchor"][:-1]) & (left["content"][1:] != left["content"][:-1])
        bits = pa.array([_bits(left["anchor"][1:][differ], buckets_log2)], pa.binary())
        yield _with_nulls(pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), bits], names=["bucket", "bits"]), settled)

    def partly(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, gone = _earlier(_records(batches, WRITTEN))
        found = found[~gone]
        if not len(found):
            return
        # Cut between anchors, so that few stretches are sorted at once.
        borders = np.flatnonzero(np.concatenate([[True], np.diff(found["anchor"]) != 0, [True]]))
        goals = np.minimum(np.arange(0, len(found) + SORTED, SORTED), len(found))
        cuts = np.unique(borders[np.searchsorted(borders, goals)])
        for first, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield _repeated_windows(found[first:end])

    packed = f"bucket bigint, packed binary, {SPAN}"
    first = materialize(documents.mapInArrow(sender(shared, STRETCH, True), packed), "stretches")
    second = materialize(
        first.where("packed is not null").select("bucket", "packed").groupBy("bucket")
        .applyInArrow(whole, f"bucket bigint, bits binary, {SPAN}"),
        "whole-stretches",
    )
    unclear = context.broadcast(_filter(second.where("bits is not null"), buckets_log2))
    third = (
        documents.mapInArrow(sender(unclear, WRITTEN, False), packed).select("bucket", "packed")
        .groupBy("bucket").applyInArrow(partly, SPAN)
    )
    spans = [df.where("doc_id is not null").select("doc_id", "start", "end") for df in (first, second)]
    return spans[0].unionByName(spans[1]).unionByName(third)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, spans, kept``: each text's size, the byte ranges removed and what is left.

    A null text counts as empty; a null ``doc_id`` as above every other. Matches lie within one
    document on each side and are judged on the texts as given. Texts under one ``doc_id`` are never
    earlier than each other; each loses the ranges found in any of them. What is left is bytes, as
    a range may end inside a character.
    """
    top = np.iinfo(np.int64).max
    docs = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(top)).alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    spans = materialize(
        repeated_spans(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")), "spans"
    )
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(first, 256) for whole in batches for first in range(0, whole.num_rows, 256)):
            joined, kept = [], []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("spans"), strict=True):
                merged: list[list[int]] = []
                for r in ranges.as_py() or ():
                    start, end = r["start"], min(r["end"], len(text))
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(end, merged[-1][1])
                    elif start < end:
                        merged.append([start, end])
                borders = [0, *[b for span in merged for b in span], len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True)))
                joined.append([{"start": a, "end": b} for a, b in merged])
            sizes = pa.array([len(t) for t in batch.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), sizes, pa.array(joined, span_type), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"],
            )

    out = docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"
    )
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(top)))

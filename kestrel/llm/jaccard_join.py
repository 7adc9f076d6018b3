"""Near duplicates: documents whose word shingles overlap by a Jaccard similarity threshold.

All shingles have one global order, those in few documents first. Two sets as similar as asked
share a shingle among the first of each, so only those make candidates. The order is also cut into
fragments: a candidate pair's overlap is counted in each fragment separately and summed, so no task
ever holds two whole long documents.

The join keeps every group of similar documents together without listing all its pairs. Documents
with equal sets are one class from the start. The classes that share a leading shingle are compared
with one of them, the centre; classes that are not similar to the centre are compared with the rest,
except where the links found so far already join the two or the triangle inequality of the Jaccard
distance rules a link out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.bytestrings import mix, row_chunks, shingle_hashes, text_buffers, word_hashes
from kestrel.operators.graph import connected_components
from kestrel.session import materialize

#: The filter of shingles that several documents have is 2**27 bits, 16 MB, whatever the corpus.
FILTER_BITS = 27
#: At most so many of the most frequent shingles have their own places at the end of the order.
MAX_FREQUENT = 1 << 20
LEAST_FREQUENT = 8
FRAGMENTS = 8
#: Each leading shingle of a set keeps the names of so many before it.
EARLIER = 8
SHINGLES_PER_BUCKET = 1 << 20


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingle hashes of each text with words."""
    data, offsets = text_buffers(batch.column("text"))
    for first, last in row_chunks(offsets):
        part = data[offsets[first] : offsets[last]]
        hashes, runs = shingle_hashes(*word_hashes(part, offsets[first : last + 1] - offsets[first]), width)
        for i in range(last - first):
            if runs[i + 1] > runs[i]:
                yield first + i, np.unique(hashes[runs[i] : runs[i + 1]])


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))]))[0].view(np.int64))


def _distinct_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Id and shingles of each set, once for each task."""
    seen: set[int] = set()
    for batch in batches:
        for _, shingles in _sets(batch, width):
            key = _set_id(shingles)
            if key not in seen:
                seen.add(key)
                yield key, shingles


def parity_sketch(shingles: np.ndarray) -> bytes:
    """A bit string in which each shingle flips one bit.

    Two sketches differ in at most as many bits as their sets differ in shingles. Its length is a
    power of two of at least twice the set's size, and at least 512 bits.
    """
    size = max(512, 1 << (2 * len(shingles) - 1).bit_length())
    return np.packbits((np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1).astype(bool)).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of how many shingles are in only one of two sets, from their sketches."""
    short, long = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    folded = np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)
    return int(np.bitwise_count(folded ^ short).sum())


def shingle_sets(documents: DataFrame, width: int = 5) -> DataFrame:
    """``doc_id, text_hash, n_shingles, set_id, sketch`` from ``doc_id, text_hash, text``; the last two are
    null for a text without words."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, sketches = [0] * batch.num_rows, [None] * batch.num_rows, [None] * batch.num_rows
            for row, shingles in _sets(batch, width):
                sizes[row], keys[row], sketches[row] = len(shingles), _set_id(shingles), parity_sketch(shingles)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(sketches, pa.binary())],
                names=["doc_id", "text_hash", "n_shingles", "set_id", "sketch"],
            )

    return documents.mapInArrow(describe, "doc_id bigint, text_hash bigint, n_shingles bigint, set_id bigint, sketch binary")


def _document_counts(documents: DataFrame, width: int, buckets_log2: int) -> DataFrame:
    """``bucket, shared, shingles, counts``: for each range of hashes, a bit for each place that a
    shingle of several sets has, and the frequent shingles with their numbers of sets.

    Tasks send packed arrays; 32 bits of a hash besides its bucket tell shingles apart here, as a
    mix-up only changes places in the order.
    """
    rest = np.uint64(64 - buckets_log2 - 32)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(parts: list[np.ndarray]) -> pa.RecordBatch:
            keys = np.sort(np.concatenate(parts) >> rest)
            buckets = (keys >> np.uint64(32)).astype(np.int64)
            values, starts = np.unique(buckets, return_index=True)
            blobs = [part.astype("<u4").tobytes() for part in np.split(keys & np.uint64(0xFFFFFFFF), starts[1:])]
            return pa.RecordBatch.from_arrays([pa.array(values), pa.array(blobs, pa.binary())], names=["bucket", "packed"])

        parts, held = [], 0
        for _, shingles in _distinct_sets(batches, width):
            parts.append(shingles)
            held += len(shingles)
            if held > 1 << 20:
                yield packed(parts)
                parts, held = [], 0
        if parts:
            yield packed(parts)

    span = FILTER_BITS - buckets_log2

    def count(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.concatenate([np.frombuffer(b, "<u4") for batch in batches for b in batch.column("packed").to_pylist()])
        values, counts = np.unique(keys, return_counts=True)
        bits = np.zeros(1 << span, bool)
        bits[values[counts > 1] >> np.uint32(32 - span)] = True
        frequent = counts >= LEAST_FREQUENT
        shingles = (key[0].as_py() << 32) | values[frequent].astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()]), pa.array([np.packbits(bits).tobytes()], pa.binary()),
             pa.array([shingles], pa.list_(pa.int64())), pa.array([counts[frequent]], pa.list_(pa.int64()))],
            names=["bucket", "shared", "shingles", "counts"],
        )

    sent = documents.select("text").mapInArrow(collect, "bucket bigint, packed binary")
    return sent.groupBy("bucket").applyInArrow(count, "bucket bigint, shared binary, shingles array<bigint>, counts array<bigint>")


def _order(counted: DataFrame, buckets_log2: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The filter of shared shingles, and the frequent shingles with their counts."""
    size = 1 << max(0, FILTER_BITS - 3 - buckets_log2)
    shared = np.zeros(size << buckets_log2, np.uint8)
    for bucket, bits in counted.select("bucket", "shared").toLocalIterator():
        shared[bucket * size : (bucket + 1) * size] = np.frombuffer(bits, np.uint8)
    pairs = counted.select(F.explode(F.arrays_zip("shingles", "counts")).alias("f")).select("f.shingles", "f.counts")
    sizes = pairs.groupBy(F.log2("counts").cast("int").alias("level")).count().orderBy(F.col("level").desc()).collect()
    least, total = 0, 0
    for level, count in sizes:
        if total + count > MAX_FREQUENT:
            least = 1 << (level + 1)
            break
        total += count
    kept = pairs.where(F.col("counts") >= least).toArrow()
    shingles, counts = kept.column("shingles").to_numpy(), kept.column("counts").to_numpy()
    order = np.argsort(shingles)
    return shared, shingles[order].astype(np.uint64), counts[order]


def _leading_shingles(documents: DataFrame, width: int, percent: int, order: tuple, buckets_log2: int) -> DataFrame:
    """``shingle, set_id, n, place, known``: of each set the first shingles in the global order, so many
    that two similar sets have one in common; those that no other set has are left out.

    ``place`` is the shingle's place in the set's order, from 0, and ``known`` how many in 1000 of the
    set's first shingles other sets have too.
    """
    rest, place = np.uint64(64 - buckets_log2 - 32), np.uint64(64 - FILTER_BITS)
    order_everywhere = documents.sparkSession.sparkContext.broadcast(order)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, frequent, counts = order_everywhere.value
        out: list[tuple[np.ndarray, np.ndarray, int, int, int]] = []

        def rows() -> pa.RecordBatch:
            shingles, places, *of_sets = zip(*out, strict=True)
            sizes = [len(s) for s in shingles]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(shingles).view(np.int64)),
                 *[pa.array(np.repeat(np.array(values, np.int64), sizes)) for values in of_sets[:2]],
                 pa.array(np.concatenate(places).astype(np.int32)), pa.array(np.repeat(np.array(of_sets[2], np.int32), sizes))],
                names=["shingle", "set_id", "n", "place", "known"],
            )

        for key, shingles in _distinct_sets(batches, width):
            n = len(shingles)
            first = n - -(-percent * n // 100) + 1
            spread = np.zeros(n, np.int64)
            if len(frequent):
                short = shingles >> rest
                at = np.minimum(np.searchsorted(frequent, short), len(frequent) - 1)
                spread = np.where(frequent[at] == short, counts[at], 0)
            leading = shingles[np.argsort(spread, kind="stable")[:first]]
            bit = (leading >> place).astype(np.int64)
            places = np.flatnonzero((shared[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1)
            if len(places):
                out.append((leading[places], places, key, n, 1000 * len(places) // first))
            if len(out) >= 4096:
                yield rows()
                out = []
        if out:
            yield rows()

    return documents.select("text").mapInArrow(lead, "shingle bigint, set_id bigint, n bigint, place int, known int").distinct()


def _maybe_wanted(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose ``text_hash`` may be in ``wanted``, found before any text is shuffled.

    Each wanted hash sets one of 2**27 bits, so what is broadcast is 16 MB at most. The more hashes are
    wanted, the more other rows pass too.
    """
    place = F.pmod("text_hash", F.lit(1 << FILTER_BITS))
    bits = wanted.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    return (
        documents.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("bucket"))
        .where(F.getbit(byte, (bit % 8).cast("int")) == 1)
        .select(documents.columns)
    )


def _compare(pairs: DataFrame, classes: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """``a, b, distance, linked`` for each pair of classes in ``a, b, n_a, n_b``.

    ``distance`` is the Jaccard distance of pairs that may be similar and a lower bound of it for
    those whose sizes or sketches already differ too much.
    """
    sides = [classes.select(F.col("set_id").alias(s), F.col("sketch").alias(f"sketch_{s}")) for s in "ab"]
    sizes = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = zip(batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist(), strict=True)
            least = pa.array([least_difference(x, y) for x, y in sketches], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], least], names=["a", "b", "n_a", "n_b", "differ"])

    pairs = materialize(pairs, "pairs")
    sketched = pairs.where(sizes).join(sides[0], "a").join(sides[1], "b").select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b")
    apart = pairs.where(~sizes).select("a", "b", "n_a", "n_b", F.abs(F.col("n_a") - F.col("n_b")).alias("differ"))
    bounded = materialize(
        sketched.mapInArrow(bound, "a bigint, b bigint, n_a bigint, n_b bigint, differ bigint").unionByName(apart), "bounded-pairs"
    )
    both = F.col("n_a") + F.col("n_b")
    near = bounded.where((100 - percent) * both >= (100 + percent) * F.col("differ"))

    ids = near.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = materialize(classes.join(ids, "set_id").select("doc_id", "text_hash", "set_id"), "wanted-documents")
    texts = _maybe_wanted(documents, wanted)
    same = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["text_hash"] == wanted["text_hash"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("set_id").to_pylist()
            for row, shingles in _sets(batch, width):
                if _set_id(shingles) != keys[row]:
                    continue
                fragment = (shingles >> np.uint64(61)).astype(np.int64)
                parts = np.split(shingles.view(np.int64), np.searchsorted(fragment, np.arange(1, FRAGMENTS)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([keys[row]] * FRAGMENTS, pa.int64()), pa.array(range(FRAGMENTS), pa.int64()),
                     pa.array(parts, pa.list_(pa.int64()))],
                    names=["set_id", "fragment", "shingles"],
                )

    fragments = materialize(
        texts.join(wanted, same).select("set_id", "text")
        .mapInArrow(cut, "set_id bigint, fragment bigint, shingles array<bigint>").dropDuplicates(["set_id", "fragment"]),
        "fragments",
    )
    left = fragments.select(F.col("set_id").alias("a"), "fragment", F.col("shingles").alias("of_a"))
    right = fragments.select(F.col("set_id").alias("b"), "fragment", F.col("shingles").alias("of_b"))
    overlap = (
        near.select("a", "b").join(left, "a").join(right, ["b", "fragment"])
        .select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("partial"))
        .groupBy("a", "b").agg(F.sum("partial").alias("overlap"))
    )
    exact = bounded.join(overlap, ["a", "b"], "left").withColumn(
        "differ", F.coalesce(both - 2 * F.col("overlap"), F.col("differ"))
    )
    return exact.select(
        "a", "b", (2 * F.col("differ") / (both + F.col("differ"))).alias("distance"),
        F.coalesce(100 * F.col("overlap") >= percent * (both - F.col("overlap")), F.lit(False)).alias("linked"),
    )


def _groups(documents: DataFrame, percent: int, width: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, kept`` for each row of ``documents``; the kept row of
    a group is that with the smallest ``doc_id`` and, for rows that share it, the smallest hash."""
    documents = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    sets = materialize(shingle_sets(documents, width), "shingle-sets")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("smallest")
    classes = materialize(
        sets.where("set_id is not null").groupBy("set_id")
        .agg(smallest, F.max("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
        .select("set_id", "smallest.doc_id", "smallest.text_hash", "n", "sketch"),
        "classes",
    )
    total = classes.agg(F.sum("n")).first()[0] or 0
    if not total:
        return sets.select("doc_id", "text_hash", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"))
    buckets_log2 = min(FILTER_BITS - 3, max(0, (total // SHINGLES_PER_BUCKET).bit_length()))
    order = _order(materialize(_document_counts(documents, width, buckets_log2), "shingle-counts"), buckets_log2)
    leading = materialize(_leading_shingles(documents, width, percent, order, buckets_log2), "leading-shingles")

    # Of several edited copies, that with the fewest shingles of its own is the nearest to all others.
    centre = leading.groupBy("shingle").agg(F.max(F.struct("known", "set_id", "n")).alias("c"), F.count(F.lit(1)).alias("size"))
    centres = materialize(centre.where("size > 1").select("shingle", F.col("c.set_id").alias("a"), F.col("c.n").alias("n_a"), "size"), "centres")
    around = leading.withColumnRenamed("set_id", "b").join(centres, "shingle").where("a != b")
    first = materialize(_compare(around.select("a", "b", "n_a", F.col("n").alias("n_b")).distinct(), classes, documents, width, percent), "compared")

    joined = materialize(connected_components(first.where("linked").select(F.col("a").alias("src"), F.col("b").alias("dst"))), "joined")
    # A pair is wanted once, not for each shingle that both have, so each row knows the ones before it.
    before = Window.partitionBy("b").orderBy("place").rowsBetween(-EARLIER, -1)
    larger = materialize(
        around.where("size > 2").join(first, ["a", "b"]).join(joined.withColumnRenamed("vertex_id", "b"), "b", "left")
        .select("shingle", "b", "n", "place", "distance", "linked", F.coalesce("component_id", "b").alias("group"))
        .withColumn("earlier", F.collect_list("shingle").over(before)),
        "around-centres",
    )
    columns = ("b", "n", "place", "distance", "group", "earlier")
    apart = larger.where(~F.col("linked")).select("shingle", *[F.col(c).alias(f"{c}_2") for c in columns])
    # What can still overlap if this is the first shingle that both have.
    ahead = F.least(F.col("n") - F.col("place"), F.col("n_2") - F.col("place_2"))
    possible = (
        (F.col("group") != F.col("group_2"))
        & ((100 + percent) * ahead >= percent * (F.col("n") + F.col("n_2")))
        & ~F.arrays_overlap("earlier", "earlier_2")
        & F.when(F.col("linked"), F.col("distance_2") - F.col("distance") <= 1 - percent / 100 + 1e-9).otherwise(F.col("b") < F.col("b_2"))
    )
    rest = larger.join(apart, "shingle").where(possible).select(
        F.least("b", "b_2").alias("a"), F.greatest("b", "b_2").alias("b"), F.col("n").alias("n_a"), F.col("n_2").alias("n_b")
    )
    compared = first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    second = _compare(rest.dropDuplicates(["a", "b"]).join(compared, ["a", "b"], "left_anti"), classes, documents, width, percent)

    links = joined.toDF("src", "dst").unionByName(second.where("linked").select(F.col("a").alias("src"), F.col("b").alias("dst")))
    linked = connected_components(materialize(links, "links"))
    grouped = classes.join(linked.withColumnRenamed("vertex_id", "set_id"), "set_id", "left").select(
        "set_id", "doc_id", "text_hash", F.coalesce("component_id", "set_id").alias("component")
    )
    named = materialize(
        grouped.join(grouped.groupBy("component").agg(smallest), "component")
        .select("set_id", F.col("smallest.doc_id").alias("component_id"), F.col("smallest.text_hash").alias("kept_hash")),
        "class-components",
    )
    kept = F.col("set_id").isNull() | (F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("kept_hash")))
    return sets.join(named, "set_id", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), kept.alias("kept")
    )


def near_duplicates(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id``: one row per row of ``documents``.

    Two documents are linked when their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``percent`` / 100; ``component_id`` is the smallest ``doc_id`` that links lead to, the
    own one included. A text of fewer words is one shingle. A null, empty or blank text has none and
    is linked with nothing. A null ``doc_id`` counts as above every other one, and rows that share an id
    but not a text as different documents. Other columns do not matter. Shingles and sets are compared by
    64-bit hashes.
    """
    return _groups(documents, percent, width).select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """One document of each group of linked ones, that with the smallest ``doc_id``; all columns
    unchanged. See :func:`near_duplicates`.

    Rows are dropped by id and text, so a different text under the same id stays. Rows equal in both are
    one document delivered several times, and stay or go together.
    """
    found = _groups(documents, percent, width)
    dropped = materialize(found.where(~F.col("kept")).select(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash")), "near-copies")
    same = documents["doc_id"].cast("long").eqNullSafe(F.col("dropped_id")) & (F.xxhash64(documents["text"]) == F.col("dropped_hash"))
    return documents.join(dropped, same, "left_anti")

"""Benchmark items that occur in training documents, whole, edited or paraphrased.

All runs of words of an item are its seeds. Where a document contains one, the words around it are
aligned with the item by the Smith-Waterman method, and the alignment's score over the best possible
one says how much of the item is there. Common phrases lead to many passages with few words of the
item; a bound on the score tells these apart without an alignment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.bytestrings import row_chunks, shingle_hashes, text_buffers, word_hashes
from kestrel.session import materialize

#: Size of the filter that finds passages with any run of an item: a fixed 2 MB.
FILTER_BITS = 24
MATCH, OTHER, GAP = 2.0, -1.0, -1.0


def _filter_places(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places in the filter for each hash."""
    mask = np.uint64((1 << FILTER_BITS) - 1)
    return (seeds & mask).astype(np.int64), ((seeds >> np.uint64(32)) & mask).astype(np.int64)


def item_words(benchmark: DataFrame, width: int) -> DataFrame:
    """``item_id, words, seeds``: hashes of each item's words and of its distinct runs of ``width``.

    Items without words are left out.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = word_hashes(*text_buffers(batch.column("text")))
            seeds, runs = shingle_hashes(words, offsets, width)
            rows = range(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("item_id"),
                    pa.array([words[offsets[i] : offsets[i + 1]].view(np.int64) for i in rows], pa.list_(pa.int64())),
                    pa.array([np.unique(seeds[runs[i] : runs[i + 1]].view(np.int64)) for i in rows], pa.list_(pa.int64())),
                ],
                names=["item_id", "words", "seeds"],
            )

    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    return items.mapInArrow(hashed, "item_id bigint, words array<bigint>, seeds array<bigint>").where("size(words) > 0")


def _seed_filter(items: DataFrame) -> np.ndarray:
    """A bit for each place of :func:`_filter_places` that any seed has."""
    seed = F.explode("seeds")
    mask = (1 << FILTER_BITS) - 1
    places = items.select(seed.alias("s")).select(
        F.explode(F.array(F.col("s").bitwiseAND(mask), F.shiftrightunsigned("s", 32).bitwiseAND(mask))).alias("place")
    )
    words = places.groupBy(F.shiftright("place", 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 32 as int))")).alias("bits")
    )
    found = words.toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    bits[found.column("word").to_numpy()] = found.column("bits").to_numpy().astype(np.uint32)
    return np.unpackbits(bits.view(np.uint8), bitorder="little").view(bool)


def _passages(documents: DataFrame, bits: np.ndarray, width: int, around: int) -> DataFrame:
    """``doc_id, at, words, seeds``: every stretch of a document that holds runs in the filter, with
    ``around`` words on both sides."""
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(shared.value).view(bool)
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            out: list[dict] = []
            for first, last in row_chunks(offsets):
                words, borders = word_hashes(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                seeds, runs = shingle_hashes(words, borders, width)
                one, two = _filter_places(seeds)
                hits = np.flatnonzero(known[one] & known[two])
                if not len(hits):
                    continue
                row = np.searchsorted(runs, hits, "right") - 1
                at = borders[row] + hits - runs[row]
                split = np.flatnonzero((np.diff(row) > 0) | (np.diff(at) > around)) + 1
                for group in np.split(np.arange(len(hits)), split):
                    r = row[group[0]]
                    begin, end = max(borders[r], at[group[0]] - around), min(borders[r + 1], at[group[-1]] + width + around)
                    out.append(
                        {"doc_id": batch.column("doc_id")[first + int(r)].as_py(), "at": int(begin - borders[r]),
                         "words": words[begin:end].view(np.int64), "seeds": np.unique(seeds[hits[group]].view(np.int64))}
                    )
            schema = pa.schema([("doc_id", pa.int64()), ("at", pa.int64()), ("words", pa.list_(pa.int64())), ("seeds", pa.list_(pa.int64()))])
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id bigint, at bigint, words array<bigint>, seeds array<bigint>"
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two word sequences: its score over that of the whole item found
    word for word, and the passage's word at which it ends."""
    steps = np.arange(len(passage) + 1) * GAP
    above, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        here = np.maximum(above + GAP, 0)
        here[1:] = np.maximum(here[1:], above[:-1] + np.where(passage == word, MATCH, OTHER))
        above = np.maximum.accumulate(here - steps) + steps
        top = int(above.argmax())
        if above[top] > best:
            best, end = float(above[top]), top
    return best / (MATCH * len(item)), end


def highest_score(item: np.ndarray, passage: np.ndarray) -> float:
    """A bound on the score of :func:`smith_waterman` that ignores the order of the passage's words.

    Within an alignment, each word of the item that the passage lacks costs a mismatch or a gap.
    """
    sums = np.cumsum(np.concatenate([[0.0], np.where(np.isin(item, passage), MATCH, max(OTHER, GAP))]))
    return float((sums - np.minimum.accumulate(sums)).max()) / (MATCH * len(item))


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_score: float = 0.5, width: int = 3) -> DataFrame:
    """``doc_id, item_id, score, end_word`` for each document and item it contains, with the best
    score and the word of the document at which that passage ends.

    An edited item that scores ``min_score`` is found if any ``width`` of its words are left in a
    row, however common they are. Null and empty texts match nothing. Rows that share a ``doc_id`` count as one document.
    """
    items = materialize(item_words(benchmark, width), "benchmark-items")
    longest = items.agg(F.max(F.size("words"))).first()[0] or 0
    passages = materialize(_passages(documents, _seed_filter(items), width, around=longest), "passages")

    hits = passages.select("doc_id", "at", F.explode("seeds").alias("seed"))
    pairs = hits.join(items.select("item_id", F.explode("seeds").alias("seed")), "seed").select("doc_id", "at", "item_id").distinct()
    texts = pairs.join(items.select("item_id", F.col("words").alias("item")), "item_id")
    here = passages.select(F.col("doc_id").alias("d"), F.col("at").alias("a"), "words")
    texts = texts.join(here, texts["doc_id"].eqNullSafe(here["d"]) & (texts["at"] == here["a"]))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [(item.values.to_numpy(), words.values.to_numpy()) for item, words in zip(batch.column("item"), batch.column("words"), strict=True)]
            likely = [i for i, (item, words) in enumerate(both) if highest_score(item, words) >= min_score]
            batch, found = batch.take(pa.array(likely, pa.int64())), [smith_waterman(*both[i]) for i in likely]
            ends = [at + end for at, (_, end) in zip(batch.column("at").to_pylist(), found, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("item_id"), pa.array([s for s, _ in found], pa.float64()), pa.array(ends, pa.int64())],
                names=["doc_id", "item_id", "score", "end_word"],
            )

    scored = texts.select("doc_id", "at", "item_id", "item", "words").mapInArrow(
        align, "doc_id bigint, item_id bigint, score double, end_word bigint"
    )
    best = scored.where(F.col("score") >= min_score).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("score", "end_word")).alias("best")
    )
    return best.select("doc_id", "item_id", "best.score", "best.end_word")


def drop_leaks(documents: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents that contain no benchmark item, all columns unchanged.

    A row goes for its own text: others with the same id stay. Rows with a null or empty text stay.
    """
    row = F.xxhash64(documents["doc_id"], documents["text"])
    found = find_leaks(documents.select(row.alias("doc_id"), "text"), benchmark, min_score)
    leaked = materialize(found.select(F.col("doc_id").alias("leaked_row")).distinct(), "leaks")
    return documents.join(leaked, row == F.col("leaked_row"), "left_anti")

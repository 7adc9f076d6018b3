"""Importance resampling: draws documents so that their words resemble those of a target text.

Runs of words are hashed into a fixed number of buckets. A bucket's gain says how much more common
it is in the target than in the corpus, and a document's weight is the mean gain of its runs, looked
up in one array. Adding a random number with a Gumbel distribution to each weight turns "take the
highest scores" into a draw without replacement in proportion to the exponential of the weights.

How high a score must be is found by counting: every job counts, over the written scores, how many
rows pass some evenly spaced limits, and the next job does so between the two limits that enclose the
wanted number. So nothing is sorted but the drawn rows, and these in ranges.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.bytestrings import texts_of
from kestrel.operators.common import number_rows
from kestrel.session import materialize

#: Digits, letters and everything beyond ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
LAST_ID = (1 << 63) - 1


def word_runs(text: bytes, longest: int) -> Iterator[bytes]:
    """Every run of 1 to ``longest`` consecutive words, A-Z in lower case, joined by one space."""
    recent: deque[bytes] = deque(maxlen=longest)
    for word in WORD.finditer(text.lower()):
        recent.append(word[0])
        for length in range(1, len(recent) + 1):
            yield b" ".join(list(recent)[-length:])


def run_buckets(text: bytes, longest: int, buckets: int) -> np.ndarray:
    """The bucket of each of :func:`word_runs`."""
    runs = word_runs(text, longest) if longest > 1 else (word[0] for word in WORD.finditer(text.lower()))
    return np.fromiter(map(zlib.crc32, runs), np.uint32) % np.uint32(buckets)


def count_buckets(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts (the only column) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in texts_of(batch.column(0)):
                np.add.at(counts, run_buckets(text, longest, buckets), 1)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["bucket", "n"])

    summed = texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[summed.column("bucket").to_numpy()] = summed.column("n").to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of each bucket's share in the target over that in the corpus, rounded down.

    Every bucket counts once more than it was seen.
    """
    ratio = (target + 1.0) * float(corpus.sum() + len(corpus)) / ((corpus + 1.0) * float(target.sum() + len(target)))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio.tolist()], np.int64)


def gumbel_noise(id_text: Column, seed: int) -> Column:
    """1000 times a standard Gumbel number that only ``seed`` and the id decide, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), id_text).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("long")


def value_holding(rows: DataFrame, column: str, wanted: int, low: int, high: int, limits: int = 15) -> int:
    """The smallest v from ``low`` to ``high`` such that ``wanted`` rows or more have at most v in the
    integer ``column``.

    Each job counts the rows below ``limits`` values at once, so it leaves a sixteenth of the range.
    """
    while low < high:
        tried = list(range(low, high, max(1, -(-(high - low) // (limits + 1)))))
        counts = rows.agg(*[F.count_if(F.col(column) <= F.lit(v)) for v in tried]).first()
        enough = [i for i, n in enumerate(counts) if n >= wanted]
        if enough:
            high = tried[enough[0]]
            low = tried[enough[0] - 1] + 1 if enough[0] else high
        else:
            low = tried[-1] + 1
    return low


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
    buckets: int = 10_000, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``documents``.

    Of the rows with ``min_words`` words or more, ``percent`` in 100 are drawn: those with the highest
    scores, the smaller id first on ties. ``rank`` numbers them from 1 and is null for all others. A
    null or empty text has no words and weight 0. A null id counts as the text ``null`` and as above
    every other id. Rows that are repeated count, and can be drawn, as often as they occur; if only
    some of several equal rows are drawn, it does not matter which. Without any target text, every
    run counts as unseen there. Other columns do not matter.
    """
    texts = documents.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    gains = bucket_gains(
        count_buckets(texts.select("text"), longest, buckets), count_buckets(target.select(f"`{target_col}`"), longest, buckets)
    )
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums = [], []
            for text in texts_of(batch.column("text")):
                found = run_buckets(text, longest, buckets)
                sizes.append(len(found))
                sums.append(int(shared.value[found].sum()))
            weights = [s // n if n else 0 for s, n in zip(sums, sizes, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())], names=["doc_id", "n_features", "weight"]
            )

    noise = gumbel_noise(F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), seed)
    score = F.col("weight") + noise
    # With w words, runs of up to k words number w + (w - 1) + ... + (w - k + 1).
    least = sum(max(0, min_words - i) for i in range(longest))
    scored = materialize(
        texts.mapInArrow(weigh, "doc_id bigint, n_features bigint, weight bigint").select(
            "doc_id", "n_features", "weight", score.alias("score"), (-score).alias("place"),
            F.coalesce("doc_id", F.lit(LAST_ID)).alias("tie"), (F.col("n_features") >= least).alias("eligible"),
        ),
        "scores",
    )
    columns = ["doc_id", "n_features", "weight", "score"]
    eligible = scored.where("eligible")
    total, low, high = eligible.agg(F.count(F.lit(1)), F.min("place"), F.max("place")).first()
    wanted = percent * total // 100
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = value_holding(eligible, "place", wanted, low, high)
    tied = eligible.where(F.col("place") == last)
    before, low, high = (
        eligible.where(F.col("place") < last).agg(F.count(F.lit(1))).first()[0], *tied.agg(F.min("tie"), F.max("tie")).first()
    )
    last_id = value_holding(tied, "tie", wanted - before, low, high)
    chosen = F.col("eligible") & ((F.col("place") < last) | ((F.col("place") == last) & (F.col("tie") <= last_id)))
    ranked = number_rows(scored.where(chosen), ["place", "tie"], "number")
    rank = F.when(F.col("number") <= wanted, F.col("number")).cast("long").alias("rank")
    return ranked.select(*columns, rank).unionByName(scored.where(~chosen).select(*columns, F.lit(None).cast("long").alias("rank")))

"""Stretches of a text that repeat themselves: the same few words over and over.

A run is a stretch of consecutive words that repeats with some period at least four times and that
no neighbouring word continues. Every word of a run therefore occurs at least four times in it. So a
word that occurs less often in its segment of the text cannot be part of a run and splits the segment,
the words are counted again in the parts, and so on until nothing changes. Ordinary prose falls apart
completely. What is left is searched for each period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kestrel.llm.bytestrings import mix, powers, texts_of

LEAST_WORDS = 6
REPEATS = 4

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")]), False)


def frequent_segments(words: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of the longest segments in which every word occurs ``REPEATS`` times or more.

    ``words`` are numbers that stand for the words of one text.
    """
    at = np.arange(len(words))
    while len(at):
        segment = np.cumsum(np.diff(at, prepend=at[0]) > 1)
        _, place, counts = np.unique(segment * (int(words.max()) + 1) + words[at], return_inverse=True, return_counts=True)
        kept = (counts[place] >= REPEATS) & (np.bincount(segment)[segment] >= LEAST_WORDS)
        if kept.all():
            starts = np.flatnonzero(np.diff(segment, prepend=-1))
            return [(int(at[a]), int(at[b - 1]) + 1) for a, b in zip(starts, [*starts[1:], len(at)], strict=True)]
        at = at[kept]
    return []


def runs_in_segment(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of every run in a segment, the smallest period of each.

    A run with period q holds three whole blocks in a row among those that begin at multiples of q,
    and these are equal. Comparing their hashes costs little for large periods; only where three
    agree are the words themselves compared. A stretch inside a known run has that run's period.
    """
    found: list[tuple[int, int, int]] = []
    base = powers(len(words) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.astype(np.uint64) + np.uint64(1)) * base[:-1])])
    starts, ends = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for period in range(1, len(words) // REPEATS + 1):
        blocks = np.diff(sums[::period])
        same = blocks[:-1] * base[period] == blocks[1:]
        hits = np.flatnonzero(same[:-1] & same[1:]) * period
        if len(hits) and len(starts):
            known = np.searchsorted(starts, hits, "right") - 1
            hits = hits[(known < 0) | (ends[known] < hits + 3 * period)]
        if not len(hits):
            continue
        differs = np.flatnonzero(words[period:] != words[:-period])
        after = np.unique(np.searchsorted(differs, hits))
        firsts = np.where(after > 0, differs[after - 1] + 1, 0) if len(differs) else np.zeros(1, np.int64)
        lasts = np.append(differs, len(words) - period)[after] + period
        least = max(LEAST_WORDS, REPEATS * period)
        fresh = [(s, e, period) for s, e in zip(firsts.tolist(), lasts.tolist(), strict=True) if e - s >= least]
        known_already = {(s, e) for s, e, _ in found}
        found += [run for run in fresh if run[:2] not in known_already]
        order = sorted((s, e) for s, e, _ in found)
        starts = np.array([s for s, _ in order], np.int64)
        ends = np.maximum.accumulate(np.array([e for _, e in order], np.int64)) if order else starts
    return found


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of a text, by start and then period."""
    numbers: dict[bytes, int] = {}
    coded = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    runs = [
        (first + start, end - start, period)
        for first, last in frequent_segments(coded)
        for start, end, period in runs_in_segment(coded[first:last])
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by one space, without those that a run repeats."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept)] if runs else words)


def periodic_runs(df: DataFrame, text_col: str = "text", runs_col: str = "runs", collapsed_col: str = "collapsed") -> DataFrame:
    """``df`` with the runs of each text and the text without their repeats.

    ``runs_col`` is an array of ``start, length, period`` in words, ordered by start and then period.
    Words are what spaces, tabs and line ends separate; case matters. ``collapsed_col`` has the kept
    words joined by one space. A null or empty text has no runs and collapses to an empty one. Columns
    of ``df`` with these two names are replaced.
    """
    kept = [c for c in df.columns if c not in (runs_col, collapsed_col)]
    fields = [df.schema[c] for c in kept]
    schema = T.StructType([*fields, T.StructField(runs_col, RUNS), T.StructField(collapsed_col, T.StringType())])
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 1024):
                batch = whole.slice(first, 1024)
                runs, texts = [], []
                for text in texts_of(batch.column(batch.schema.get_field_index(text_col))):
                    words = text.split()
                    found = find_runs(words)
                    runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                    texts.append(collapse(words, found).decode())
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(i) for i, c in enumerate(batch.schema.names) if c in kept], pa.array(runs, run_type), pa.array(texts, pa.string())],
                    names=[*kept, runs_col, collapsed_col],
                )

    return df.mapInArrow(search, schema)

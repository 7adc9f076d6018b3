"""A quality classifier: gradient-boosted trees over statistics of whole documents.

The statistics say how a text is written, not what it is about: its length, how words and letters are
made up, and how much of it repeats. Spark fits the trees on histograms of the statistics. The fitted
trees are then flattened into a few arrays, so that numpy scores many documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.bytestrings import row_chunks, shingle_hashes, text_buffers, word_hashes
from kestrel.session import materialize

STATISTICS = (
    "bytes", "words", "lines", "word_bytes", "longest_word", "capitals", "digits", "symbols", "beyond_ascii",
    "symbol_words", "symbol_endings", "shouted_words", "same_as_last", "distinct_words", "distinct_triples", "distinct_lines",
)


def _distinct(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many different values each row has."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    first = np.ones(len(values), bool)
    first[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    return np.bincount(row[first], minlength=len(offsets) - 1)


def _per_part(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many bytes between each start and end have the flag."""
    counts = np.concatenate([[0], np.cumsum(flags)])
    return counts[ends] - counts[starts]


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _measure(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    rows = len(offsets) - 1
    hashes, words = word_hashes(data, offsets)
    if not len(hashes):
        return np.zeros((rows, len(STATISTICS)))
    capital, small, digit = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122), (data >= 48) & (data <= 57)
    gap, beyond = (data == 32) | ((data >= 9) & (data <= 13)), data >= 128
    symbol = ~(capital | small | digit | gap | beyond)
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(~gap & (np.append(True, gap[:-1]) | border[:-1]))
    ends = np.flatnonzero(~gap & (np.append(gap[1:], True) | border[1:])) + 1

    n_bytes, n_words = np.diff(offsets), np.diff(words)
    of_row, of_words = (offsets[:-1], offsets[1:]), (words[:-1], words[1:])
    sizes, symbols, capitals = ends - starts, _per_part(symbol, starts, ends), _per_part(capital, starts, ends)
    longest = np.zeros(rows)
    np.maximum.at(longest, np.repeat(np.arange(rows), n_words), sizes)
    again = np.append(False, hashes[1:] == hashes[:-1])
    again[words[:-1][n_words > 0]] = False
    triples, of_triples = shingle_hashes(hashes, words, 3)

    line = np.cumsum(np.append(True, data[:-1] == 10) | border[:-1])
    first_words = np.flatnonzero(np.diff(line[starts], prepend=0))
    lines, of_lines = np.add.reduceat(hashes, first_words), np.searchsorted(first_words, words)
    n_lines = np.diff(of_lines)
    return np.column_stack([
        np.log1p(n_bytes), np.log1p(n_words), _share(n_lines, n_words), _share(_per_part(~gap, *of_row), n_words), np.log1p(longest),
        *[_share(_per_part(kind, *of_row), n_bytes) for kind in (capital, digit, symbol, beyond)],
        _share(_per_part(symbols == sizes, *of_words), n_words),
        _share(_per_part((symbols >= 2) & (symbols < sizes), *of_words), n_words),
        _share(_per_part((capitals >= 2) & (capitals + symbols == sizes), *of_words), n_words),
        _share(_per_part(again, *of_words), n_words),
        _share(_distinct(hashes, words), n_words),
        _share(_distinct(triples, of_triples), np.diff(of_triples)),
        _share(_distinct(lines, of_lines), n_lines),
    ])


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; a null or empty text has only zeros."""
    data, offsets = text_buffers(column)
    parts = [_measure(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in row_chunks(offsets)]
    return np.concatenate([np.zeros((0, len(STATISTICS))), *parts])


@dataclass
class QualityModel:
    """Trees as arrays: a node sends a row to ``left`` if its statistic number ``feature`` is at most
    ``limit``, else to ``right``; a leaf leads to itself. ``roots`` are the trees' first nodes."""

    roots: np.ndarray
    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of statistics."""
        rows = np.arange(len(statistics))[:, None]
        node = np.tile(self.roots, (len(statistics), 1))
        for _ in range(self.depth):
            node = np.where(statistics[rows, self.feature[node]] <= self.limit[node], self.left[node], self.right[node])
        return 1 / (1 + np.exp(-2 * self.value[node].sum(axis=1)))


def _flatten(trees: list, weights: list[float]) -> QualityModel:
    nodes: list[tuple[int, float, int, int, float]] = []

    def add(node, weight: float) -> int:
        at = len(nodes)
        nodes.append((0, np.inf, at, at, weight * node.prediction()))
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            left, right = add(node.leftChild(), weight), add(node.rightChild(), weight)
            nodes[at] = (split.featureIndex(), split.threshold(), left, right, 0.0)
        return at

    roots = [add(tree._java_obj.rootNode(), weight) for tree, weight in zip(trees, weights, strict=True)]
    feature, limit, left, right, value = (np.array(column) for column in zip(*nodes, strict=True))
    return QualityModel(np.array(roots), feature, limit, left, right, value, max(tree.depth for tree in trees))


def train(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    max_rows: int = 100_000, trees: int = 20, depth: int = 4,
) -> QualityModel:
    """Fit the trees on about ``max_rows`` labelled documents, or on all if there are fewer.

    The sample is the same for the same ids, and small enough to be sent to every executor. Rows with a
    null label or id are not used; of several labels of one id the smallest counts. With labels of one
    class only, every text gets that class's smoothed share.
    """
    known = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label"))
    known = known.where("label in (0, 1) and id is not null").groupBy("id").agg(F.min("label").alias("label"))
    total = known.count()
    if total > max_rows:
        known = known.where(F.pmod(F.xxhash64(F.lit(11), "id"), F.lit(1_000_000)) < int(1_000_000 * max_rows / total))
    texts = documents.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(list(text_statistics(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), values], names=["label", "statistics"])

    measured = materialize(
        texts.join(F.broadcast(known), "id").select("label", "text").mapInArrow(measure, "label int, statistics array<double>"), "text-statistics"
    )
    sizes = dict(measured.groupBy("label").count().collect())
    good, poor = sizes.get(1, 0), sizes.get(0, 0)
    if not good or not poor:
        value = np.array([np.log((good + 1) / (poor + 1)) / 2])
        none = np.zeros(1, np.int64)
        return QualityModel(none, none, np.full(1, np.inf), none, none, value, 0)
    rows = measured.select(F.col("label").cast("double").alias("label"), array_to_vector("statistics").alias("features"))
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=5).fit(rows)
    return _flatten(fitted.trees, fitted.treeWeights)


def score_quality(df: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "quality") -> DataFrame:
    """``df`` with the probability that each text is of good quality in ``score_col``.

    A null or empty text is scored by its statistics, which are all zero. A column of ``df`` called
    ``score_col`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    df = df.drop(score_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.schema.get_field_index(text_col))
            scores = pa.array(shared.value.score(text_statistics(text)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, score_col])

    return df.mapInArrow(score, df.withColumn(score_col, F.lit(0.0).cast("double")).schema)

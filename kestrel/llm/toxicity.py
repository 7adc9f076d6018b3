"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

An n-gram counts as present or absent in a text, whatever the text's length. Its value is the log
of how much more often toxic texts contain it than clean ones, and a logistic regression over these
values gives the score. The model is fitted on a bounded sample of labelled documents; scoring reads
every document in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.bytestrings import MULTIPLIER, row_chunks, text_buffers
from kestrel.session import materialize

ORDERS = (4, 5, 6)
BITS = 20


@dataclass
class ToxicityModel:
    """``selected`` says which hashed n-grams count, ``weights`` holds their part of the score."""

    selected: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-(self.bias + self.weights[features].sum()))))


def ngram_features(data: np.ndarray, offsets: np.ndarray, selected: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """For each row the distinct hashed n-grams of its bytes, A-Z in lower case, in sorted order.

    A space stands before and after each text. With ``selected``, only those n-grams are given.
    """
    for first, last in row_chunks(offsets):
        lengths = np.diff(offsets[first : last + 1])
        spaced = offsets[first : last + 1] - offsets[first] + 2 * np.arange(last - first + 1)
        text = np.full(spaced[-1], 32, np.uint8)
        part = data[offsets[first] : offsets[last]]
        text[np.arange(len(part)) + np.repeat(2 * np.arange(last - first) + 1, lengths)] = part
        text += ((text >= 65) & (text <= 90)).astype(np.uint8) * np.uint8(32)
        rows, found = [], []
        packed = text.astype(np.uint64)
        for order in range(2, max(ORDERS) + 1):
            packed = (packed[:-1] << np.uint64(8)) | text[order - 1 :]
            if order not in ORDERS:
                continue
            hashed = ((packed * MULTIPLIER + np.uint64(order)) * MULTIPLIER) >> np.uint64(64 - BITS)
            at = np.arange(len(hashed)) if selected is None else np.flatnonzero(selected[hashed])
            row = np.searchsorted(spaced, at, "right") - 1
            inside = at + order <= spaced[row + 1]
            rows.append(row[inside])
            found.append(hashed[at[inside]])
        keys = np.unique((np.concatenate(rows).astype(np.uint64) << np.uint64(BITS)) | np.concatenate(found))
        cuts = np.searchsorted(keys, np.arange(1, last - first, dtype=np.uint64) << np.uint64(BITS))
        yield from np.split((keys & np.uint64((1 << BITS) - 1)).astype(np.int64), cuts)


def _association(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-likelihood ratio statistic between containing an n-gram and being toxic."""
    n, share = n_toxic + n_clean, (toxic + clean) / (n_toxic + n_clean)
    out = np.zeros(len(toxic))
    for seen, size in ((toxic, n_toxic), (clean, n_clean)):
        for count, expected in ((seen, size * share), (size - seen, size * (1 - share))):
            out += np.where(count > 0, count * np.log(np.maximum(count, 1) / np.maximum(expected, 1e-12)), 0)
    return 2 * out


def choose_ngrams(counts: np.ndarray, n_clean: int, n_toxic: int, min_association: float = 16.0) -> tuple[np.ndarray, np.ndarray]:
    """Which n-grams go with one class beyond chance, and the log-count ratio of each.

    ``counts`` are the numbers of clean and of toxic documents that have each n-gram.
    ``min_association`` is the least log-likelihood ratio of an n-gram; 16 is reached by chance once
    in 16,000. With one class only, no n-gram tells anything.
    """
    if not n_clean or not n_toxic:
        return np.zeros(counts.shape[1], bool), np.zeros(counts.shape[1])
    ratio = np.log((counts[1] + 1) / (n_toxic + 2)) - np.log((counts[0] + 1) / (n_clean + 2))
    return _association(counts[1], counts[0], n_toxic, n_clean) >= min_association, ratio


def fit(
    features: list[np.ndarray], toxic: np.ndarray, selected: np.ndarray, ratio: np.ndarray, l2: float = 1e-3, steps: int = 300
) -> ToxicityModel:
    """A logistic regression on each document's ``selected`` n-grams, scaled by ``ratio``.

    Both classes weigh the same. With one class only, every score is its smoothed share.
    """
    n_clean, n_toxic = int((toxic == 0).sum()), int((toxic == 1).sum())
    if not n_clean or not n_toxic:
        return ToxicityModel(selected, np.zeros(len(selected)), float(np.log((n_toxic + 1) / (n_clean + 1))))
    places = np.flatnonzero(selected)
    row_of = np.repeat(np.arange(len(features)), [len(f) for f in features])
    column = np.searchsorted(places, np.concatenate(features))
    value = ratio[places][column]
    share = np.where(toxic == 1, 0.5 / n_toxic, 0.5 / n_clean)
    w, bias = np.zeros(len(places)), 0.0
    m1, m2 = np.zeros(len(places) + 1), np.zeros(len(places) + 1)
    for step in range(1, steps + 1):
        margin = bias + np.bincount(row_of, value * w[column], len(features))
        error = ((1 + np.tanh(margin / 2)) / 2 - toxic) * share
        slope = np.append(np.bincount(column, value * error[row_of], len(places)) + l2 * w, error.sum())
        m1, m2 = 0.9 * m1 + 0.1 * slope, 0.999 * m2 + 0.001 * slope**2
        move = 0.02 * (m1 / (1 - 0.9**step)) / (np.sqrt(m2 / (1 - 0.999**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    weights = np.zeros(len(selected))
    weights[places] = w * ratio[places]
    return ToxicityModel(selected, weights, float(bias))


def train(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_per_class: int = 3000,
) -> ToxicityModel:
    """Fit the classifier on at most ``max_per_class`` labelled documents of each class.

    The sample is the same for the same labels: those with the smallest hash of their id. Rows
    whose label is null are not used. Spark counts the n-grams; only the telling ones of each
    sampled document reach the driver.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    order = F.xxhash64(F.lit(7), "id")
    sample = known.where("label = 0").orderBy(order).limit(max_per_class).unionByName(
        known.where("label = 1").orderBy(order).limit(max_per_class)
    )
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f.astype("<i4").tobytes() for f in ngram_features(*text_buffers(batch.column("text")))]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.binary())], names=["label", "features"])

    rows = materialize(texts.select("label", "text").mapInArrow(features, "label int, features binary"), "ngram-features")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BITS), np.int32)
        for batch in batches:
            for label, row in zip(batch.column("label").to_pylist(), batch.column("features"), strict=True):
                counts[label][np.frombuffer(row.as_buffer(), "<i4")] += 1
        found = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int32)) for a in (found, *counts[:, found])], names=["ngram", "clean", "toxic"])

    summed = rows.mapInArrow(count, "ngram int, clean int, toxic int").groupBy("ngram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    table = summed.toArrow()
    counts = np.zeros((2, 1 << BITS))
    for label, name in enumerate(("clean", "toxic")):
        counts[label, table.column("ngram").to_numpy()] = table.column(name).to_numpy()
    sizes = dict(rows.groupBy("label").count().collect())
    selected, ratio = choose_ngrams(counts, sizes.get(0, 0), sizes.get(1, 0))
    telling = documents.sparkSession.sparkContext.broadcast(selected)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = (np.frombuffer(row.as_buffer(), "<i4") for row in batch.column("features"))
            kept = pa.array([row[telling.value[row]].tobytes() for row in whole], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("label"), kept], names=["label", "features"])

    sampled = rows.mapInArrow(keep, "label int, features binary").toArrow()
    found = [np.frombuffer(f, "<i4") for f in sampled.column("features").to_pylist()]
    return fit(found, sampled.column("label").to_numpy().astype(np.float64), selected, ratio)


def score_toxicity(df: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``df`` with the probability that each text is toxic in ``score_col``.

    A null or empty text gets the score of a text without any telling n-gram. A column of ``df``
    called ``score_col`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    df = df.drop(score_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.schema.get_field_index(text_col))
            rows = ngram_features(*text_buffers(text), shared.value.selected)
            scores = pa.array([shared.value.score(f) for f in rows], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, score_col])

    return df.mapInArrow(score, df.withColumn(score_col, F.lit(0.0).cast("double")).schema)

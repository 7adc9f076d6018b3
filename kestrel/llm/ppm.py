"""Language-model scores of documents by prediction by partial matching.

The model is a trie of byte contexts with the bytes that followed each. A byte is predicted from the
longest context in the trie; if it never followed there, the model escapes to the next shorter one,
where the bytes already ruled out no longer count. A word-frequency score stands beside it as a
baseline.

The model has every context and word of the training documents, however rare. Every task holds the
contexts that make up at least one in 2**20 of all positions, and the frequent words by the same
share. What follows rarer contexts, and rarer words, are looked up by a shuffle in buckets. A bucket
has all contexts that end in the same bytes, and so all the shorter ones to escape to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.bytestrings import MULTIPLIER, row_chunks, text_buffers, word_hashes
from kestrel.session import materialize

#: Bytes that no UTF-8 text has: before each text, and the symbol that ends it.
START, END = 0xFF, 0xFE
SYMBOLS = 257
SHARE = 1 << 20
WORDS_PER_BUCKET = 1 << 22
#: Buckets on top of what the size asks for; a few would each meet, and answer, nearly every document.
MORE_BUCKETS = 64
WORD = np.dtype([("word", "<u8"), ("row", "<i8"), ("n", "<i4")])
GRAM = np.dtype([("gram", "<u8"), ("row", "<i8")])
#: Contexts with these last bytes in common share a bucket; every task holds all shorter contexts.
ENDING = 3


def context_grams(data: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and each end of text with the ``order`` bytes before it, packed in 64 bits, and the
    offsets of each row's."""
    rows = len(offsets) - 1
    padded = np.full(len(data) + rows * (order + 1), START, np.uint8)
    padded[np.arange(len(data)) + np.repeat(np.arange(rows) * (order + 1) + order, np.diff(offsets))] = data
    borders = offsets + np.arange(rows + 1) * (order + 1)
    padded[borders[1:] - 1] = END
    grams = np.zeros(max(0, len(padded) - order), np.uint64)
    for i in range(order + 1):
        grams = (grams << np.uint64(8)) | padded[i : i + len(grams)]
    counts = np.diff(offsets) + 1
    ends = np.concatenate([[0], np.cumsum(counts)])
    return grams[np.arange(ends[-1]) + np.repeat(borders[:-1] - ends[:-1], counts)], ends


class HashIndex:
    """Finds the places of 64-bit keys in the array it was made from, for many keys at once."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, (4 * len(keys)).bit_length())
        self.places = np.full(1 << self.bits, -1, np.int32)
        self.keys = np.append(keys, np.uint64(0))
        left, slot = np.arange(len(keys), dtype=np.int32), self._slot(keys)
        while len(left):
            free = self.places[slot] < 0
            self.places[slot[free]] = left[free]
            lost = self.places[slot] != left
            left, slot = left[lost], (slot[lost] + 1) & (len(self.places) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * MULTIPLIER) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        slot = self._slot(keys)
        out = self.places[slot]
        open_ = np.flatnonzero((out >= 0) & (self.keys[out] != keys))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (len(self.places) - 1)
            out[open_] = self.places[slot[open_]]
            open_ = open_[(out[open_] >= 0) & (self.keys[out[open_]] != keys[open_])]
        return out


class ContextTrie:
    """Log probabilities of bytes after their contexts.

    ``grams`` and ``counts`` hold, for each order from 0 up, how often each context (upper bytes) was
    followed by each symbol (lowest byte). Escapes weigh as many as the context has symbols.
    """

    def __init__(self, grams: list[np.ndarray], counts: list[np.ndarray]):
        self.levels = []
        below = None
        for order, (gram, count) in enumerate(zip(grams, counts, strict=True)):
            context, of = np.unique(gram >> np.uint64(8), return_inverse=True)
            total = np.bincount(of, count, len(context))
            kinds = np.bincount(of, minlength=len(context)).astype(float)
            level = {
                "entries": HashIndex(gram), "contexts": HashIndex(context), "log_count": np.log(count),
                "log_direct": np.log(count) - np.log(total + kinds)[of], "log_escape": np.log(kinds) - np.log(total + kinds),
            }
            if below is None:
                left_total = np.zeros(len(context))
                left_kinds = np.maximum(SYMBOLS - kinds, 1)
            else:
                # What the next shorter context still offers once this context's symbols are ruled out.
                mask = np.uint64((1 << (8 * order)) - 1)
                parent = below["contexts"].find(context & (mask >> np.uint64(8)) if order > 1 else np.zeros_like(context))
                same = below["entries"].find(gram & mask)
                left_total = below["total"][parent] - np.bincount(of, below["count"][same], len(context))
                left_kinds = below["kinds"][parent] - kinds
            with np.errstate(divide="ignore"):
                level["log_left"] = np.log(np.maximum(left_total + left_kinds, 1))
                level["log_pass"] = np.where(left_kinds > 0, np.log(np.maximum(left_kinds, 1)) - level["log_left"], 0.0)
            below = level | {"total": total, "kinds": kinds, "count": count}
            self.levels.append(level)

    def log_probability(self, grams: np.ndarray, partial: bool = False) -> np.ndarray:
        """Natural log of the probability of each gram's last symbol after the bytes before it.

        With ``partial``, it is NaN where the trie lacks the gram's longest context.
        """
        out = np.zeros(len(grams))
        open_, longer = np.arange(len(grams)), np.full(len(grams), -1)
        for order in range(len(self.levels) - 1, -1, -1):
            level, above = self.levels[order], self.levels[min(order + 1, len(self.levels) - 1)]
            key = grams[open_] & np.uint64((1 << (8 * order + 8)) - 1)
            entry = level["entries"].find(key)
            first, hit = longer < 0, entry >= 0
            direct, after = hit & first, hit & ~first
            out[open_[direct]] += level["log_direct"][entry[direct]]
            out[open_[after]] += level["log_count"][entry[after]] - above["log_left"][longer[after]]
            open_, longer, key = open_[~hit], longer[~hit], key[~hit]
            context = level["contexts"].find(key >> np.uint64(8))
            known, escaped = context >= 0, longer >= 0
            start = known & ~escaped
            out[open_[start]] += level["log_escape"][context[start]]
            out[open_[escaped]] += above["log_pass"][longer[escaped]]
            longer = np.where(known, context, -1)
            if partial and order == len(self.levels) - 1:
                out[open_[~known]] = np.nan
                open_, longer = open_[known], longer[known]
        root = self.levels[0]["log_left"] if self.levels and len(self.levels[0]["log_left"]) else np.log([SYMBOLS])
        out[open_] -= root[0]
        return out


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    values, of = np.unique(np.concatenate(keys), return_inverse=True)
    return values, np.bincount(of, np.concatenate(counts), len(values)).astype(np.int64)


def _count(training: DataFrame, order: int) -> DataFrame:
    """``kind, key, n``: how often each gram of the highest order (0) and each word (1) occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[list, list]] = [([], []), ([], [])]
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            for first, last in row_chunks(offsets, 1 << 21):
                part, borders = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                for (keys, counts), seen in zip(found, (context_grams(part, borders, order)[0], word_hashes(part, borders)[0]), strict=True):
                    values, n = np.unique(seen, return_counts=True)
                    keys.append(values)
                    counts.append(n)
                    if len(keys) == 8:
                        values, n = _merged(keys, counts)
                        keys[:], counts[:] = [values], [n]
        for kind, (keys, counts) in enumerate(found):
            if keys:
                values, n = _merged(keys, counts)
                for at in range(0, len(values), 1 << 16):
                    some = values[at : at + (1 << 16)].view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(some), kind, np.int32)), pa.array(some), pa.array(n[at : at + (1 << 16)])], names=["kind", "key", "n"]
                    )

    return training.select("text").mapInArrow(count, "kind int, key bigint, n bigint").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _frequent(grams: DataFrame, order: int, share: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Grams and counts, for each order, of the contexts that every task holds."""
    total = grams.agg(F.sum("n")).first()[0] or 0
    orders = F.explode(F.array(*[F.struct(F.lit(k).alias("level"), F.col("key").bitwiseAND((1 << (8 * k + 8)) - 1).alias("gram")) for k in range(order + 1)]))
    entries = grams.select(orders.alias("o"), "n").groupBy("o.level", "o.gram").agg(F.sum("n").alias("n"))
    kept = (
        entries.groupBy("level", F.shiftrightunsigned("gram", 8).alias("context"))
        .agg(F.sum("n").alias("total"), F.collect_list(F.struct("gram", "n")).alias("followers"))
        .where((F.col("total") * share >= total) | (F.col("level") < min(order, ENDING)))
        .select("level", F.explode("followers").alias("f"))
        .select("level", "f.gram", "f.n")
        .toArrow()
    )
    level, gram, n = (kept.column(c).to_numpy() for c in ("level", "gram", "n"))
    return [gram[level == k].astype(np.uint64) for k in range(order + 1)], [n[level == k].astype(float) for k in range(order + 1)]


def _by_bucket(records: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The buckets that occur and the packed records of each."""
    order = np.argsort(bucket, kind="stable")
    values, starts = np.unique(bucket[order], return_index=True)
    return values, [p.tobytes() for p in np.split(records[order], starts[1:])]


def _received(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and counts of a bucket, and the records that ask for them."""
    keys, n, asked = [], [], [np.zeros(0, kind)]
    for batch in batches:
        keys.append(batch.column("key").drop_null().to_numpy())
        n.append(batch.column("n").drop_null().to_numpy())
        asked += [np.frombuffer(b, kind) for b in batch.column("packed").to_pylist() if b]
    return np.concatenate(keys).view(np.uint64), np.concatenate(n), np.concatenate(asked)


def score_corpus(documents: DataFrame, order: int = 5, share: int = SHARE) -> DataFrame:
    """``doc_id, training, n_tokens, n_known, train_tokens, base_score, score``, one row per row.

    ``documents`` has ``doc_id``, ``text`` and the boolean ``training``, which says what the models
    learn from. ``score`` is the trie's log10 probability of the text's bytes and its end.
    ``base_score`` is that of its words and its end by their frequencies with one added to each
    count; ``n_known`` of the ``n_tokens`` occur in training. A null text counts as empty, a null
    ``training`` as false. Without training documents every byte is equally likely.
    """
    docs = documents.select(
        "doc_id", F.coalesce("training", F.lit(False)).alias("training"), F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64("doc_id", "text").alias("row"),
    )
    training = docs.where("training")
    counts = materialize(_count(training, order), "corpus-counts")
    words = counts.where("kind = 1").select("key", "n")
    n_words, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    texts = training.count()
    n_tokens, vocabulary = n_words + texts, kinds + (texts > 0)
    common = words.where(F.col("n") * share >= n_tokens).toArrow()
    buckets = max(1, documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (8 * WORDS_PER_BUCKET) + MORE_BUCKETS
    endings, ending = buckets | 1, min(order, ENDING)
    grams, followed = _frequent(counts.where("kind = 0"), order, share)
    short = documents.sparkSession.sparkContext.broadcast((grams[:ending], followed[:ending]))
    model = documents.sparkSession.sparkContext.broadcast(
        (ContextTrie(grams, followed), common.column("key").to_numpy().view(np.uint64), common.column("n").to_numpy())
    )
    schema = pa.schema(
        [("doc_id", pa.int64()), ("training", pa.bool_()), ("row", pa.int64()), ("n_tokens", pa.int64()), ("known", pa.int64()),
         ("logs", pa.float64()), ("score", pa.float64()), ("kind", pa.int32()), ("bucket", pa.int64()), ("packed", pa.binary())]
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, keys, n = model.value
        frequent, logs = HashIndex(keys), np.append(np.log10(n + 1.0), 0.0)
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            rows = batch.column("row").to_numpy()
            for first, last in row_chunks(offsets, 1 << 20):
                part, borders = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                size = last - first
                grams, ends = context_grams(part, borders, order)
                probability = trie.log_probability(grams, partial=texts > 0)
                rare = np.flatnonzero(np.isnan(probability))
                probability[rare] = 0
                if len(rare):
                    out = np.zeros(len(rare), GRAM)
                    out["gram"], out["row"] = grams[rare], rows[first:last][np.searchsorted(ends, rare, "right") - 1]
                    last_bytes = (out["gram"] >> np.uint64(8)) & np.uint64((1 << (8 * ending)) - 1)
                    bucket, packed = _by_bucket(out, (last_bytes % np.uint64(endings)).astype(np.int64))
                    yield _filled(schema, len(bucket), kind=np.zeros(len(bucket), np.int32), bucket=bucket, packed=packed)
                probability = np.add.reduceat(probability, ends[:-1]) / np.log(10)
                found, at = word_hashes(part, borders)
                of = np.repeat(np.arange(size), np.diff(at))
                place = frequent.find(found)
                known = np.bincount(of[place >= 0], minlength=size)
                yield _filled(schema, size, doc_id=batch.column("doc_id")[first:last], training=batch.column("training")[first:last],
                              row=rows[first:last], n_tokens=np.diff(at) + 1, known=known, logs=np.bincount(of, logs[place], size), score=probability)
                rare = np.flatnonzero(place < 0)
                if not len(rare):
                    continue
                out = np.zeros(len(rare), WORD)
                out["word"], out["row"], out["n"] = found[rare], rows[first:last][of[rare]], 1
                bucket, packed = _by_bucket(out, (out["word"] % np.uint64(buckets)).astype(np.int64))
                yield _filled(schema, len(bucket), kind=np.ones(len(bucket), np.int32), bucket=bucket, packed=packed)

    ddl = "doc_id bigint, training boolean, row bigint, n_tokens bigint, known bigint, logs double, score double, kind int, bucket bigint, packed binary"
    scored = materialize(docs.select(F.col("doc_id").cast("long"), "training", "text", "row").mapInArrow(score, ddl), "scored")

    def look_up(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, asked = _received(batches, WORD)
        if not len(asked):
            return
        n, place = np.append(n, 0), HashIndex(keys).find(asked["word"])
        row, of = np.unique(asked["row"], return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(row), pa.array(np.bincount(of, place >= 0, len(row)).astype(np.int64)), pa.array(np.bincount(of, np.log10(n[place] + 1.0), len(row)))],
            names=["row", "more_known", "more_logs"],
        )

    def look_up_grams(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, asked = _received(batches, GRAM)
        if not len(asked):
            return
        levels = [_merged([keys & np.uint64((1 << (8 * k + 8)) - 1)], [n]) for k in range(ending, order + 1)]
        trie = ContextTrie([*short.value[0], *(g for g, _ in levels)], [*short.value[1], *(c for _, c in levels)])
        logs = np.concatenate([trie.log_probability(asked["gram"][at : at + (1 << 20)]) for at in range(0, len(asked), 1 << 20)])
        row, of = np.unique(asked["row"], return_inverse=True)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(np.bincount(of, logs, len(row)) / np.log(10))], names=["row", "more_score"])

    asked = scored.where("packed is not null").select("kind", "bucket", F.lit(None).cast("long").alias("key"), F.lit(None).cast("long").alias("n"), "packed")
    unsigned = F.pmod(F.pmod("key", F.lit(buckets)) + F.when(F.col("key") < 0, F.lit((1 << 64) % buckets)).otherwise(0), F.lit(buckets))
    answers = words.where(F.col("n") * share < n_tokens).select(unsigned.alias("bucket"), "key", "n", F.lit(None).cast("binary").alias("packed"))
    last_bytes = F.shiftrightunsigned("key", 8).bitwiseAND((1 << (8 * ending)) - 1)
    followers = counts.where("kind = 0").select((last_bytes % endings).alias("bucket"), "key", "n", F.lit(None).cast("binary").alias("packed"))
    of_words = asked.where("kind = 1").drop("kind").unionByName(answers).groupBy("bucket")
    of_grams = asked.where("kind = 0").drop("kind").unionByName(followers).groupBy("bucket")
    rest = (
        of_words.applyInArrow(look_up, "row bigint, more_known bigint, more_logs double")
        .unionByName(of_grams.applyInArrow(look_up_grams, "row bigint, more_score double"), allowMissingColumns=True)
        .groupBy("row").agg(*[F.sum(c).alias(c) for c in ("more_known", "more_logs", "more_score")])
    )
    texts_of_row = scored.where("packed is null")
    copies = texts_of_row.groupBy("row").agg(F.count(F.lit(1)).alias("copies"))
    whole = texts_of_row.drop("kind", "bucket", "packed").join(rest.join(copies, "row"), "row", "left")
    known = F.col("known") + F.coalesce(F.col("more_known") / F.col("copies"), F.lit(0)).cast("long")
    logs = F.col("logs") + F.coalesce(F.col("more_logs") / F.col("copies"), F.lit(0.0))
    return whole.select(
        "doc_id", "training", "n_tokens", (known + int(texts > 0)).alias("n_known"), F.lit(n_tokens).cast("long").alias("train_tokens"),
        (logs + float(np.log10(texts + 1.0)) - F.col("n_tokens") * float(np.log10(n_tokens + vocabulary + 1.0))).alias("base_score"),
        (F.col("score") + F.coalesce(F.col("more_score") / F.col("copies"), F.lit(0.0))).alias("score"),
    )


def _filled(schema: pa.Schema, rows: int, **columns) -> pa.RecordBatch:
    """A batch with the given columns; the others are null."""
    arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)

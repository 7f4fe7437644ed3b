"""Linear text classifiers on averaged, hashed subword embeddings.

Every word contributes its own hashed vector and those of its character n-grams. Of
the word pairs, those that repeat a word share one vector, so that stuck texts show. A
document is the average of all of them, followed by a softmax layer. Training is plain
stochastic gradient descent in numpy over a bounded sample. As everything after the
lookup is linear, a trained model folds into one table of class scores per bucket.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from mercurio.llm.ragged import gather, offsets_of, sum_runs
from mercurio.session import ship_package

BUCKETS = 1 << 16
REPEATED = BUCKETS  # one more bucket, for a word that follows itself
GRAMS = (3, 4)
_STEP = np.uint64(0x100000001B3)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of every word and its character n-grams, and the word each belongs to.

    Words are framed by spaces, so prefixes and suffixes differ from inner n-grams.
    """
    framed = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), words.cast(pa.large_string()),
                                         pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
    bounds = np.frombuffer(framed.buffers()[1], np.int64)[framed.offset:framed.offset + len(framed) + 1]
    data = np.frombuffer(framed.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]].astype(np.uint64)
    bounds = bounds - bounds[0]
    owner = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(bounds))
    buckets, owners = [], []
    rolled = data + np.uint64(1)
    for size in range(2, max(GRAMS) + 1):
        rolled = rolled[:-1] * _STEP + data[size - 1:] if len(rolled) > 1 else rolled[:0]
        if size in GRAMS:
            inside = np.flatnonzero(owner[:len(rolled)] == owner[size - 1:size - 1 + len(rolled)])
            buckets.append(rolled[inside] * np.uint64(size))
            owners.append(owner[inside])
    # The whole word: a sum that weighs each byte by its place.
    place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    with np.errstate(over="ignore"):
        whole = np.add.reduceat((data + np.uint64(3)) * (place.astype(np.uint64) * _MIX | np.uint64(1)), bounds[:-1]) if len(words) else rolled[:0]
    buckets.append(whole)
    owners.append(np.arange(len(words), dtype=np.int32))
    flat, owner = np.concatenate(buckets), np.concatenate(owners)
    return ((flat * _MIX) >> np.uint64(64 - (BUCKETS - 1).bit_length())).astype(np.int32), owner


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of a batch, the word numbers of all texts in order, and where each text starts."""
    split = pc.utf8_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    coded = split.flatten().dictionary_encode()
    return coded.dictionary, np.asarray(coded.indices, np.int64), np.asarray(split.offsets, np.int64)


def _repeats(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which words of a batch follow themselves in the same text."""
    again = np.zeros(len(codes), bool)
    again[1:] = codes[1:] == codes[:-1]
    again[offsets[:-1][offsets[:-1] < len(codes)]] = False
    return again


@dataclass
class SubwordModel:
    """Class scores per bucket, bias, the class names, and the temperature that calibrates them."""

    table: np.ndarray
    bias: np.ndarray
    classes: list
    repeats: bool
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        words, codes, offsets = _words(texts)
        flat, owner = word_features(words)
        lengths = np.bincount(owner, minlength=len(words))
        per_word = np.column_stack([*(np.bincount(owner, scores[flat], len(words)) for scores in self.table.T), lengths])
        per_place = per_word[codes]
        if self.repeats:
            again = _repeats(codes, offsets)
            # As heavy as the word itself, whose features are many.
            per_place[again] += lengths[codes[again], None] * np.append(self.table[REPEATED], 1)
        total = sum_runs(per_place, offsets)
        return total[:, :-1] / np.maximum(total[:, -1:], 1) + self.bias

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return softmax(self.logits(texts) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def labelled_features(labelled: DataFrame, max_docs: int, repeats: bool) -> list[tuple[object, np.ndarray, np.ndarray]]:
    """(label, buckets, shares) of the sample that :func:`sampled_features` draws."""
    features = sampled_features(labelled, max_docs, repeats)
    return [] if features is None else _feature_rows(features.toArrow(), max_docs)


def fit_in_task(labelled: DataFrame, max_docs: int, repeats: bool, fit):
    """``fit(rows)`` of the same rows, run in a single task so that only its result reaches the driver."""
    features = sampled_features(labelled, max_docs, repeats)

    def run(batches):
        model = fit(_feature_rows(pa.Table.from_batches(batches), max_docs))
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(model)], pa.binary())})

    return fit([]) if features is None else pickle.loads(features.repartition(1).mapInArrow(run, "model binary").first()[0])


def sampled_features(labelled: DataFrame, max_docs: int, repeats: bool) -> DataFrame | None:
    """``h, label, at, share`` of about ``max_docs`` rows of ``(key, text, label)``; None if there are no rows.

    The sample is the rows with the smallest hashes of ``key``: the same on every run and
    independent of how the table is stored. Whole texts are used.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    order = F.xxhash64(F.col("key").cast("string"))
    top = labelled.select(order.alias("h")).orderBy("h").limit(max_docs).agg(F.max("h")).first()[0]
    if top is None:
        return None

    def run(batches):
        for batch in batches:
            words, codes, offsets = _words(batch.column(0))
            flat, owner = word_features(words)
            lengths = np.bincount(owner, minlength=len(words))
            flat, starts = flat[np.argsort(owner, kind="stable")], offsets_of(lengths)
            again = _repeats(codes, offsets) & repeats
            rows = []
            for a, b in zip(offsets[:-1], offsets[1:]):
                used, times = np.unique(codes[a:b], return_counts=True)
                found, per_word = gather(flat, starts, used)
                count = np.bincount(found, np.repeat(times, per_word), BUCKETS + 1)
                count[REPEATED] = lengths[codes[a:b][again[a:b]]].sum()
                at = np.flatnonzero(count)
                rows.append((at.astype(np.int32), (count[at] / max(count.sum(), 1)).astype(np.float32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(2), pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                 pa.array([r[1] for r in rows], pa.list_(pa.float32()))], names=["h", "label", "at", "share"])

    picked = labelled.withColumn("h", order).where(F.col("h") <= top).select("text", "h", F.col("label").cast("string").alias("label"))
    return picked.mapInArrow(run, "h long, label string, at array<int>, share array<float>")


def _feature_rows(table: pa.Table, max_docs: int) -> list[tuple[object, np.ndarray, np.ndarray]]:
    # Ties of the last hash could exceed the bound; the order makes training repeatable.
    table = table.combine_chunks().sort_by([("h", "ascending"), ("label", "ascending")]).slice(0, max_docs)
    shares = table["share"].combine_chunks()
    return [(label, at.values.to_numpy(), shares[i].values.to_numpy())
            for i, (label, at) in enumerate(zip(table["label"].to_pylist(), table["at"].combine_chunks()))]


def train(rows: list, repeats: bool, dim: int = 16, epochs: int = 8, rate: float = 0.5, seed: int = 1) -> SubwordModel:
    """Fit embeddings and softmax layer; the last fifth of the rows only sets the temperature."""
    if not rows:
        return SubwordModel(np.zeros((BUCKETS + 1, 1), np.float32), np.zeros(1), [None], repeats)
    classes = sorted({r[0] for r in rows})
    target = np.array([classes.index(r[0]) for r in rows])
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (BUCKETS + 1, dim)).astype(np.float32)
    layer, bias = np.zeros((dim, len(classes)), np.float32), np.zeros(len(classes), np.float32)
    fit = np.arange(len(rows)) if len(rows) < 50 else np.arange(len(rows) * 4 // 5)
    steps, total = 0, epochs * len(fit)
    for _ in range(epochs):
        for i in rng.permutation(fit):
            _, at, share = rows[i]
            hidden = share @ vectors[at]
            wrong = softmax(hidden @ layer + bias)
            wrong[target[i]] -= 1
            step = rate * (1 - steps / total)
            back = layer @ wrong
            layer -= step * np.outer(hidden, wrong)
            bias -= 0.1 * step * wrong
            # Shares are tiny in long texts, so the embedding step is scaled by their norm.
            vectors[at] -= np.outer(step * share / max(float(share @ share), 1e-6) * 0.05, back)
            steps += 1
    model = SubwordModel(vectors @ layer, bias.astype(np.float64), classes, repeats)
    held = np.arange(len(rows) * 4 // 5, len(rows)) if len(rows) >= 50 else fit
    scores = np.array([rows[i][2] @ model.table[rows[i][1]] + model.bias for i in held])
    loss = {t: -np.log(softmax(scores / t)[np.arange(len(held)), target[held]] + 1e-12).mean() for t in 2.0 ** np.arange(-1, 4)}
    model.temperature = min(loss, key=loss.get)
    return model


def score(docs: DataFrame, model: SubwordModel, id_col: str, text_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns with ``probs``, one probability for each of the model's classes."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), *keep)

    def run(batches):
        for batch in batches:
            probs = shared.value.probabilities(batch.column(1))
            bounds = pa.array(np.arange(len(probs) + 1) * probs.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], pa.ListArray.from_arrays(bounds, pa.array(probs.ravel()))],
                                             names=["_id", *batch.schema.names[2:], "probs"])

    from pyspark.sql import types as T

    fields = [f for f in source.schema.fields if f.name != "_text"]
    return source.mapInArrow(run, T.StructType([*fields, T.StructField("probs", T.ArrayType(T.DoubleType()))]))

"""Score the quality of texts with random-indexing word vectors and a small network.

Every frequent token has a fixed sparse random index vector. Its word vector
sums the index vectors of its neighbours over the whole collection. A document
is the mean of its tokens' vectors, and a two-layer network, trained on a
bounded sample of labelled documents, turns that into a probability, which a
temperature calibrates on documents kept out of the training.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vatbook.llm.word_tables import FrequentWords, count_words, frequent_words
from vatbook.llm.words import Chunk, find_words, hash_spans, mix, text_chunks
from vatbook.session import work_path

VOCABULARY = 8192
DIMENSIONS = 32
NONZERO = 4
REACH = 2
TRAINING_ROWS = 20_000
THRESHOLD = 0.3

# Tokens are runs of one kind of byte: lower-case or non-ASCII letters, capitals, or marks and digits.
_KINDS = np.full(256, 3, np.uint8)
_KINDS[[0x20, *range(0x09, 0x0E)]] = 0
_KINDS[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = 1
_KINDS[ord("A"):ord("Z") + 1] = 2
_LONGEST = 8


def _tokens(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and shape of every token in text order, and the first token of each text."""
    kinds = _KINDS[chunk.data]
    found = [find_words(chunk.data, chunk.offsets, _KINDS == kind) for kind in (1, 2, 3)]
    starts = np.concatenate([words.starts for words in found])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.concatenate([words.ends for words in found])[order]
    shape = (kinds[starts].astype(np.int64) - 1) * _LONGEST + np.minimum(ends - starts, _LONGEST) - 1
    return hash_spans(chunk.data, starts, ends), shape, np.searchsorted(starts, chunk.offsets)


def _numbers(hashes: np.ndarray, shape: np.ndarray, frequent: FrequentWords) -> np.ndarray:
    """Row of each token in the vector table; all rarer tokens of one shape share a row."""
    place = frequent.find(hashes)
    return np.where(place >= 0, place, len(frequent.word) + shape)


def _index_vectors(frequent: FrequentWords) -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the non-zero entries of each row's index vector, from the token's hash."""
    seeds = np.concatenate((frequent.word, np.arange(1, 3 * _LONGEST + 1, dtype=np.uint64)))
    draws = np.stack([mix(seeds + np.uint64((i + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) for i in range(NONZERO)], axis=1)
    return (draws % np.uint64(DIMENSIONS)).astype(np.int64), np.where(draws >> np.uint64(63), 1.0, -1.0)


def _sum_contexts(texts: DataFrame, frequent: FrequentWords) -> np.ndarray:
    """Sum of the neighbours' index vectors for every row of the vector table, over all texts."""
    size = len(frequent.word) + 3 * _LONGEST

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positions, signs = _index_vectors(frequent)
        total = np.zeros(size * DIMENSIONS)
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                hashes, shape, first = _tokens(chunk)
                number = _numbers(hashes, shape, frequent)
                text = np.repeat(np.arange(len(chunk)), np.diff(first))
                for gap in range(1, min(REACH + 1, len(number))):
                    same = text[gap:] == text[:-gap]
                    left, right = number[:-gap][same], number[gap:][same]
                    for word, near in ((left, right), (right, left)):
                        for i in range(NONZERO):
                            total += np.bincount(word * DIMENSIONS + positions[near, i], signs[near, i], len(total))
        rows = total.reshape(size, DIMENSIONS).astype(np.float32)
        used = np.flatnonzero(rows.any(axis=1))
        vectors = pa.FixedSizeListArray.from_arrays(pa.array(rows[used].ravel()), DIMENSIONS).cast(pa.list_(pa.float32()))
        yield pa.RecordBatch.from_arrays([pa.array(used), vectors], ["number", "vector"])

    sums = texts.mapInArrow(contexts, "number long, vector array<float>").groupBy("number").agg(
        *(F.sum(F.col("vector")[i]).alias(f"v{i}") for i in range(DIMENSIONS))).toPandas().to_numpy(float)
    table = np.zeros((size, DIMENSIONS))
    table[sums[:, 0].astype(int)] = sums[:, 1:]
    return table


def word_vectors(frequent: FrequentWords, contexts: np.ndarray) -> np.ndarray:
    """Unit context vector of every row, next to the row's own index vector."""
    positions, signs = _index_vectors(frequent)
    own = np.zeros_like(contexts)
    for i in range(NONZERO):
        np.add.at(own, (np.arange(len(own)), positions[:, i]), signs[:, i] / np.sqrt(NONZERO))
    norms = np.linalg.norm(contexts, axis=1, keepdims=True)
    return np.hstack((contexts / np.maximum(norms, 1e-9), own)).astype(np.float32)


def text_features(chunk: Chunk, frequent: FrequentWords, vectors: np.ndarray) -> np.ndarray:
    """Per text the mean of its word vectors, its share of repeated neighbours and its log length."""
    hashes, shape, first = _tokens(chunk)
    repeats = np.zeros(len(hashes) + 1, np.float32)
    repeats[1:-1] = hashes[1:] == hashes[:-1]
    repeats[first] = 0
    number = np.append(_numbers(hashes, shape, frequent), 0)
    n = np.diff(first)[:, None]
    sums = np.hstack((np.add.reduceat(vectors[number], first[:-1]), np.add.reduceat(repeats, first[:-1])[:, None]))
    return np.hstack((np.where(n > 0, sums, 0) / np.maximum(n, 1), np.log1p(n))).astype(np.float32)


def pool_documents(documents: DataFrame, frequent: FrequentWords, vectors: np.ndarray, text: str) -> DataFrame:
    """The documents with `features`, their text_features, in place of their text."""
    shared = documents.sparkSession.sparkContext.broadcast((frequent, vectors))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = [text_features(chunk, *shared.value) for chunk in text_chunks(batch.column(text))]
            flat = np.concatenate(pooled).ravel() if pooled else np.zeros(0, np.float32)
            features = pa.FixedSizeListArray.from_arrays(pa.array(flat), vectors.shape[1] + 2).cast(pa.list_(pa.float32()))
            kept = batch.remove_column(batch.schema.get_field_index(text))
            yield pa.RecordBatch.from_arrays([*kept.columns, features], [*kept.schema.names, "features"])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != text]
    return documents.mapInArrow(pool, ", ".join([*schema, "features array<float>"]))


def score_texts(documents: DataFrame, frequent: FrequentWords, vectors: np.ndarray, text: str, predict) -> DataFrame:
    """The documents, text included, with `score`, which predict gives for their text_features."""
    shared = documents.sparkSession.sparkContext.broadcast((frequent, vectors))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [predict(text_features(chunk, *shared.value)) for chunk in text_chunks(batch.column(text))]
            column = pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "score"])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema]
    return documents.mapInArrow(score, ", ".join([*schema, "score double"]))


class TwoLayerNetwork:
    """One hidden tanh layer and a logistic output, trained by Adam and calibrated by a temperature."""

    def __init__(self, hidden: int = 16, epochs: int = 60, seed: int = 7):
        self.hidden, self.epochs, self.seed = hidden, epochs, seed
        self.temperature = 1.0

    def _logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh(x @ w1 + b1) @ w2 + b2

    def fit(self, x: np.ndarray, y: np.ndarray) -> TwoLayerNetwork:
        draw = np.random.default_rng(self.seed)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        x = (x - self.mean) / self.scale
        kept = draw.random(len(x)) < 0.2 if len(x) > 50 else np.zeros(len(x), bool)
        train, labels = x[~kept], y[~kept]
        self.weights = [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], self.hidden)), np.zeros(self.hidden),
                        draw.normal(0, self.hidden ** -0.5, self.hidden), np.full(1, np.log((y.mean() + .01) / (1.01 - y.mean())))]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        step = 0
        for _ in range(self.epochs):
            for rows in np.array_split(draw.permutation(len(train)), max(1, len(train) // 128)):
                w1, b1, w2, b2 = self.weights
                inner = np.tanh(train[rows] @ w1 + b1)
                error = (1 / (1 + np.exp(-(inner @ w2 + b2))) - labels[rows]) / len(rows)
                back = np.outer(error, w2) * (1 - inner ** 2)
                step += 1
                for i, slope in enumerate((train[rows].T @ back + 1e-4 * w1, back.sum(0), inner.T @ error, error.sum(keepdims=True))):
                    m, v = moments[i]
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope ** 2 - v)
                    self.weights[i] = self.weights[i] - 0.005 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        if kept.any():
            logits, held = self._logits(x[kept]), y[kept]
            loss = lambda t: np.logaddexp(0, np.where(held > 0, -logits, logits) / t).mean()
            self.temperature = min(np.geomspace(0.25, 8, 60), key=loss)
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1."""
        return 1 / (1 + np.exp(-np.clip(self._logits((x - self.mean) / self.scale) / self.temperature, -30, 30)))


def score_quality(documents: DataFrame, labels: DataFrame, *, learn: Column | None = None, text: str = "text",
                  key: str = "doc_id", label: str = "quality", training_rows: int = TRAINING_ROWS,
                  keep_text: bool = False) -> DataFrame:
    """The documents with `score`, the probability of label 1, and without their text unless that is kept.

    Word vectors come from all texts. The network learns from at most
    `training_rows` labelled documents that meet `learn`, chosen by a hash of
    their key. Without any, or with one label only, the score is the share of
    label 1, or 0.5. Null and empty texts are scored like any other; repeated
    rows are kept, and null labels are ignored.
    """
    spark, path = documents.sparkSession, work_path(documents.sparkSession, "quality")
    documents = documents.drop("score").withColumn("_learn", F.lit(True) if learn is None else learn)
    columns = documents.columns[:-1]
    names = {name: f"c{i}" for i, name in enumerate(columns)}
    documents = documents.toDF(*names.values(), "learn")
    texts = documents.select(names[text])
    count_words(texts, lambda chunk: _tokens(chunk)[0]).write.parquet(f"{path}/words", compression="zstd")
    frequent = frequent_words(spark.read.parquet(f"{path}/words"), VOCABULARY)
    vectors = word_vectors(frequent, _sum_contexts(texts, frequent))
    pooled = documents if not keep_text else documents.select("learn", names[key], names[text])
    pool_documents(pooled, frequent, vectors, names[text]).write.parquet(f"{path}/features")
    pooled = spark.read.parquet(f"{path}/features")
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias(names[key]), F.col(label).alias("label"))
    labelled = pooled.where("learn").join(known, names[key]).select("features", "label", F.xxhash64(names[key]).alias("order"))
    # A hash share slightly above the wanted one keeps the sort small, however many rows are labelled.
    share = min(1.0, 1.1 * training_rows / max(1, labelled.count()) + 1e-6)
    chosen = labelled.where(F.pmod("order", F.lit(1 << 40)) < int(share * (1 << 40)))
    sample = chosen.orderBy("order").limit(training_rows).toArrow()
    y = sample["label"].to_numpy().astype(float)
    mean = 0.5 if not len(y) else float(y.mean())
    network = None
    if 0 < mean < 1 and len(y) > 1:
        network = TwoLayerNetwork().fit(np.array(sample["features"].to_pylist()), y)

    def predict(features: np.ndarray) -> np.ndarray:
        return np.full(len(features), mean) if network is None else network.predict(features)

    if keep_text:
        scored = score_texts(documents.drop("learn"), frequent, vectors, names[text], predict)
        return scored.toDF(*columns, "score")

    @F.pandas_udf("double")
    def predict_stored(features):
        import pandas as pd

        return pd.Series(predict(np.vstack(features.to_numpy())) if len(features) else np.zeros(0))

    return pooled.select(*(F.col(c).alias(name) for name, c in names.items() if name != text), predict_stored("features").alias("score"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Probability that each document is of good quality, learned from four fifths of the labelled documents."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", held_out.alias("held_out"), "text")
    scored = score_quality(documents, spark.read.parquet(f"{tables}/labels.parquet"), learn=~F.col("held_out"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

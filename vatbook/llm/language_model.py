"""Score texts with a log-bilinear neural language model.

The model predicts the class of each token from the classes of the tokens
before it. The most frequent words are classes of their own; other frequent
words share classes with those that stand next to the same words, and all rare
words share one.
Context vectors, weighted by position, add up to a prediction, whose products
with all class vectors give the scores. Every task trains the model on its own
texts by noise-contrastive estimation, and the averaged parameters start the
next round. In scoring, one matrix product for a block of tokens gives all
class scores, so the probabilities are normalised exactly. Within a shared
class, a word's probability follows its count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vatbook.llm.word_tables import BATCHED_WORDS, FrequentWords, count_words, frequent_words, lower_words
from vatbook.llm.words import Chunk, text_chunks
from vatbook.session import work_path

CLASSES = 256  # the last one is that of rare words
SINGLE_WORDS = 160
PROFILE = 6
CONTEXT = 4
DIMENSIONS = 16
NOISE = 32
ROUNDS = 2
KNOWN_WORDS = 1 << 18

_END = np.uint64(0x5EED0F7E87)


def tokens(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's lower-cased words and one end token, and the first token of each text."""
    words, hashes = lower_words(chunk)
    first = words.first + np.arange(len(words.first))
    found = np.empty(first[-1], np.uint64)
    is_end = np.zeros(len(found), bool)
    is_end[first[1:] - 1] = True
    found[is_end], found[~is_end] = _END, hashes
    return found, first


def contexts(classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Classes of the CONTEXT tokens before each token, nearest first; before a text, the class of its end."""
    place = np.arange(len(classes)) - np.repeat(first[:-1], np.diff(first))
    before = np.full((len(classes), CONTEXT), classes[-1])
    for gap in range(1, min(CONTEXT + 1, len(classes))):
        before[gap:, gap - 1] = np.where(place[gap:] >= gap, classes[:-gap], classes[-1])
    return before


@dataclass
class LogBilinearModel:
    """Context vectors (class, unit), position weights (position, unit), class vectors and class biases."""

    context: np.ndarray
    position: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, shares: np.ndarray, seed: int = 3) -> LogBilinearModel:
        draw = np.random.default_rng(seed)
        vectors = lambda: draw.normal(0, 0.1, (len(shares), DIMENSIONS)).astype(np.float32)
        return cls(vectors(), np.full((CONTEXT, DIMENSIONS), 0.5, np.float32), vectors(), np.log(shares).astype(np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([a.ravel() for a in (self.context, self.position, self.target, self.bias)])

    def from_flat(self, values: np.ndarray) -> LogBilinearModel:
        parts, at = [], 0
        for a in (self.context, self.position, self.target, self.bias):
            parts.append(values[at:at + a.size].reshape(a.shape).astype(np.float32))
            at += a.size
        return LogBilinearModel(*parts)

    def predict(self, before: np.ndarray) -> np.ndarray:
        return sum(self.context[before[:, i]] * self.position[i] for i in range(CONTEXT))

    def learn(self, classes: np.ndarray, before: np.ndarray, shares: np.ndarray, draw: np.random.Generator,
              squares: list[np.ndarray], batch: int = 4096, rate: float = 0.05) -> None:
        """One pass of noise-contrastive estimation with Adagrad; each batch shares its noise classes."""
        log_noise = np.log(shares * NOISE).astype(np.float32)
        limits = np.cumsum(shares)
        n = len(shares)
        for at in range(0, len(classes), batch):
            own, near = classes[at:at + batch], before[at:at + batch]
            noise = np.minimum(np.searchsorted(limits, draw.random(NOISE)), n - 1)
            made = self.predict(near)
            true = np.einsum("ij,ij->i", made, self.target[own]) + self.bias[own] - log_noise[own]
            false = made @ self.target[noise].T + self.bias[noise] - log_noise[noise]
            true = (0.5 * np.tanh(0.5 * true) - 0.5) / len(own)
            false = (0.5 + 0.5 * np.tanh(0.5 * false)) / len(own)
            to_made = true[:, None] * self.target[own] + false @ self.target[noise]
            spread = lambda keys, values: np.stack([np.bincount(keys, values[:, d], n) for d in range(DIMENSIONS)], axis=1)
            d_target = spread(own, true[:, None] * made)
            np.add.at(d_target, noise, false.T @ made)
            d_bias = np.bincount(own, true, n) + np.bincount(noise, false.sum(axis=0), n)
            d_context = sum(spread(near[:, i], to_made * self.position[i]) for i in range(CONTEXT))
            d_position = np.stack([(to_made * self.context[near[:, i]]).sum(axis=0) for i in range(CONTEXT)])
            for values, slope, square in zip((self.context, self.position, self.target, self.bias),
                                             (d_context, d_position, d_target, d_bias), squares):
                square += slope ** 2
                values -= (rate * slope / (np.sqrt(square) + 1e-6)).astype(np.float32)

    def log_probabilities(self, classes: np.ndarray, before: np.ndarray, block: int = 4096) -> np.ndarray:
        """Natural log probability of each token's class, normalised over all classes."""
        found = np.empty(len(classes))
        for at in range(0, len(classes), block):
            scores = self.predict(before[at:at + block]) @ self.target.T + self.bias
            own = scores[np.arange(len(scores)), classes[at:at + block]]
            top = scores.max(axis=1)
            found[at:at + block] = own - top - np.log(np.exp(scores - top[:, None]).sum(axis=1))
        return found


@dataclass
class WordClasses:
    """Class of each frequent word, and the natural log of the word's share in its class."""

    frequent: FrequentWords
    of_word: np.ndarray
    log_share: np.ndarray

    @classmethod
    def from_groups(cls, frequent: FrequentWords, groups: np.ndarray) -> WordClasses:
        """The most frequent words alone, the others by group."""
        of_word = np.where(frequent.rank < SINGLE_WORDS, frequent.rank, SINGLE_WORDS + groups)
        totals = np.bincount(of_word, frequent.n, CLASSES)
        return cls(frequent, of_word, np.log(frequent.n / totals[of_word]))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of each token, and its place among the frequent words (-1 if rarer)."""
        place = self.frequent.find(hashes)
        return np.append(self.of_word, CLASSES - 1)[place], place


def group_words(texts: DataFrame, frequent: FrequentWords) -> np.ndarray:
    """A group for every frequent word: words of a group stand next to the same most frequent words.

    Random vectors of the words before and after a word add up to its profile
    over all texts; k-means groups the mean profiles.
    """
    size, width = len(frequent.word), 2 * PROFILE
    n_groups = CLASSES - 1 - SINGLE_WORDS
    if size <= SINGLE_WORDS:
        return np.zeros(size, np.int64)
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, total = shared.value, np.zeros((width, size))
        signs = np.random.default_rng(1).normal(size=(width, SINGLE_WORDS + 1))
        signs[:, -1] = 0  # neighbours that are not among the most frequent words tell nothing
        rank, found, waiting = np.append(np.minimum(frequent.rank, SINGLE_WORDS), SINGLE_WORDS), [], 0

        def add() -> None:
            place, before, after = (np.concatenate(part) for part in zip(*found))
            for d in range(PROFILE):
                total[d] += np.bincount(place, signs[d, before], size)
                total[PROFILE + d] += np.bincount(place, signs[PROFILE + d, after], size)
            found.clear()

        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                place = frequent.find(tokens(chunk)[0])
                near = np.concatenate(([SINGLE_WORDS], rank[place], [SINGLE_WORDS]))  # the end token parts the texts
                wanted = np.flatnonzero(near[1:-1] * (place >= 0) == SINGLE_WORDS)
                found.append((place[wanted], near[wanted], near[wanted + 2]))
                waiting += len(wanted)
                if waiting >= BATCHED_WORDS:
                    add()
                    waiting = 0
        if found:
            add()
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(row[used].astype(np.float32)) for row in total)], names)

    names = ["place", *(f"v{d}" for d in range(width))]
    summed = (texts.mapInArrow(profiles, ", ".join(["place long", *(f"{n} float" for n in names[1:])]))
              .groupBy("place").agg(*(F.sum(n).alias(n) for n in names[1:])).toArrow())
    means = np.zeros((size, width), np.float32)
    means[summed["place"].to_numpy()] = np.stack([summed[n].to_numpy() for n in names[1:]], axis=1)
    means /= frequent.n[:, None] + 5.0  # profiles of few occurrences count less
    centres = means[np.argsort(frequent.rank)[SINGLE_WORDS:SINGLE_WORDS + n_groups]]
    for _ in range(12):
        groups = np.concatenate([(part @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
                                 for part in np.array_split(means, size // 65_536 + 1)])
        weights = np.bincount(groups, frequent.n, len(centres))
        sums = np.stack([np.bincount(groups, means[:, d] * frequent.n, len(centres)) for d in range(width)], axis=1)
        centres = np.where(weights[:, None] > 0, sums / np.maximum(weights, 1)[:, None], centres).astype(np.float32)
    return groups


def train_model(texts: DataFrame, words: WordClasses, shares: np.ndarray) -> LogBilinearModel:
    """Train on all texts: every round averages what the tasks learned, weighted by their tokens."""
    model = LogBilinearModel.start(shares)
    for turn in range(ROUNDS):
        shared = texts.sparkSession.sparkContext.broadcast((model, words))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            begun, words = shared.value
            own = begun.from_flat(begun.flat().copy())
            squares = [np.full(a.shape, 1e-8) for a in (own.context, own.position, own.target, own.bias)]
            draw, seen = np.random.default_rng(turn), 0
            for batch in batches:
                for chunk in text_chunks(batch.column(0)):
                    hashes, first = tokens(chunk)
                    classes, _ = words.find(hashes)
                    own.learn(classes, contexts(classes, first), shares, draw, squares)
                    seen += len(classes)
            if seen:
                values = own.flat().astype(float) * seen
                columns = [pa.array(np.arange(len(values))), pa.array(values), pa.array(np.full(len(values), seen))]
                yield pa.RecordBatch.from_arrays(columns, ["place", "value", "seen"])

        learned = (texts.mapInArrow(learn, "place long, value double, seen long").groupBy("place")
                   .agg((F.sum("value") / F.sum("seen")).alias("value")).orderBy("place").toArrow())
        if learned.num_rows:
            model = model.from_flat(learned["value"].to_numpy())
    return model


def score_texts(documents: DataFrame, *, learn: Column | None = None, text: str = "text") -> DataFrame:
    """The documents without their text, with log10 probabilities of their texts.

    Adds n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (counts with one added) and score (the neural model). The models learn from
    all documents that meet `learn`. Words lie between white space, with A-Z
    lowered; every text ends with an end token, which is all that a null or
    empty text has. Repeated rows are kept. Without training texts, every token
    is unknown, and the base score gives it probability 1.
    """
    spark = documents.sparkSession
    documents = documents.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    texts = documents.where(F.lit(True) if learn is None else learn).select(text)
    names = {name: f"c{i}" for i, name in enumerate(documents.columns)}
    documents, text = documents.toDF(*names.values()), names.pop(text)
    path = work_path(spark, "language_model")
    count_words(texts, lambda chunk: tokens(chunk)[0]).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = frequent_words(counts, KNOWN_WORDS)
    words = WordClasses.from_groups(frequent, group_words(texts, frequent))
    rare_total, rare_distinct = int(total - frequent.n.sum()), distinct - len(frequent.n)
    shares = np.bincount(words.of_word, frequent.n, CLASSES) + 1.0
    shares[-1] += rare_total
    shares /= shares.sum()
    model = train_model(texts, words, shares)
    shared = spark.sparkContext.broadcast((model, words))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words = shared.value
        log_count = np.append(np.log10(words.frequent.n + 1.0), 0)
        log_share = np.append(words.log_share, 0)
        for batch in batches:
            columns = [[] for _ in range(6)]
            for chunk in text_chunks(batch.column(text)):
                hashes, first = tokens(chunk)
                classes, place = words.find(hashes)
                by_model = (model.log_probabilities(classes, contexts(classes, first)) + log_share[place]) / np.log(10)
                rare = place < 0
                columns[0] += np.diff(first).tolist()
                for column, values in zip(columns[1:], (~rare, log_count[place], by_model, rare)):
                    column += np.add.reduceat(values.astype(float), first[:-1]).tolist()
                bounds = np.concatenate(([0], np.cumsum(rare)))[first]
                rare = hashes[rare].view(np.int64)
                columns[5] += [rare[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            types = [pa.int64(), *[pa.float64()] * 4, pa.list_(pa.int64())]
            at = batch.schema.get_field_index(text)
            kept = batch.remove_column(at)
            yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, columns, types)],
                                             [*kept.schema.names, "n_tokens", "known", "logs", "model", "shared", "rare"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != text)
    scored = documents.mapInArrow(score, f"{schema}, n_tokens long, known double, logs double, model double, "
                                         "shared double, rare array<long>")
    scored.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{path}/scored")
    scored = spark.read.parquet(f"{path}/scored")
    rare = (scored.select("_row", F.explode("rare").alias("word")).join(counts, "word").groupBy("_row")
            .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")))
    logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "_row", "left").select(
        *(F.col(c).alias(name) for name, c in names.items()), "n_tokens",
        (F.col("known").cast("long") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + logs - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("model") + logs - F.col("shared") * F.log10(F.lit(float(rare_total + rare_distinct + 1)))).alias("score"))


def document_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(documents, learn=~F.col("held_out"))

"""Identify the language of texts with a bidirectional gated recurrent network over bytes.

Texts are cut into segments of SEGMENT bytes, all of which run through the
network side by side. Two minimal gated units read each segment, one from each
end; together they label every position. A document's probabilities are the
mean over its letters. The network is trained here, in numpy, by
backpropagation through time on segments of a bounded sample of documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vatbook.llm.words import LOWER, text_chunks

SEGMENT = 64
HIDDEN = 8
SAMPLE_DOCUMENTS = 1000
TRAINING_SEGMENTS = 8192
UNDETERMINED = "und"

_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_ASCII_LETTER = re.compile(rb"[A-Za-z]")
_CLEAN = np.where(_IS_LETTER[LOWER], LOWER, 0x20).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class ByteTagger:
    """Labels every byte of fixed-length segments; arrays are (step, segment, unit)."""

    def __init__(self, n_labels: int, hidden: int = HIDDEN, seed: int = 5):
        draw = np.random.default_rng(seed)
        normal = lambda *shape, scale: draw.normal(0, scale, shape).astype(np.float32)
        self.hidden = hidden
        self.weights = [w for _ in range(2) for w in (
            normal(256, 2 * hidden, scale=0.3), normal(hidden, hidden, scale=hidden ** -0.5),
            normal(hidden, hidden, scale=hidden ** -0.5))]
        self.weights += [normal(2 * hidden, n_labels, scale=0.3), np.zeros(n_labels, np.float32)]

    def _run(self, data: np.ndarray, side: int) -> tuple[np.ndarray, list[tuple]]:
        table, gate_in, state_in = self.weights[3 * side:3 * side + 3]
        state = np.zeros((data.shape[1], self.hidden), np.float32)
        states, steps = np.empty((*data.shape, self.hidden), np.float32), []
        for t in range(len(data)) if side == 0 else reversed(range(len(data))):
            given = table[data[t]]
            gate = _sigmoid(given[:, :self.hidden] + state @ gate_in)
            new = np.tanh(given[:, self.hidden:] + (gate * state) @ state_in)
            steps.append((t, state, gate, new))
            state = state + gate * (new - state)
            states[t] = state
        return states, steps

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        """Label probabilities of every position of data (step, segment)."""
        states = np.concatenate([self._run(data, side)[0] for side in (0, 1)], axis=2)
        scores = states @ self.weights[6] + self.weights[7]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True)

    def _slopes(self, data: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        runs = [self._run(data, side) for side in (0, 1)]
        states = np.concatenate([run[0] for run in runs], axis=2)
        scores = states @ self.weights[6] + self.weights[7]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        error = scores / scores.sum(axis=2, keepdims=True)
        error[:, np.arange(data.shape[1]), labels] -= 1
        error /= data.size
        slopes = []
        back = error @ self.weights[6].T
        for side, (_, steps) in enumerate(runs):
            table, gate_in, state_in = self.weights[3 * side:3 * side + 3]
            d_table, d_gate, d_state = np.zeros_like(table), np.zeros_like(gate_in), np.zeros_like(state_in)
            later = np.zeros((data.shape[1], self.hidden), np.float32)
            for t, state, gate, new in reversed(steps):
                later = later + back[t][:, side * self.hidden:(side + 1) * self.hidden]
                to_new = later * gate * (1 - new ** 2)
                gated = to_new @ state_in.T
                to_gate = (later * (new - state) + gated * state) * gate * (1 - gate)
                np.add.at(d_table, data[t], np.hstack((to_gate, to_new)))
                d_gate += state.T @ to_gate
                d_state += (gate * state).T @ to_new
                later = later * (1 - gate) + gated * gate + to_gate @ gate_in.T
            slopes += [d_table, d_gate, d_state]
        return [*slopes, np.einsum("tsh,tsl->hl", states, error), error.sum(axis=(0, 1))]

    def fit(self, segments: np.ndarray, labels: np.ndarray, steps: int = 300, batch: int = 256, seed: int = 9) -> ByteTagger:
        """Train by Adam on segments (segment, step) and the label of each."""
        draw = np.random.default_rng(seed)
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, steps + 1):
            rows = draw.integers(0, len(segments), batch)
            rate = 0.02 * (1 - step / (steps + 1))
            for i, slope in enumerate(self._slopes(segments[rows].T, labels[rows])):
                m, v = moments[i]
                m += 0.1 * (slope - m)
                v += 0.01 * (slope ** 2 - v)
                self.weights[i] -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return self


def cut_segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segments (segment, step) of each text, the last one padded with blanks, and each segment's text."""
    counts = -(-np.diff(offsets) // SEGMENT)
    text = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (offsets[:-1][text] + nth * SEGMENT)[:, None] + np.arange(SEGMENT)
    inside = at < offsets[1:][text][:, None]
    return np.where(inside, _CLEAN[data][np.minimum(at, max(0, len(data) - 1))], 0x20).astype(np.uint8), text


def train_tagger(examples: pa.Table, languages: list[str]) -> ByteTagger:
    """Train on an even share of segments for each language of a table (text, lang)."""
    draw = np.random.default_rng(11)
    number = np.array([languages.index(lang) for lang in examples["lang"].to_pylist()])
    segments, labels = [], []
    for chunk in text_chunks(examples["text"]):
        found, text = cut_segments(chunk.data, chunk.offsets)
        lettered = (found != 0x20).mean(axis=1) > 0.3
        segments.append(found[lettered])
        labels.append(number[chunk.first_row + text[lettered]])
    segments, labels = np.concatenate(segments), np.concatenate(labels)
    share = TRAINING_SEGMENTS // len(languages)
    rows = [draw.permutation(np.flatnonzero(labels == i))[:share] for i in range(len(languages))]
    rows = np.concatenate([np.resize(r, share) for r in rows if len(r)] or [np.zeros(0, int)])
    tagger = ByteTagger(len(languages))
    return tagger.fit(segments[rows], labels[rows]) if len(rows) else tagger


def has_letter(text: bytes) -> bool:
    """Whether a UTF-8 text has a letter of any script."""
    return _ASCII_LETTER.search(text) is not None or any(map(str.isalpha, text.decode()))


def identify_language(documents: DataFrame, *, learn: Column | None = None, text: str = "text", lang: str = "lang",
                      sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """The documents without text and lang, with `lang_pred` and its probability `score`.

    The network learns from at most `sample_documents` documents of each
    non-null language that meet `learn`, chosen by a hash of their rows. A null
    text, one without letters, and any text when there is nothing to learn from
    get the language `und` and score 0. Repeated rows are kept.
    """
    documents = documents.drop("lang_pred", "score")
    usable = documents.where(F.col(lang).isNotNull() & F.col(text).isNotNull() & (F.lit(True) if learn is None else learn))
    counts = {row[lang]: row["count"] for row in usable.groupBy(lang).count().collect()}
    languages = sorted(counts)
    draw = F.pmod(F.xxhash64(*(c for c in documents.columns if c != lang)), F.lit(1 << 40))
    share = F.lit(0)
    for name, count in counts.items():
        share = F.when(F.col(lang) == name, int(min(1.0, 0.9 * sample_documents / count) * (1 << 40))).otherwise(share)
    chosen = usable.where(draw < share).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    chosen = chosen.limit(sample_documents * max(1, len(languages)))
    tagger = train_tagger(chosen.toArrow(), languages) if languages else None
    shared = documents.sparkSession.sparkContext.broadcast(tagger)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for chunk in text_chunks(batch.column(text)):
                segments, owner = cut_segments(chunk.data, chunk.offsets)
                total, letters = np.zeros((len(chunk), max(1, len(languages)))), np.zeros(len(chunk))
                for at in range(0, len(segments) if languages else 0, 4096):
                    part, own = segments[at:at + 4096], owner[at:at + 4096]
                    lettered = (part != 0x20).astype(np.float32)
                    found = np.einsum("tsl,st->sl", shared.value.probabilities(part.T), lettered)
                    np.add.at(total, own, found)
                    np.add.at(letters, own, lettered.sum(axis=1))
                mean = total / np.maximum(letters, 1)[:, None]
                best, data, bounds = mean.argmax(axis=1), chunk.data.tobytes(), chunk.offsets.tolist()
                known = np.array([bool(languages) and has_letter(data[a:b]) for a, b in zip(bounds, bounds[1:])])
                names += [languages[b] if k else UNDETERMINED for b, k in zip(best.tolist(), known.tolist())]
                scores += np.where(known, np.clip(mean[np.arange(len(best)), best], 0, 1), 0).tolist()
            kept = batch.drop_columns([text, lang])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*kept.schema.names, "lang_pred", "score"])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name not in (text, lang)]
    return documents.mapInArrow(label, ", ".join([*schema, "lang_pred string", "score double"]))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", held_out.alias("held_out"), "text", "lang")
    return identify_language(documents, learn=~F.col("held_out"))

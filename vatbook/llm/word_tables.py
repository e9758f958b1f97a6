"""Counts of words over a whole collection, by word hash, and the bounded table of the most frequent ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatbook.llm.words import LOWER, NOT_SPACE, Chunk, Words, find_words, hash_spans, text_chunks

BATCHED_WORDS = 1 << 22


def lower_words(chunk: Chunk) -> tuple[Words, np.ndarray]:
    """Words between white space, with ASCII letters lowered, and their hashes."""
    data = LOWER[chunk.data]
    words = find_words(data, chunk.offsets, NOT_SPACE)
    return words, hash_spans(data, words.starts, words.ends)


def count_words(texts: DataFrame, hashes=lambda chunk: lower_words(chunk)[1]) -> DataFrame:
    """Occurrences n of each word hash in a one-column table of texts.

    Each task first sums over its own batches, so a frequent word sends one row
    from each. `hashes` gives a chunk's word hashes.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed(found: list[np.ndarray]) -> pa.RecordBatch:
            word, n = np.unique(np.concatenate(found), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

        found, size = [], 0
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                found.append(hashes(chunk))
                size += len(found[-1])
                if size >= BATCHED_WORDS:
                    yield summed(found)
                    found, size = [], 0
        if found:
            yield summed(found)

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class FrequentWords:
    """The most frequent words: sorted hashes, their counts, and their ranks from 0."""

    word: np.ndarray
    n: np.ndarray
    rank: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each hash in these arrays, or -1."""
        if not len(self.word):
            return np.full(len(hashes), -1)
        place = np.minimum(np.searchsorted(self.word, hashes), len(self.word) - 1)
        return np.where(self.word[place] == hashes, place, -1)


def frequent_words(counts: DataFrame, size: int) -> FrequentWords:
    """The most frequent words of count_words' result, at most `size` of them.

    All words of at least some count are taken, the smallest count that keeps
    to the size on a scale of 16 steps for each doubling.
    """
    step = F.floor(F.log2("n") * 16)
    steps = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    least, total = None, 0
    for row in steps:
        total += row["count"]
        if total > size:
            break
        least = row["step"]
    top = counts.where(step >= F.lit(least)).toArrow()
    word, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(word)
    rank = np.empty(len(word), np.int64)
    rank[np.lexsort((word, -n))] = np.arange(len(word))
    return FrequentWords(word[order], n[order], rank[order])

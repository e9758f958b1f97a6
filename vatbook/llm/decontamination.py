"""Find and remove passages of test sets in a document collection.

The items of a test set are normalised to words and put into one generalised
suffix automaton. Documents stream through it: after each word, the automaton
gives the longest ending match, and a match as long as a window marks the
window's words as hit. Documents are read once and never shuffled; the
automata are broadcast in blocks of at most BLOCK_BYTES of item text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatbook.llm.words import ALPHANUMERIC, LOWER, find_words, hash_spans, text_chunks

WINDOW = 13
COVERAGE = 0.05
BLOCK_BYTES = 4 << 20

_FOUND = "n_words long, n_hit long, spans array<struct<start:int,end:int>>, items array<string>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


class ItemAutomaton:
    """Generalised suffix automaton of word sequences, matching windows of up to `window` words.

    A sequence of fewer words than `window` is a window as a whole.
    """

    def __init__(self, sequences: Iterable[tuple[str | None, list[int]]], window: int = WINDOW):
        self.window = window
        self.follow: list[dict[int, int]] = [{}]
        self.length, self.suffix = [0], [-1]
        sequences = [(name, words) for name, words in sequences if words]
        for _, words in sequences:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.owners: dict[int, set[str | None]] = {}
        self.shorter: dict[int, int] = {}
        self.least = min([window, *(len(words) for _, words in sequences)])
        for name, words in sequences:
            state = size = 0
            for word in words:
                state, size = self.step(state, size, word)
                if size == window:
                    self.owners.setdefault(state, set()).add(name)
            if len(words) < window:
                self.owners.setdefault(state, set()).add(name)
                self.shorter[state] = len(words)
        self.vocabulary = np.unique(np.array([w for _, words in sequences for w in words], np.uint64))

    def _extend(self, last: int, word: int) -> int:
        known = self.follow[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.follow[last]:
            self.follow[last][word] = new
            last = self.suffix[last]
        if last >= 0:
            known = self.follow[last][word]
            self.suffix[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _add(self, length: int, follow: dict[int, int], suffix: int) -> int:
        self.length.append(length)
        self.follow.append(follow)
        self.suffix.append(suffix)
        return len(self.length) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """Part the shorter strings of state `known` from its longer ones."""
        short = self._add(self.length[last] + 1, dict(self.follow[known]), self.suffix[known])
        self.suffix[known] = short
        while last >= 0 and self.follow[last].get(word) == known:
            self.follow[last][word] = short
            last = self.suffix[last]
        return short

    def step(self, state: int, size: int, word: int) -> tuple[int, int]:
        """The longest match that ends with this word, cut to the window, and its state."""
        while state and word not in self.follow[state]:
            state = self.suffix[state]
            size = self.length[state]
        state = self.follow[state].get(word, 0)
        size = min(size + 1, self.window) if state else 0
        while state and self.length[self.suffix[state]] >= size:
            state = self.suffix[state]
        return state, size

    def windows_ending(self, state: int, size: int) -> Iterator[tuple[int, set[str | None]]]:
        """Length and items of each window that ends where this match ends."""
        if size == self.window:
            yield size, self.owners[state]
            state = self.suffix[state]
        while self.shorter and state > 0:
            if state in self.shorter and self.shorter[state] <= size:
                yield self.shorter[state], self.owners[state]
            state = self.suffix[state]


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _match(hashes: np.ndarray, first: np.ndarray, automaton: ItemAutomaton) -> dict[int, tuple[list, set]]:
    """Hit word spans and items of each text with any; only runs of item words can match and are walked."""
    vocabulary = automaton.vocabulary
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = np.zeros(len(hashes) + 2, np.int8)
    known[1:-1] = vocabulary[place] == hashes
    edges = np.flatnonzero(np.diff(known))
    runs = edges.reshape(-1, 2)
    found: dict[int, tuple[list, set]] = {}
    for start, end in runs[runs[:, 1] - runs[:, 0] >= automaton.least].tolist():
        text = int(np.searchsorted(first, start, "right")) - 1
        limit, state, size = int(first[text + 1]), 0, 0
        for at, word in enumerate(hashes[start:end].tolist(), start + 1):
            if at > limit:
                text = int(np.searchsorted(first, at - 1, "right")) - 1
                limit, state, size = int(first[text + 1]), 0, 0
            state, size = automaton.step(state, size, word)
            if size >= automaton.least:
                for length, names in automaton.windows_ending(state, size):
                    spans, items = found.setdefault(text, ([], set()))
                    spans.append((at - length - int(first[text]), at - int(first[text])))
                    items |= names
    return found


def _scan(documents: DataFrame, items: DataFrame, text: str, window: int) -> DataFrame:
    """Add the hits of one block of items to every document."""
    collected = items.select("item_id", "text").toArrow()
    sequences = []
    for chunk in text_chunks(collected["text"]):
        data = LOWER[chunk.data]
        words = find_words(data, chunk.offsets, ALPHANUMERIC)
        hashes = hash_spans(data, words.starts, words.ends).tolist()
        for i in range(len(chunk)):
            name = collected["item_id"][chunk.first_row + i].as_py()
            sequences.append((name, hashes[words.first[i]:words.first[i + 1]]))
    automaton = documents.sparkSession.sparkContext.broadcast(ItemAutomaton(sequences, window))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_hit, spans, names = [], [], [], []
            for chunk in text_chunks(batch.column(text)):
                data = LOWER[chunk.data]
                words = find_words(data, chunk.offsets, ALPHANUMERIC)
                found = {}
                if len(automaton.value.vocabulary):
                    found = _match(hash_spans(data, words.starts, words.ends), words.first, automaton.value)
                n_words += np.diff(words.first).tolist()
                for i in range(len(chunk)):
                    hit, owners = found.get(i, ((), ()))
                    hit = _merge(hit)
                    n_hit.append(sum(end - start for start, end in hit))
                    spans.append([{"start": start, "end": end} for start, end in hit])
                    names.append(sorted(name for name in owners if name is not None))
            columns = [*batch.columns, pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                       pa.array(spans, _SPANS), pa.array(names, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "n_words", "n_hit", "spans", "items"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(scan, f"{schema}, {_FOUND}")


def find_passages(documents: DataFrame, items: DataFrame, *, text: str = "text", window: int = WINDOW,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each document with the passages of `items` (item_id, text) that it holds.

    Adds n_words, n_hit (words inside any window), spans (their word ranges,
    merged) and items (ids found, sorted as text), replacing columns of these
    names. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lowered. Null and empty texts have no words and no hits; an item
    without words matches nothing, and one without an id counts only in the
    hits. Repeated rows are kept. Larger item tables are matched in blocks,
    whose hits are then merged for each document.
    """
    documents = documents.drop("n_words", "n_hit", "spans", "items")
    items = items.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size <= block_bytes:
        return _scan(documents, items, text, window)
    n_blocks = -(-2 * size // block_bytes)
    numbered = documents.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    blocks = items.withColumn("_block", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)))
    found = None
    for block in range(n_blocks):
        hits = _scan(numbered.select("_row", text), blocks.where(F.col("_block") == block), text, window).drop(text)
        found = hits if found is None else found.unionByName(hits)
    merged = found.groupBy("_row").agg(
        F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    joined = F.expr("""aggregate(spans, cast(array() as array<struct<start:int,end:int>>), (done, s) ->
        case when size(done) > 0 and s.start <= element_at(done, -1).end
             then concat(slice(done, 1, size(done) - 1),
                         array(named_struct('start', element_at(done, -1).start,
                                            'end', greatest(s.end, element_at(done, -1).end))))
             else concat(done, array(s)) end)""")
    merged = merged.withColumn("spans", joined).withColumn(
        "n_hit", F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)"))
    return numbered.join(merged.select("_row", "n_words", "n_hit", "spans", "items"), "_row").drop("_row")


def is_contaminated(coverage: float = COVERAGE):
    """Condition on the result of find_passages: hits cover at least this share of the words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.ceil(F.col("n_words") * F.lit(coverage).cast("decimal(10,6)")))


def cut_passages(found: DataFrame, *, text: str = "text", min_words: int = WINDOW) -> DataFrame:
    """Remove every found span of at least `min_words` words from the texts of find_passages' result.

    What stands between two words of a removed span goes with it; other text
    stays as it is, and a null text stays null.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, all_spans = [], batch.column("spans")
            column = batch.column(text)
            for chunk in text_chunks(column):
                words = find_words(LOWER[chunk.data], chunk.offsets, ALPHANUMERIC)
                for i in range(len(chunk)):
                    row, at, kept = chunk.first_row + i, int(chunk.offsets[i]), []
                    for span in all_spans[row].as_py() or ():
                        if span["end"] - span["start"] >= min_words:
                            kept.append(chunk.data[at:words.starts[words.first[i] + span["start"]]].tobytes())
                            at = int(words.ends[words.first[i] + span["end"] - 1])
                    kept.append(chunk.data[at:chunk.offsets[i + 1]].tobytes())
                    texts.append(b"".join(kept).decode() if column[row].is_valid else None)
            at = batch.schema.get_field_index(text)
            yield batch.set_column(at, text, pa.array(texts, pa.string()))

    return found.mapInArrow(cut, found.schema)


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Share of every document that repeats passages of the benchmark, and a digest of the items found."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = find_passages(documents, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))

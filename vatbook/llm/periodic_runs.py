"""Find stretches of text that repeat with a period, and cut all but one of the repeats.

Periods are handled by octave: 8 to 15 words, 16 to 31, and so on. For each
octave a document is covered by overlapping tiles, one around every boundary
that is a multiple of the octave's size. A tile asks how far the words from its
boundary agree with those a period later (the boundary's Z-function, and the
same backwards). It sees a few octave sizes of words at most, so a long run
leaves one fragment in each of its tiles. Spark shuffles the fragments by
document and period and stitches them; texts of documents without any
fragment are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatbook.llm.words import CHUNK_BYTES, NOT_SPACE, Chunk, find_words, hash_spans, text_chunks
from vatbook.session import work_path

REPEATS = 3
MIN_LENGTH = 24

MODULI = (2_147_483_647, 2_147_483_629)  # the two largest primes below 2^31
BASES = (1_103_515_245, 1_664_525)

FRAGMENTS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("period", "first", "last")]))
RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))

_BLANK = re.compile(rb"[ \t-\r]")


class Spans:
    """Compares spans of one word sequence in constant time, by polynomial hashes under two moduli."""

    def __init__(self, words: np.ndarray):
        self.powers = [np.ones(1, np.uint64) for _ in MODULI]
        self.sums = []
        for k, (modulus, base) in enumerate(zip(map(np.uint64, MODULI), map(np.uint64, BASES))):
            powers = self.powers[k]
            while len(powers) <= len(words):
                powers = np.concatenate((powers, powers * (powers[-1] * base % modulus) % modulus))
            self.powers[k] = powers
            sums = np.zeros(len(words) + 1, np.uint64)
            np.cumsum(words % modulus * powers[:len(words)] % modulus, out=sums[1:])
            self.sums.append(sums % modulus)

    def grams(self, size: int) -> np.ndarray:
        """Hash of the `size` words from each position, under the first modulus, times the position's power."""
        modulus = np.uint64(MODULI[0])
        return (self.sums[0][size:] + modulus - self.sums[0][:-size]) % modulus

    def equal(self, a: np.ndarray, b: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Whether the `size` words from a are those from b, for each a < b."""
        same = np.ones(len(a), bool)
        for modulus, powers, sums in zip(map(np.uint64, MODULI), self.powers, self.sums):
            left, right = sums[a + size] + modulus - sums[a], sums[b + size] + modulus - sums[b]
            same &= left % modulus * powers[b - a] % modulus == right % modulus
        return same


def smallest_factors(n: int) -> np.ndarray:
    """The smallest prime factor of every number up to n."""
    factors = np.arange(n + 1)
    for i in range(2, int(n ** 0.5) + 1):
        if factors[i] == i:
            multiples = factors[i * i::i]
            multiples[multiples == np.arange(i * i, n + 1, i)] = i
    return factors


def is_primitive(spans: Spans, start: np.ndarray, period: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Whether the `period` words from start are no repetition of fewer words."""
    primitive, rest = np.ones(len(start), bool), period.copy()
    while (open_ := np.flatnonzero(primitive & (rest > 1))).size:
        factor = factors[rest[open_]]
        shorter = period[open_] // factor
        primitive[open_] = ~spans.equal(start[open_], start[open_] + shorter, period[open_] - shorter)
        rest[open_] //= factor
    return primitive


def boundary_matches(spans: Spans, size: int, periods: range) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries (multiples of size) whose next `size` words may come again a period later, and the periods."""
    grams = spans.grams(size)
    rows = -(-len(grams) // size)
    table = np.full((rows + 1) * size, MODULI[0], np.uint64)
    table[:len(grams)] = grams
    table = table.reshape(-1, size)
    at, found = [], []
    for shift in range(periods.start // size, periods.stop // size):
        powers = spans.powers[0][shift * size:(shift + 1) * size]
        row, column = np.nonzero(table[:rows, :1] * powers % np.uint64(MODULI[0]) == table[shift:rows + shift])
        at.append(row * size)
        found.append(column + shift * size)
    start, period = np.concatenate(at), np.concatenate(found)
    return start[period > 0], period[period > 0]


def tile_fragments(words: np.ndarray, first: np.ndarray, min_length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, period, and the first and last word (exclusive) that agree with the word a period later, by tile.

    `words` are the word hashes of some texts; those of text i are first[i]:first[i + 1].
    """
    longest = int(np.diff(first).max(initial=0))
    if longest < min_length:
        return
    spans, factors = Spans(words), smallest_factors(longest // REPEATS + 1)
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    # Every run agrees with itself over 2 * size - 1 words or more, so over the whole `size` words after some boundary.
    size = 1 << ((min_length - min_length // REPEATS + 1) // 2).bit_length() - 1
    periods = range(0, 2 * size)
    while max(min_length, REPEATS * periods.start) <= longest:
        start, period = boundary_matches(spans, size, periods)
        text = text_of[start]
        begin, end = first[text], first[text + 1]
        kept = (start + period + size <= end) & (REPEATS * period <= end - begin)
        start, period, text, begin, end = (x[kept] for x in (start, period, text, begin, end))
        kept = spans.equal(start, start + period, size)
        kept[kept] = is_primitive(spans, start[kept], period[kept], factors)
        start, period, text, begin, end = (x[kept] for x in (start, period, text, begin, end))
        low, high = start.copy(), start + size
        step = size
        while step:
            fits = np.flatnonzero(high + period + step <= end)
            high[fits] += step * spans.equal(high[fits], high[fits] + period[fits], step)
            fits = np.flatnonzero(low - step >= begin)
            low[fits] -= step * spans.equal(low[fits] - step, low[fits] - step + period[fits], step)
            step //= 2
        yield text, period, low - begin, high - begin
        size *= 2
        periods = range(size, 2 * size)


def hash_words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a chunk, and where each text's begin. A single long text is read in blocks."""
    if len(chunk) > 1:
        words = find_words(chunk.data, chunk.offsets, NOT_SPACE)
        return hash_spans(chunk.data, words.starts, words.ends), words.first
    hashes, start = [np.zeros(0, np.uint64)], 0
    while start < len(chunk.data):
        blank = _BLANK.search(chunk.data, start + CHUNK_BYTES)
        block = chunk.data[start:blank.start() if blank else len(chunk.data)]
        words = find_words(block, np.array([0, len(block)]), NOT_SPACE)
        hashes.append(hash_spans(block, words.starts, words.ends))
        start += len(block)
    return np.concatenate(hashes), np.array([0, sum(map(len, hashes))])


def _find_fragments(text: str, min_length: int):
    fields = [pa.field(f.name, pa.int64()) for f in FRAGMENTS.elementType]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[np.zeros(0, int)] * 4]
            for chunk in text_chunks(batch.column("row").field(text)):
                for rows, *fragment in tile_fragments(*hash_words(chunk), min_length):
                    found.append([rows + chunk.first_row, *fragment])
            rows, *columns = map(np.concatenate, zip(*found))
            order = np.argsort(rows, kind="stable")
            bounds = np.searchsorted(rows[order], np.arange(batch.num_rows + 1))
            items = pa.StructArray.from_arrays([pa.array(c[order], pa.int64()) for c in columns], fields=fields)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)
            yield pa.RecordBatch.from_arrays([batch.column("row"), lists], ["row", "fragments"])

    return find


def stitch(fragments: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """The runs (id, start, length, period) that overlapping fragments (id, period, first, last) make up."""
    order = Window.partitionBy("id", "period").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pieces = fragments.withColumn("new", F.when(F.col("first") <= reached, 0).otherwise(1))
    length = F.max("last") - F.min("first") + F.col("period")
    return (pieces.withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("id", "period", "run").agg(F.min("first").alias("start"), length.alias("length"))
            .where((F.col("length") >= min_length) & (F.col("length") >= REPEATS * F.col("period")))
            .select("id", "start", "length", "period"))


def collapse(words: list[bytes], runs: list[dict]) -> bytes:
    """The words joined by one blank, without those that a run holds after its first period."""
    kept, at = [], 0
    for start, end in sorted((r["start"] + r["period"], r["start"] + r["length"]) for r in runs):
        kept += words[at:start]
        at = max(at, end)
    return b" ".join(kept + words[at:])


def _collapse_batches(text: str):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, runs = batch.column("row"), batch.column("runs")
            texts = [collapse((t.as_py() or "").encode().split(), r.as_py()) for t, r in zip(row.field(text), runs)]
            collapsed = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([row, runs, collapsed], ["row", "runs", "collapsed"])

    return work


def collapse_runs(documents: DataFrame, *, text: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """The documents with their periodic runs and their text without the repeats.

    Words are what lies between ASCII white space. A run is a stretch of at
    least min_length words that repeats its first words, the period, three
    times or more and cannot be made longer. `runs` lists start, length and
    period of each, by start and period; `collapsed` keeps the first period of
    each run, its words joined by one blank. A null text has no runs and
    collapses to an empty one. Repeated rows are kept, with the same result
    each. Columns named runs or collapsed are replaced. A very long text takes
    about 50 bytes of memory a word.
    """
    documents = documents.drop(*{"runs", "collapsed"} - {text})
    row = T.StructField("row", documents.schema, False)
    path = work_path(documents.sparkSession, "periodic_runs")
    (documents.select(F.struct("*").alias("row"))
     .mapInArrow(_find_fragments(text, min_length), T.StructType([row, T.StructField("fragments", FRAGMENTS)]))
     .withColumn("id", F.monotonically_increasing_id()).write.parquet(path, compression="zstd"))
    tiled = documents.sparkSession.read.parquet(path)
    runs = (stitch(tiled.select("id", F.inline("fragments")), min_length)
            .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("found")))
    found = F.transform("found", lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period")))
    none = F.array().cast(RUNS)
    some = tiled.where(F.size("fragments") > 0).join(runs, "id", "left").select("row", F.coalesce(found, none).alias("runs"))
    rest = tiled.where(F.size("fragments") == 0).select("row", none.alias("runs"))
    schema = T.StructType([row, T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])
    done = some.unionAll(rest).mapInArrow(_collapse_batches(text), schema)
    return done.select(*[F.col("row").getField(c).alias(c) for c in documents.columns if c not in ("runs", "collapsed")],
                       "runs", "collapsed")


def summarise_runs(collapsed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document the number of runs, the run with the most repeats, and digests of all runs and of the text.

    Of runs with equally many repeats (length by period, exactly), the first
    by start and period counts.
    """
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda top, r: F.when(more(r, top), r).otherwise(top))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.select(
        key, F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(key, "n_runs", "best.start", "best.length", "best.period",
             F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")

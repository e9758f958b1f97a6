"""Remove passages that repeat across documents, found by content-defined cuts.

A text is cut where a gear rolling hash over the next 8 bytes is the least
within REACH words, so a passage is cut alike wherever it stands, and cuts are
at most REACH words apart. The MIN_WORDS words from each cut are looked up
first. Around those that repeat, the MIN_WORDS words from every single word are
looked up, and are removed where an earlier document holds all of them in a
row. So repeated passages of MIN_WORDS + REACH - 1 words or more go from their
first word to their last; shorter ones go if a cut lies in them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatbook.llm.words import LOWER, NOT_SPACE, Chunk, Words, find_words, hash_spans, mix, text_chunks
from vatbook.session import number_rows, work_path

REACH = 12
MIN_WORDS = 15
MOST_BITS = 1 << 29

_GEAR = np.random.default_rng(41).integers(0, 1 << 32, 256, dtype=np.uint32)
_MULT = np.uint64(0x9E3779B97F4A7C15)


def cut_words(data: np.ndarray, words: Words, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether n_words words of the same text start at each word, and the words at which texts are cut.

    White space does not count for the rolling hash.
    """
    reach = min(REACH, n_words)
    rolled = _GEAR[data[NOT_SPACE[data]]]
    for size in (1, 2, 4):
        rolled[:-size] = rolled[:-size] + (rolled[size:] << np.uint32(size))
    sizes, n = words.ends - words.starts, np.diff(words.first)
    place = np.arange(len(sizes)) - np.repeat(words.first[:-1], n)
    room = np.repeat(n - n_words + 1, n)
    fits = place < room
    order = np.full(len(sizes) + reach, np.iinfo(np.int64).max)
    order[:-reach][fits] = (rolled[np.cumsum(sizes) - sizes].astype(np.int64) << 31 | np.arange(len(sizes)))[fits]
    begin = np.flatnonzero(fits & ((place == 0) | (place <= room - reach)))
    least = order[begin]
    for i in range(1, reach):
        least = np.minimum(least, order[begin + i])
    return fits, np.unique(least & ((1 << 31) - 1))


def digest_words(hashes: np.ndarray, first: np.ndarray, n_words: int) -> np.ndarray:
    """Digest of the n_words words from each given one."""
    digest = np.zeros(len(first), np.uint64)
    for i in range(n_words):
        digest = digest * _MULT + hashes[first + i]
    return mix(digest)


def _bit_places(digest: np.ndarray, n_bits: int) -> tuple[np.ndarray, np.ndarray]:
    return digest & np.uint64(n_bits - 1), (digest >> np.uint64(32)) & np.uint64(n_bits - 1)


def _bloom_filter(digests: DataFrame) -> np.ndarray:
    """Bits, 64 in a number, two of which are set for each digest."""
    n_bits = min(MOST_BITS, max(1 << 12, 1 << (16 * digests.count()).bit_length()))
    places = F.array(F.col("digest").bitwiseAND(n_bits - 1), F.shiftright("digest", 32).bitwiseAND(n_bits - 1))
    found = (digests.select(F.explode(places).alias("bit")).groupBy(F.shiftright("bit", 6).alias("slot"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros(n_bits // 64, np.uint64)
    bits[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def _holds(bits: np.ndarray, digest: np.ndarray) -> np.ndarray:
    found = np.ones(len(digest), bool)
    for place in _bit_places(digest, 64 * len(bits)):
        found &= (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def remove_repeats(documents: DataFrame, *, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with repeated passages cut from their texts, and `removed`, the byte ranges cut.

    The first row in the table's order keeps a passage; what repeats only
    within one document stays. Null, empty and short texts stay as they are;
    of an exact copy of a longer text, nothing but white space is left. White
    space and the case of ASCII letters make no difference.
    """
    spark = documents.sparkSession
    path = work_path(spark, "substrings")
    documents = number_rows(documents.drop("removed"), f"{path}/documents")
    texts = documents.select("_row", F.col(text).alias("_text"))

    def find(batches: Iterator[pa.RecordBatch], bits: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("_row").to_numpy()
            for chunk in text_chunks(batch.column("_text")):
                data = LOWER[chunk.data]
                words = find_words(data, chunk.offsets, NOT_SPACE)
                fits, first = cut_words(data, words, min_words)
                hashes = hash_spans(data, words.starts, words.ends)
                digest = digest_words(hashes, first, min_words)
                if bits is not None:
                    hits = first[_holds(bits, digest)]
                    near = np.bincount(np.maximum(hits - REACH + 1, 0), minlength=len(fits) + 1)
                    near -= np.bincount(np.minimum(hits + REACH, len(fits)), minlength=len(fits) + 1)
                    first = np.flatnonzero(fits & (np.cumsum(near)[:-1] > 0))
                    digest = digest_words(hashes, first, min_words)
                of = np.searchsorted(words.first, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[chunk.first_row + of]), pa.array(digest.view(np.int64)),
                     pa.array((first - words.first[of]).astype(np.int32))], ["_row", "digest", "word"])

    schema = "_row long, digest long, word int"
    cuts = texts.mapInArrow(find, schema).groupBy("digest").count()
    cuts.where("count > 1").select("digest").write.parquet(f"{path}/repeated")
    shared = spark.sparkContext.broadcast(_bloom_filter(spark.read.parquet(f"{path}/repeated")))
    passages = texts.mapInArrow(lambda batches: find(batches, shared.value), schema)
    first = passages.groupBy("digest").agg(F.min("_row").alias("first"))
    found = (passages.join(first, "digest").where("_row > first").groupBy("_row")
             .agg(F.array_sort(F.collect_list("word")).alias("_words")))
    place = documents.columns.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column(place).to_pylist(), []
            for i, first in enumerate(batch.column("_words").to_pylist()):
                runs: list[tuple[int, int]] = []
                data = texts[i].encode() if first else b""
                if first:
                    words = find_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]), NOT_SPACE)
                    for run in np.split(first, np.flatnonzero(np.diff(first) > min_words) + 1):
                        runs.append((int(words.starts[run[0]]), int(words.ends[run[-1] + min_words - 1])))
                removed.append([{"start": start, "end": end} for start, end in runs])
                if runs:
                    bounds = [0, *(x for run in runs for x in run), len(data)]
                    texts[i] = b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])).decode()
            kept = batch.set_column(place, text, pa.array(texts, pa.string())).drop_columns(["_row", "_words"])
            spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(removed, spans_type)], [*kept.schema.names, "removed"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "_row")
    joined = documents.join(found, "_row", "left").select(*documents.columns, "_words")
    return joined.mapInArrow(cut, f"{schema}, removed array<struct<start:int,end:int>>")


def deduplicated_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without the passages that earlier documents hold."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return remove_repeats(documents).withColumn("n_removed", F.size("removed"))

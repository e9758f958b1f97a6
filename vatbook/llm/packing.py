"""Pack tokenised documents into fixed-length training sequences without padding.

Harmonic packing with cuts: a document is cut into pieces whose lengths are
the capacity divided by 1, 2, 4, 8, ... Each of these classes has its own
sequences, and a sequence of class k takes exactly k pieces, which fill it.
Every task packs its own documents, so nothing is shuffled. The pieces left
over at a task's end fill shorter sequences whose lengths are powers of two.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatbook.llm.words import LOWER, text_chunks

CAPACITY = 4096
END_ID = 2
CACHED_WORDS = 1_000_000

# Parts of lower-cased text that any BPE with this word pattern (letters; single
# digits; other symbols; English contractions) encodes alike alone and in place:
# letters before a symbol, symbols before a letter, or else up to the next space.
_PARTS = re.compile(
    rb"(?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+(?=[\x00-\x26\x28-\x60\x7b-\x7f]|\Z)"
    rb"|[!-&(-`{-~]+(?=[a-z\s]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|\Z)"
    rb"|\S+")


class WordEncoder:
    """Token ids of lower-casing word-level BPE, as little-endian 32-bit bytes, with a cache of encoded parts."""

    def __init__(self, path: str, cached: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.marks = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cached = cached
        self.known: dict[bytes, bytes] = {}

    def encode_whole(self, text: bytes) -> bytes:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_part(self, part: bytes) -> bytes:
        if part.isalpha() and part.isascii():
            return np.array([token.id for token in self.model.tokenize(part.decode())], "<u4").tobytes()
        return self.encode_whole(part)

    def encode(self, texts: list[tuple[bytes, bytes]]) -> Iterator[bytes]:
        """Ids of each text, given as it is and with ASCII letters lowered."""
        split = [None if any(mark in text for mark in self.marks) else _PARTS.findall(lower) for text, lower in texts]
        if len(self.known) > self.cached:
            self.known.clear()
        new = set().union(*(parts for parts in split if parts)).difference(self.known)
        self.known.update((part, self._encode_part(part)) for part in new)
        for (text, _), parts in zip(texts, split):
            yield self.encode_whole(text) if parts is None else b"".join(map(self.known.__getitem__, parts))


class SequenceFiller:
    """Deals pieces of equal length to the sequences of their class and numbers the sequences."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}

    def cut(self, n_tokens: int) -> Iterator[tuple[int, int]]:
        """Start and length of a document's pieces, longest first."""
        start = 0
        while start < n_tokens:
            length = min(self.capacity, 1 << ((n_tokens - start).bit_length() - 1))
            yield start, length
            start += length

    def add(self, length: int, piece: tuple) -> list[tuple]:
        """Keep the piece; when its sequence is full, return the sequence's pieces with id and offset."""
        waiting = self.open.setdefault(length, [])
        waiting.append(piece)
        if len(waiting) * length < self.capacity:
            return []
        del self.open[length]
        return self._sequence(length, waiting)

    def _sequence(self, length: int, pieces: list[tuple]) -> list[tuple]:
        self.next_id += 1
        return [(*piece, self.next_id - 1, i * length) for i, piece in enumerate(pieces)]

    def finish(self) -> Iterator[list[tuple]]:
        """Sequences of the left-over pieces; each takes a power of two of them."""
        for length, waiting in self.open.items():
            while waiting:
                count = 1 << (len(waiting).bit_length() - 1)
                yield self._sequence(length, waiting[:count])
                waiting = waiting[count:]


def pack_documents(documents: DataFrame, tokenizer: str, *, text: str = "text", key: str = "doc_id",
                   capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents, each with its place in a training sequence.

    Returns the key, start (tokens of the document before the piece), length,
    ids (little-endian 32-bit token ids), doc_tokens (with the end id),
    sequence_id and offset. Each token lies in one piece, and sequences have no
    gaps. `tokenizer` is the file of a lower-casing word-level BPE that every
    task can read. A null or empty text is just the end id; repeated rows and
    null keys are packed like others; an empty table gives no pieces.
    `capacity` must be a power of two.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    key_type = documents.schema[key].dataType
    schema = T.StructType([T.StructField(key, key_type), *(T.StructField(n, t) for n, t in (
        ("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType()), ("doc_tokens", T.LongType()),
        ("sequence_id", T.LongType()), ("offset", T.LongType())))])
    end = int(end_id).to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        filler = SequenceFiller(capacity, TaskContext.get().partitionId() << 40)
        arrow_key = None

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces))
            types = [arrow_key, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

        for batch in batches:
            arrow_key = batch.column(key).type
            keys = batch.column(key).to_pylist()
            for chunk in text_chunks(batch.column(text)):
                data, lower = chunk.data.tobytes(), LOWER[chunk.data].tobytes()
                bounds = list(zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist()))
                full = []
                for i, ids in enumerate(encoder.encode([(data[a:b], lower[a:b]) for a, b in bounds])):
                    ids += end
                    for start, length in filler.cut(len(ids) // 4):
                        piece = (keys[chunk.first_row + i], start, length, ids[4 * start:4 * (start + length)],
                                 len(ids) // 4)
                        full += filler.add(length, piece)
                if full:
                    yield rows(full)
        for pieces in filler.finish():
            yield rows(pieces)

    return documents.select(key, text).mapInArrow(pack, schema)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")

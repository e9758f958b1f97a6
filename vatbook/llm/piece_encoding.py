"""Encode texts with a sentencepiece BPE model, exactly, and decode them again.

Merging always picks the best-scored pair of neighbouring pieces. Its result is
the only way to cut a text such that every two neighbouring tokens, merged anew
from their characters, come out as these two tokens. So no merge queue over the
whole text is needed: walk forward with the longest token at each position,
check it against the token before, fall back to its next shorter prefix, and
step back where none fits. Positions found to be dead ends are kept as bits, so
none is tried twice.

No token crosses from a word into the blank after it. Texts are therefore
encoded word by word, and each task remembers the words it has seen.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatbook.llm.words import text_chunks

CACHED_WORDS = 500_000
CACHED_PAIRS = 1_000_000
CACHED_LENGTH = 64  # longer words hardly come again
SPACE = "▁"

_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_ID = np.dtype("<i4")


class PieceCodec:
    """Token ids of texts under one model file, and the texts of token ids."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = range(model.get_piece_size())
        special = {i for i in size if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.pieces = [model.id_to_piece(i) for i in size]
        self.ids = {piece: i for i, piece in enumerate(self.pieces) if i not in special}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("pieces with a blank after a letter are not supported")
        self.byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self.parts = [b"" if i in special else piece.replace(SPACE, " ").encode() for i, piece in enumerate(self.pieces)]
        self.parts[model.unk_id()] = " ⁇ ".encode()
        for value, i in enumerate(self.byte_ids):
            self.parts[i] = bytes([value])
        self.blank_first = {i for piece, i in self.ids.items() if piece.startswith(SPACE)}
        self.matcher = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.matcher.add_word(piece, (len(piece) - 1, i))
        self.matcher.make_automaton()
        self.shorter: dict[int, int | None] = {}
        self.fits: dict[tuple[int | None, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.known_before: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Merge characters by best score, leftmost first: the definition, for short texts."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            _, i = min(pairs)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def check_pair(self, before: int | None, token: int) -> bool:
        """Whether two neighbouring tokens (or the first token alone), merged anew, stay as they are."""
        if len(self.fits) > CACHED_PAIRS:
            self.fits.clear()
        pair = [self.pieces[i] for i in (before, token) if i is not None]
        self.fits[before, token] = fits = self.merge("".join(pair)) == pair
        return fits

    def shorten(self, token: int) -> int | None:
        """The longest token that is a shorter prefix of this one."""
        if token not in self.shorter:
            piece = self.pieces[token]
            prefixes = (self.ids.get(piece[:n]) for n in range(len(piece) - 1, 0, -1))
            self.shorter[token] = next((i for i in prefixes if i is not None), None)
        return self.shorter[token]

    def tokens(self, text: str) -> list[int]:
        """Ids of a text all of whose characters are pieces."""
        longest = [0] * len(text)
        for end, (rest, token) in self.matcher.iter(text):  # by end, so the longest comes last
            longest[end - rest] = token
        dead = bytearray(len(text) // 8 + 1)
        pieces, fits = self.pieces, self.fits
        found: list[int] = []
        at, before, token = 0, None, longest[0]
        while True:
            end = at + len(pieces[token])
            good = fits.get((before, token))
            if (self.check_pair(before, token) if good is None else good) and not dead[end >> 3] >> (end & 7) & 1:
                found.append(token)
                if end == len(text):
                    return found
                at, before, token = end, token, longest[end]
                continue
            shorter = self.shorten(token)
            if shorter is None:
                dead[at >> 3] |= 1 << (at & 7)
                shorter = found.pop()
                at -= len(pieces[shorter])
                before = found[-1] if found else None
            token = shorter

    def encode_word(self, word: str) -> bytes:
        """Ids of a word as little-endian 32-bit integers; a character in no piece gives its UTF-8 bytes."""
        ids, start = [], 0
        for i, character in enumerate(word):
            if character not in self.ids:
                ids += self.tokens(word[start:i]) if start < i else []
                ids += [self.byte_ids[value] for value in character.encode()]
                start = i + 1
        ids += self.tokens(word[start:]) if start < len(word) else []
        return struct.pack(f"<{len(ids)}i", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a text, which begins as if after a blank; an empty text has none."""
        if not text:
            return b""
        if len(self.known) > CACHED_WORDS:
            self.known, self.known_before = {}, self.known
        known, parts = self.known, []
        for word in _WORDS.findall(SPACE + text.replace(" ", SPACE)):
            ids = known.get(word)
            if ids is None:
                ids = self.known_before.get(word) or self.encode_word(word)
                if len(word) <= CACHED_LENGTH:
                    known[word] = ids
            parts.append(ids)
        return b"".join(parts)

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, without the blank that every text begins with.

        Each byte that is no part of a UTF-8 character becomes U+FFFD.
        """
        data = b"".join(map(self.parts.__getitem__, ids))
        if next((i for i in ids if self.parts[i]), None) in self.blank_first:
            data = data[1:]
        try:
            return data.decode()
        except UnicodeDecodeError:
            return re.sub("[\udc80-\udcff]", "\ufffd", data.decode(errors="surrogateescape"))


@lru_cache(1)
def load_codec(path: str) -> PieceCodec:
    """The codec of a model file, kept for later tasks of the same Python worker."""
    return PieceCodec(path)


def _with_columns(table: DataFrame, **added: T.DataType) -> tuple[list[str], T.StructType]:
    kept = [f for f in table.schema if f.name not in added]
    return [f.name for f in kept], T.StructType([*kept, *(T.StructField(n, t) for n, t in added.items())])


def encode_texts(documents: DataFrame, model: str, *, text: str = "text", decoded: bool = False) -> DataFrame:
    """The documents with `ids`, the token ids of their texts, in place of their text.

    `model` is the path of a sentencepiece BPE file with byte fallback and
    without normalisation, which every task can read. With `decoded`, a column
    of that name holds the text that the ids stand for. A null text is empty
    and has no ids. Repeated rows are kept. A column named ids or decoded is
    replaced. Memory grows with the longest text, about 100 bytes a word.
    """
    table = documents.drop(*{"ids", "decoded"} - {text})
    added = {"ids": T.ArrayType(T.IntegerType()), **({"decoded": T.StringType()} if decoded else {})}
    names, schema = _with_columns(table.drop(text), **added)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(model)
        for batch in batches:
            for chunk in text_chunks(batch.column(text)):
                data, offsets = chunk.data.tobytes(), chunk.offsets.tolist()
                ids = [codec.encode(data[a:b].decode()) for a, b in zip(offsets, offsets[1:])]
                bounds = np.cumsum([0, *(len(part) // 4 for part in ids)])
                values = np.frombuffer(b"".join(ids), _ID)
                columns = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))]
                if decoded:
                    columns.append(pa.array([codec.decode(np.frombuffer(part, _ID).tolist()) for part in ids], pa.string()))
                rows = batch.slice(chunk.first_row, len(chunk))
                yield pa.RecordBatch.from_arrays([*(rows.column(n) for n in names), *columns], schema.names)

    return table.mapInArrow(encode, schema)


def decode_ids(table: DataFrame, model: str, *, ids: str = "ids") -> DataFrame:
    """The table with `decoded`, the text of its token ids; null where the ids are null."""
    names, schema = _with_columns(table, decoded=T.StringType())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(model)
        for batch in batches:
            texts = [None if row is None else codec.decode(row) for row in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(texts, pa.string())], schema.names)

    return table.mapInArrow(decode, schema)


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document the number of its tokens under the public 32,000-piece model, and digests of ids and decoded text."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(documents, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), decoded=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))

"""Piece encoding against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from vatbook.llm.piece_encoding import decode_ids, encode_texts, encoded_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def made_up_texts(library) -> list[str | None]:
    """Odd texts, random strings of few characters, and strings of random pieces."""
    rng = random.Random(3)
    texts = [None, "", " ", "   a  b ", "\n", "a\n\n\nb\r\n", "\x00", " " * 100 + "x" + " " * 37, "a" * 5000, "=" * 99 + "-",
             "▁▁a▁b", "中文字符测试 😀", "<s> </s> <unk> <0x0A>", "﻿é ſ 　", "word " * 20_000, "ab" * 50_000]
    characters = "abethings =-10\n é中▁😀ro"
    texts += ["".join(rng.choices(characters[:rng.choice([2, 8, 22])], k=rng.randint(1, 60))) for _ in range(3000)]
    pieces = [library.id_to_piece(i) for i in range(259, library.get_piece_size())]
    return texts + ["".join(rng.choices(pieces, k=rng.randint(1, 6))) for _ in range(3000)]


def test_encodes_and_decodes_like_the_library(spark, path, library):
    texts = made_up_texts(library)
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(2, texts[2], "x"), (None, "no key", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, decoded string").repartition(3)
    result = encode_texts(table, path, decoded=True).collect()
    assert len(result) == len(rows)
    for row in result:
        text = "no key" if row.doc_id is None else texts[row.doc_id] or ""
        assert row.ids == library.encode(text), text[:100]
        assert row.decoded == library.decode(row.ids)


def test_decodes_any_ids(spark, path, library):
    rng = random.Random(4)
    ids = [[rng.randrange(32_000) for _ in range(rng.randint(0, 6))] for _ in range(500)]
    ids += [[rng.randrange(400) for _ in range(rng.randint(0, 6))] for _ in range(500)]  # many broken bytes
    table = spark.createDataFrame([(i,) for i in ids] + [(None,)], "ids array<int>")
    for row in decode_ids(table, path).collect():
        assert row.decoded == (None if row.ids is None else library.decode(row.ids))


def test_document_digests(spark, odd_dir, library):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    result = encoded_documents(spark, odd_dir).collect()
    assert len(result) == len(texts)
    for doc_id, n_tokens, ids_sha256, decoded_sha256 in result:
        ids = library.encode(texts[doc_id])
        assert (n_tokens, ids_sha256) == (len(ids), digest(",".join(map(str, ids))))
        assert decoded_sha256 == digest(library.decode(ids))


def test_no_documents(spark, path):
    assert encode_texts(spark.createDataFrame([], "text string"), path).count() == 0

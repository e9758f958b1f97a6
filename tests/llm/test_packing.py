"""Packed sequences: an exact round trip to the tokenizer's own ids."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from vatbook.llm.packing import pack_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(spark, path):
    from tokenizers import Tokenizer

    # Made-up texts with contractions, accents, combining marks, digits, marks and special tokens.
    texts = [None, "", " ", "It's we'll 'tis o'clock'!'s", "Élan été × ÷ a×b é! !é ́a á é!", "a1b22 3.5% x...y…!z…",
             "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>", "中文 текст ΑΣ σ a\x1cb\x85c d　e", "#### $$$&&& THE!! it'S",
             "word " * 5000, "a" * 3000, "x\n\ty\r\nz", "don't-stop can't.won't ''ll a'ré 'é 'sé"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, "no key")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    pieces = pack_documents(df.withColumn("offset", df.doc_id), path, capacity=256).collect()
    tokenizer = Tokenizer.from_file(path)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        by_doc[p.doc_id].append((p.start, ids, p.doc_tokens))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        if i != 3:
            ids = [x for _, part, _ in sorted(by_doc[i]) for x in part]
            assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2], text
            assert {n for *_, n in by_doc[i]} == {len(ids)}
    assert len(by_doc[3]) % 2 == 0 and None in by_doc
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0


def test_no_documents_and_bad_capacity(spark, path):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(df, path).count() == 0
    with pytest.raises(ValueError):
        pack_documents(df, path, capacity=1000)

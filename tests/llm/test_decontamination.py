"""Passages of test sets: compared with a plain search of every window."""

from __future__ import annotations

import random
import re

import pytest

from vatbook.llm.decontamination import cut_passages, find_passages, is_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search(text, items, window):
    """Hit word positions and item ids, found by trying every window everywhere."""
    own, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for j in range(len(own) - size + 1):
                if own[j:j + size] == item[i:i + size]:
                    hit |= set(range(j, j + size))
                    names |= {str(name)} - {"None"}
    return len(own), hit, sorted(names)


def made_up_texts():
    """Texts of few different words, so that they share many windows; all made up."""
    draw = random.Random(3)
    text = lambda n: draw.choice([" ", ", "]).join(draw.choice(["a", "B", "ça", "d1", "e", "zz"]) for _ in range(n))
    items = [(i, text(draw.randint(1, 12))) for i in range(12)] + [(3, "a b"), (None, "zz e zz"), (40, ""), (41, None)]
    documents = [(i, text(draw.randint(0, 60))) for i in range(80)]
    return items, documents + [(5, "a b"), (5, "a b"), (None, "B a"), (90, None), (91, ""), (92, "a B " * 3000)]


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_equals_plain_search(spark, block_bytes):
    items, documents = made_up_texts()
    df = spark.createDataFrame(documents, "doc_id long, text string")
    if block_bytes < 1000:
        from vatbook.session import shared_dir
        shared_dir(spark)
    found = find_passages(df, spark.createDataFrame(items, "item_id long, text string"), window=5,
                          block_bytes=block_bytes)
    got = sorted((str(r.doc_id), r.text or "", r.n_words, r.n_hit,
                  [p for s in r.spans for p in range(s.start, s.end)], r["items"]) for r in found.collect())
    expected = []
    for doc_id, text in documents:
        n, hit, names = search(text, items, 5) if len(text or "") < 5000 else (6000, set(range(6000)), None)
        expected.append((str(doc_id), text or "", n, len(hit), sorted(hit), names))
    for a, b in zip(got, sorted(expected, key=lambda r: r[:4]), strict=True):
        assert a[:5] == b[:5] and b[5] in (None, a[5])


def test_cut_and_limit(spark):
    items = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    df = spark.createDataFrame([(1, "Say: ONE two, three! four five. Bye", "kept"), (2, None, "kept"), (3, "clean", "kept")],
                               "doc_id long, text string, items string")
    found = find_passages(df, items, window=4)
    assert {r.doc_id for r in found.where(is_contaminated(0.05)).collect()} == {1}
    cut = {r.doc_id: r.text for r in cut_passages(found, min_words=4).collect()}
    assert cut == {1: "Say: . Bye", 2: None, 3: "clean"}


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert find_passages(some, nothing).first().n_hit == 0
    assert find_passages(some.limit(0), nothing).count() == 0

"""Periodic runs against a plain search over all periods."""

from __future__ import annotations

import hashlib
import random

from vatbook.llm.periodic_runs import collapse_runs, summarise_runs


def plain_runs(words: list[str], min_length: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_length, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_text(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts() -> list[str | None]:
    """Random texts of few or many different words, most of them with repeated stretches."""
    rng = random.Random(11)
    texts: list[str | None] = [None, "", " \t\n", "same " * 3000, "a b " * 12, "a b " * 11 + "a", "Ä ö " * 40 + "\x0b ö"]
    for _ in range(150):
        size, kinds = rng.randint(1, 400), rng.choice([1, 2, 3, 100])
        words = [f"w{rng.randrange(kinds)}" for _ in range(size)]
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(size)
            period, end = rng.randint(1, max(1, (size - at) // 3)), rng.randint(at, size)
            words[at:end] = [words[at + (i - at) % period] for i in range(at, end)]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    # Longer than one block of bytes, with a period of more than a third of it.
    block = [f"n{rng.randrange(10**6)}" for _ in range(60_000)]
    texts.append(" ".join(["x", *block, *block, *block, "y"]))
    return texts


def test_runs_equal_a_plain_search(spark):
    texts = made_up_texts()
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(3, texts[3], 0), (None, texts[4], 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs long").repartition(4)
    result = collapse_runs(table).collect()
    assert len(result) == len(rows)
    for row in result:
        runs = [tuple(r) for r in row.runs]
        words = (row.text or "").encode().split()
        if len(words) > 100_000:
            assert runs == [(1, 180_000, 60_000)]
            assert row.collapsed.encode().split() == [b"x", *words[1:60_001], b"y"]
            continue
        words = [w.decode() for w in words]
        assert runs == plain_runs(words, 24)
        assert row.collapsed == plain_text(words, runs)


def test_other_least_lengths(spark):
    texts = made_up_texts()[3:60]
    table = spark.createDataFrame([(t,) for t in texts], "body string")
    for min_length in (3, 100):
        for row in collapse_runs(table, text="body", min_length=min_length).collect():
            assert [tuple(r) for r in row.runs] == plain_runs(row.body.split(), min_length)


def test_summary(spark):
    table = spark.createDataFrame([(1, "a " * 30 + "b c d " * 30), (2, "no repeats"), (3, None)], "doc_id long, text string")
    one, two, three = summarise_runs(collapse_runs(table)).orderBy("doc_id").collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert one == (1, 2, 0, 30, 1, 30_000, digest("0,30,1\n30,90,3\n"), digest("a b c d"))
    assert two == (2, 0, None, None, None, None, digest(""), digest("no repeats"))
    assert three == (3, 0, None, None, None, None, digest(""), digest(""))


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Near duplicates and repeated passages. All texts are made up."""

from __future__ import annotations

import random

import pytest

from vatbook.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from vatbook.llm.substrings import remove_repeats


@pytest.fixture(scope="module")
def word():
    draw = random.Random(8)
    return lambda: "".join(draw.choice("abdegilmnorstu") for _ in range(draw.randint(2, 8)))


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def test_groups_equal_plain_search(spark, tmp_path, word):
    draw, rows = random.Random(4), []
    for _ in range(12):
        base = [word() for _ in range(draw.randint(5, 90))]
        for _ in range(12):
            copy = list(base)
            for _ in range(draw.randint(0, 5)):
                copy[draw.randrange(len(copy))] = word()
            rows.append((len(rows), " ".join(copy)))
    rows += [(200, None), (201, ""), (202, "a b"), (203, "A  b"), (204, " \n"), (5, rows[5][1]), (None, rows[0][1])]
    path = str(tmp_path / "documents")
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as component_id", "'x' as _set", "2 as _row").repartition(3).write.parquet(path)
    sets = [(i, shingles(text)) for i, text in rows]
    group = {i: i for i, _ in rows}
    for _ in range(30):
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 75 * len(a | b) and None not in (i, j):
                    group[i] = group[j] = min(group[i], group[j])
    for in_files in (False, True):
        found = group_near_duplicates(spark.read.parquet(path), in_files=in_files).collect()
        assert len(found) == len(rows)
        for r in found:
            assert r.n_shingles == len(dict(sets)[r.doc_id]) and (r["_set"], r["_row"]) == ("x", 2)
            assert r.component_id == (group[r.doc_id] if r.doc_id is not None else group[0])
        kept = drop_near_duplicates(spark.read.parquet(path), in_files=in_files)
        assert kept.columns == ["doc_id", "text", "component_id", "_set", "_row"]
        assert sorted(r.doc_id for r in kept.collect()) == sorted({group[i] for i, _ in rows if i is not None})


def test_repeated_passage_is_cut_once(spark, tmp_path, word):
    passage = " ".join(word() for _ in range(80))
    own = [" ".join(word() for _ in range(60)) for _ in range(6)]
    rows = [(i, f"{own[i]} {'x ' * i}{passage} {own[i][::-1]}") for i in range(4)] + [(4, own[4]), (5, None), (6, "")]
    path = str(tmp_path / "documents")
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(path)
    found = {r.doc_id: r for r in remove_repeats(spark.read.parquet(path)).collect()}
    middle = " ".join(passage.split()[20:60])
    assert [i for i in range(4) if middle in found[i].text] == [0]
    assert all(found[i].text.startswith(own[i]) and found[i].text.endswith(own[i][::-1]) for i in range(4))
    assert found[4].text == own[4] and found[5].text is None and found[6].text == "" and not found[4].removed


def test_phrases_of_several_documents_stay(spark, tmp_path, word):
    draw, phrases = random.Random(6), [f"{word()} {word()}" for _ in range(12)]
    rows = [(i, " ".join(draw.choice(phrases) for _ in range(200))) for i in range(60)]
    path = str(tmp_path / "documents")
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(path)
    found = remove_repeats(spark.read.parquet(path)).collect()
    assert {r.doc_id: r.text for r in found} == dict(rows) and not any(r.removed for r in found)


def test_repeated_passages_go_from_first_to_last_word(spark, tmp_path, word):
    draw = random.Random(9)
    own = lambda: " ".join(word() for _ in range(draw.randint(20, 60)))
    passages = [" ".join(word() for _ in range(draw.randint(50, 60))) for _ in range(300)]
    ends = [(own(), own()) for _ in passages]
    rows = [(i, f"{own()} {p} {own()}") for i, p in enumerate(passages)]
    rows += [(300 + i, f"{a} {p.title() if i % 2 else p}\n{b}") for i, (p, (a, b)) in enumerate(zip(passages, ends))]
    # Others hold only a part of a passage, before the document that holds all of it.
    rows = [(600 + i, f"{own()} {' '.join(p.split()[8:30])} {own()}") for i, p in enumerate(passages[:50])] + rows
    path = str(tmp_path / "documents")
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(path)
    found = {r.doc_id: r.text for r in remove_repeats(spark.read.parquet(path)).collect()}
    assert [found[300 + i].split() for i in range(300)] == [f"{a} {b}".split() for a, b in ends]


def test_other_file_splits_keep_the_same_documents(spark, tmp_path, word):
    texts = [" ".join(word() for _ in range(30)) for _ in range(40)]
    path = str(tmp_path / "documents")
    rows = [(i, texts[i % 40]) for i in range(80)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(16).write.parquet(path)
    kept = drop_near_duplicates(spark.read.parquet(path))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert sorted(r.doc_id for r in kept.collect()) == list(range(40))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)

"""Trained models and searches, on small made-up inputs and the test tables."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from vatbook.llm.language_id import identify_language
from vatbook.llm.language_model import CLASSES, LogBilinearModel, WordClasses, group_words, score_texts
from vatbook.llm.neighbours import embedding_neighbours, nearest_neighbours
from vatbook.llm.quality import score_quality
from vatbook.llm.token_counts import PrefixScorer, count_tokens
from vatbook.llm.word_tables import FrequentWords, count_words, frequent_words
from vatbook.llm.words import hash_word


def test_neighbours_reach_recall(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(600, 16))
    vectors[100:130] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (701, [0.0] * 16), (702, [math.nan] * 16), (703, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10).collect()
    hits = 0
    for q in range(0, 600, 20):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(600), -np.round(score, 9))) if i != q][:10]
        own = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])]
        assert len(own) == 10
        hits += len(set(own) & set(best))
    assert hits >= 0.9 * 300
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_neighbours_of_the_embeddings(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    found: dict[int, set[int]] = {}
    for r in embedding_neighbours(spark, f"{data_dir}/sf0.1").collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    rows = table.select("vec_id", "embedding").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])
    hits = []
    for q in np.flatnonzero(ids % 20 == 0):
        best = [i for i in ids[np.lexsort((ids, -(vectors @ vectors[q])))][:21].tolist() if i != ids[q]][:20]
        hits.append(len(found[ids[q]].intersection(best)) / 20)
    assert np.mean(hits) >= 0.95


def test_quality_keeps_columns_of_any_name(spark):
    rows = [(i, f"good text number {i} of many" if i % 2 else "$$ !! 77 ##", "x", i) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, _label string, features long")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    for keep_text in (False, True):
        scored = score_quality(table, labels, keep_text=keep_text)
        assert scored.columns == [c for c in table.columns if keep_text or c != "text"] + ["score"]
        assert all((r.score > 0.5) == (r.doc_id % 2 == 1) and r.features == r.doc_id for r in scored.collect())


def test_base_score_equals_plain_counts(spark):
    texts = ["A b c a", "b b\tC", None, "", "new words here a"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    split = [(t or "").lower().split() + ["<end>"] for t in texts]
    counts = Counter(w for words in split[:4] for w in words)
    total, distinct = sum(counts.values()), len(counts)
    for r in score_texts(df, learn=F.col("doc_id") < 4).collect():
        words = split[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert abs(r.base_score - base) < 1e-9 and r.score < 0


def test_word_probabilities_sum_to_one():
    """Over all frequent words and the class of rare ones, after any context."""
    draw = np.random.default_rng(4)
    n = draw.integers(1, 1000, 500)
    rank = np.empty(500, np.int64)
    rank[np.argsort(-n, kind="stable")] = np.arange(500)
    frequent = FrequentWords(np.sort(draw.integers(0, 1 << 60, 500).astype(np.uint64)), n, rank)
    words = WordClasses.from_groups(frequent, draw.integers(0, 95, 500))
    model = LogBilinearModel.start(np.full(CLASSES, 1 / CLASSES))
    model.context += draw.normal(size=model.context.shape).astype("f4")
    classes, place = words.find(np.append(frequent.word, np.uint64(3)))
    assert place[-1] == -1 and len(set(classes[:-1][rank < 160])) == (rank < 160).sum()
    for context in draw.integers(0, CLASSES, (5, 4)):
        logs = model.log_probabilities(classes, np.tile(context, (501, 1))) + np.append(words.log_share, 0)
        others = np.setdiff1d(np.arange(CLASSES), classes)  # classes without words
        unused = np.exp(model.log_probabilities(others, np.tile(context, (len(others), 1)))).sum()
        assert abs(np.exp(logs).sum() + unused - 1) < 1e-5


def test_words_beside_the_same_words_share_a_class(spark):
    """Made-up sentences of two kinds, each with its own frequent words around many rarer ones."""
    draw = np.random.default_rng(5)
    kinds = [([f"f{k}{i}" for i in range(80)], [f"r{k}{i}" for i in range(300)]) for k in "ab"]
    often = 1 / np.arange(1, 81) ** 1.5
    texts = [" ".join(w for _ in range(40) for w in (draw.choice(common, p=often / often.sum()), draw.choice(rare)))
             for common, rare in kinds for _ in range(200)]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    frequent = frequent_words(count_words(table), 10_000)
    groups = group_words(table, frequent)
    a, b = (np.bincount(groups[frequent.find(np.array([hash_word(w) for w in rare], np.uint64))], minlength=95) for _, rare in kinds)
    assert np.maximum(a, b).sum() > 0.85 * 600 and np.count_nonzero(a) > 1


def test_held_out_accuracy(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    held = {i for i in range(1000) if zlib.crc32(str(i).encode()) % 5 == 0}
    learn = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    true = {r.doc_id: r.lang for r in documents.select("doc_id", "lang").collect()}
    odd = spark.createDataFrame([(5001, None, "en"), (5002, " 12 !", None), (5003, "— — €", None), (5004, "１２３ ４５ 😀", None)], documents.schema)
    found = {r.doc_id: r for r in identify_language(documents.unionAll(odd), learn=learn).collect()}
    assert np.mean([found[i].lang_pred == true[i] for i in held]) > 0.95
    assert {(found[i].lang_pred, found[i].score) for i in range(5001, 5005)} == {("und", 0.0)}
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    scores = {r.doc_id: r.score for r in score_quality(documents.unionAll(odd), labels, learn=learn).collect()}
    known = {r.doc_id: r.quality for r in labels.collect() if r.doc_id in held}
    assert np.mean([(scores[i] >= 0.5) == known[i] for i in known]) > 0.9 and 0 <= scores[5001] <= 1


def test_token_counts_equal_unigram_model(spark):
    from tokenizers import Tokenizer, models

    pieces = {"▁": -3.0, "▁a": -2.0, "▁ab": -4.0, "a": -3.5, "b": -3.0, "c": -3.2, "abc": -5.0, "bc": -4.1, "▁abca": -7.0}
    words = ["▁abc", "▁abcabc", "▁a", "▁abca", "▁cab", "▁bbbb", "▁abcb"]
    model = Tokenizer(models.Unigram([("<unk>", -99.0), *pieces.items()], 0, False))
    assert dict(PrefixScorer(pieces).count(words)) == {w: len(model.encode(w).ids) for w in words}
    df = spark.createDataFrame([(1, "abc a"), (2, None), (3, ""), (4, "é")], "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in count_tokens(df, pieces).collect()} == {
        1: len(model.encode("▁abc").ids) + 1, 2: 0, 3: 0, 4: 3}

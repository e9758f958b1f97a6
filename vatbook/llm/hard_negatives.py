"""Mine hard negatives: vectors of other labels that an anchor finds nearly as close as its own.

Vectors become integers, so that scores are exact. Anchors and candidates are
dealt to blocks of bounded size, and each pair of blocks is one task's tile of
scores, multiplied by Strassen's recursion. From its tile each task keeps the
best few candidates of every anchor, as a bounded heap would; such heaps merge
by keeping the best of all. A first pass finds each anchor's positives, a
second one the negatives in the window of scores that each positive sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatbook.session import work_path

LEAF = 32
ANCHOR_BLOCK = 2048
BLOCK_COMPONENTS = 1 << 20
TILE_SCORES = 1 << 21

_SCORED = "anchor_id long, vec_id long, score long"
_IN_WINDOW = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of integer matrices by Strassen's recursion; odd sides are padded with zeros.

    Additions that overflow on the way cancel out, so the product is exact
    whenever its own entries fit into 64 bits.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    top, middle, left = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:top, :middle], a[:top, middle:], a[top:, :middle], a[top:, middle:]
    b11, b12, b21, b22 = b[:middle, :left], b[:middle, left:], b[middle:, :left], b[middle:, left:]
    p1, p2, p3 = multiply(a11 + a22, b11 + b22), multiply(a21 + a22, b11), multiply(a11, b12 - b22)
    p4, p5 = multiply(a22, b21 - b11), multiply(a11 + a12, b22)
    p6, p7 = multiply(a21 - a11, b11 + b12), multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


def best_of_rows(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k highest allowed scores of each row; equal ones go to the smaller column."""
    if scores.shape[1] > k:
        least = np.partition(np.where(allowed, scores, np.iinfo(np.int64).min), -k, axis=1)[:, -k]
        allowed = allowed & (scores >= least[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept]


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones are padded with zeros."""
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return matrix


def _tiles(group: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of some anchors, rows of all candidates by id, and the anchors' scores of the candidates."""
    is_anchor, values = group["is_anchor"].to_numpy(), _matrix(group["components"])
    anchors, candidates = np.flatnonzero(is_anchor), np.flatnonzero(~is_anchor)
    if not len(anchors) or not len(candidates):
        return
    candidates = candidates[np.argsort(group["vec_id"].to_numpy()[candidates], kind="stable")]
    largest = [np.abs(values[rows].astype(float)).max(initial=0) for rows in (anchors, candidates)]
    if 100.0 * largest[0] * largest[1] * values.shape[1] >= 2.0 ** 63:
        raise ValueError("components are too large for 64-bit scores; use a smaller scale")
    others, size = values[candidates].T, max(1, TILE_SCORES // len(candidates))
    for start in range(0, len(anchors), size):
        rows = anchors[start:start + size]
        yield rows, candidates, multiply(values[rows], others)


def _table(schema: str, parts: list[tuple[np.ndarray, ...]]) -> pa.Table:
    names = [field.split()[0] for field in schema.split(", ")]
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(names)
    return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(names, columns)})


def _positives_of_tile(k: int):
    def work(group: pa.Table) -> pa.Table:
        ids, labels, parts = group["vec_id"].to_numpy(), group["label"].to_numpy(), []
        for anchors, candidates, scores in _tiles(group):
            own = (labels[anchors][:, None] == labels[candidates]) & (ids[anchors][:, None] != ids[candidates])
            row, column = best_of_rows(scores, own, k)
            parts.append((ids[anchors][row], ids[candidates][column], scores[row, column]))
        return _table(_SCORED, parts)

    return work


def _negatives_of_tile(k: int, low: int, high: int):
    def work(group: pa.Table) -> pa.Table:
        ids, labels, parts = group["vec_id"].to_numpy(), group["label"].to_numpy(), []
        positive_ids, positive_scores = _matrix(group["positive_ids"]), _matrix(group["positive_scores"])
        n_positives = group["positive_ids"].combine_chunks().value_lengths().to_numpy()
        for anchors, candidates, scores in _tiles(group):
            other = labels[anchors][:, None] != labels[candidates]
            for i in range(positive_ids.shape[1]):
                limit = positive_scores[anchors, i][:, None]
                inside = other & (low * limit <= 100 * scores) & (100 * scores <= high * limit) & (n_positives[anchors] > i)[:, None]
                row, column = best_of_rows(scores, inside, k)
                parts.append((ids[anchors][row], positive_ids[anchors, i][row], limit[row, 0], ids[candidates][column],
                              scores[row, column]))
        return _table(_IN_WINDOW, parts)

    return work


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and floor(scale * x) of each component x, for the rows that can take part."""
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", finite)
    components = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return (vectors.where(usable).select("vec_id", F.struct(components.alias("components"), F.col("label").cast("long").alias("label")).alias("v"))
            .groupBy("vec_id").agg(F.min("v").alias("v")).select("vec_id", "v.label", "v.components"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the highest-scored negatives in the positive's window.

    `vectors` holds vec_id, label (an integer) and embedding; is_anchor is a
    condition on vec_id. Scores are inner products of floor(scale * x). An
    anchor's positives are the best-scored other vectors of its label; a
    negative has another label and a score of low to high percent of the
    positive's. Equal scores go to the smaller vec_id, and fewer are returned
    where there are fewer. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.

    Rows with a null id, label or vector, or with a null or non-finite
    component, take no part. Of several rows with one id, that with the
    smallest vector counts. Shorter vectors are padded with zeros. Components
    too large for 64-bit scores raise an error.
    """
    path = work_path(vectors.sparkSession, "hard_negatives")
    integer_vectors(vectors, scale).write.parquet(path, compression="zstd")
    pool = vectors.sparkSession.read.parquet(path)
    anchors = pool.where(is_anchor)
    n_vectors, width = pool.agg(F.count("*"), F.max(F.size("components"))).first()
    pool_blocks = -(-n_vectors * (width or 1) // BLOCK_COMPONENTS) or 1
    anchor_blocks = -(-anchors.count() // ANCHOR_BLOCK) or 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def in_tiles(chosen: DataFrame, *extra: str):
        none = [F.array().cast("array<long>").alias(c) for c in extra]
        candidates = pool.select("*", *none, F.lit(False).alias("is_anchor"), deal(pool_blocks).alias("p"), each(anchor_blocks).alias("a"))
        return (candidates.unionByName(chosen.select("*", F.lit(True).alias("is_anchor"), each(pool_blocks).alias("p"), deal(anchor_blocks).alias("a")))
                .groupBy("p", "a"))

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    found = (in_tiles(anchors).applyInArrow(_positives_of_tile(positives), _SCORED)
             .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
             .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("place", F.col("vec_id").alias("id"), "score"))).alias("best")))
    armed = anchors.join(found, "vec_id").select(*anchors.columns, F.col("best.id").alias("positive_ids"), F.col("best.score").alias("positive_scores"))
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (in_tiles(armed, "positive_ids", "positive_scores").applyInArrow(_negatives_of_tile(negatives, low, high), _IN_WINDOW)
            .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))

"""Approximate nearest neighbours by inner product, with collision-counting hashing.

Each hash function is one random projection, kept as a sorted array. A query
opens a window around its own projection in every array and widens all windows
together (virtual rehashing) until enough vectors lie in many of them. Those
vectors are verified by their exact inner product. How many are enough is
measured in every block on a few of its queries. To turn the largest inner
product into the smallest distance, vectors get one more component that brings
all of them to the same length.

Vectors and queries are dealt to blocks of fixed size, and every pair of a
vector block and a query block is one group, so no task grows with the input.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

PROJECTIONS = 128
COLLISIONS = 0.6
RECALL = 0.98
SAMPLE_QUERIES = 48
WIDENING = 1.06
VECTOR_BLOCK = 16_384  # below 65,536, so that ranks fit 16 bits
QUERY_BLOCK = 4096

_FOUND = "query_id long, vec_id long, score double"


class CollisionIndex:
    """Sorted projections of a block of vectors, whose lengths are at most `longest`."""

    def __init__(self, vectors: np.ndarray, longest: float, seed: int = 17):
        self.vectors, self.longest = vectors, longest
        self.axes = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, PROJECTIONS))
        rest = np.sqrt(np.maximum(0, longest ** 2 - (vectors ** 2).sum(axis=1)))
        places = vectors @ self.axes[:-1] + rest[:, None] * self.axes[-1]
        order = np.argsort(places, axis=0, kind="stable")
        self.places = np.take_along_axis(places, order, axis=0).T.copy()
        self.ranks = np.empty(order.T.shape, np.uint16)
        np.put_along_axis(self.ranks, order.T, np.arange(len(vectors), dtype=np.uint16)[None, :], axis=1)
        self.width = 0.2 * longest

    def candidates(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """Vectors in at least COLLISIONS of the windows, once `wanted` of them are.

        The windows start somewhat below the width that the query before needed.
        """
        centre = (query * (self.longest / np.linalg.norm(query))) @ self.axes[:-1]
        width = self.width / WIDENING ** 2
        while True:
            bounds = np.array([np.searchsorted(row, (c - width, c + width)) for row, c in zip(self.places, centre)])
            low, size = bounds[:, :1].astype(np.uint16), (bounds[:, 1:] - bounds[:, :1]).astype(np.int32)
            inside = self.ranks - low < np.minimum(size, 65_535).astype(np.uint16)
            found = np.flatnonzero(inside.sum(axis=0, dtype=np.uint8) >= COLLISIONS * PROJECTIONS)
            if len(found) >= min(wanted, len(self.vectors)):
                self.width = width
                return found
            width *= WIDENING


def enough_candidates(index: CollisionIndex, queries: np.ndarray, k: int) -> int:
    """How many candidates hold RECALL of the k true neighbours, measured on some queries by an exact search."""
    wanted, k = max(8 * k, len(index.vectors) // 16), min(k, len(index.vectors))
    scores = queries @ index.vectors.T
    true = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    while wanted < len(index.vectors):
        found = [np.isin(best, index.candidates(query, wanted)).mean() for query, best in zip(queries, true)]
        if np.mean(found) >= RECALL:
            break
        wanted = int(wanted * 1.25)
    return wanted


def _search_block(k: int, longest: float):
    def search(group: pa.Table) -> pa.Table:
        ids, is_query = group["vec_id"].to_numpy(), group["is_query"].to_numpy(zero_copy_only=False)
        vectors = np.stack(group["embedding"].to_numpy()).astype(float)
        own, pool = ids[~is_query], vectors[~is_query]
        rows: list[tuple[np.ndarray, ...]] = []
        if len(own):
            index = CollisionIndex(pool, longest)
            sample = vectors[is_query][:SAMPLE_QUERIES]
            wanted = enough_candidates(index, sample, k + 1) if len(sample) else 0
            for query_id, query in zip(ids[is_query], vectors[is_query]):
                near = index.candidates(query, wanted)
                near = near[own[near] != query_id]
                score = (pool[near] * query).sum(axis=1)
                best = np.lexsort((own[near], -score))[:k]
                rows.append((np.full(len(best), query_id), own[near][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query, the k vectors found with the largest inner products: query_id, rank, vec_id, score.

    Both tables hold vec_id and embedding; a vector never answers a query of
    its own id. Ties go to the smaller id. Null ids, and vectors that are null
    or zero or hold null or non-finite components, take no part. Of several
    rows with one id, that with the smallest vector counts. All vectors must
    have the same number of components.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", lambda x: F.coalesce(finite(x), F.lit(False)))
              & F.exists("embedding", lambda x: x != 0))
    clean = lambda df: df.where(usable).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    vectors, queries = clean(vectors), clean(queries)
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    n_vectors, longest = vectors.agg(F.count("*"), F.max(length)).first()
    vector_blocks = -(-n_vectors // VECTOR_BLOCK) or 1
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = (vectors.select("vec_id", "embedding", F.lit(False).alias("is_query"), deal(vector_blocks).alias("v"), each(query_blocks).alias("q"))
             .unionAll(queries.select("vec_id", "embedding", F.lit(True), each(vector_blocks), deal(query_blocks))))
    found = dealt.groupBy("v", "q").applyInArrow(_search_block(k, float(longest or 0)), _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))

"""Exact search for the largest inner products with Fagin's threshold algorithm.

Vectors are dealt into blocks, queries into groups, and every pair of the two
is searched in a task of its own.  A block has one sorted list per dimension.
A query reads its lists from their favourable ends, all to the same depth, and
computes the full score of every vector it meets.  No vector below that depth
can score more than the values at that depth would together, so the query
stops once that bound is under its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lendwise.llm.staging import staged
from lendwise.sources.tables import read_table

#: Most vectors of a block and queries of a group, on average.
BLOCK_VECTORS = 8192
GROUP_QUERIES = 2048

_FOUND = "query_id long, vec_id long, score long"


def scaled_vector(vector: Column, scale: int = 256) -> Column:
    """Whole numbers floor(scale * x); null if the vector is null or has a null, NaN or infinite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def search_block(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, lists: np.ndarray, k: int) -> tuple:
    """The k best vectors of a block for one query, ties to the smaller id, as (ids, scores).

    ``lists[:, j]`` has the block's rows in ascending order of dimension j.
    """
    used = np.flatnonzero(query)
    rising = query[used] < 0
    seen = ids == query_id
    best_ids, best = np.zeros(0, ids.dtype), np.zeros(0, vectors.dtype)
    depth, done = max(k, len(ids) // 64), 0
    while True:
        depth = min(depth, len(ids))
        met = np.zeros(len(ids), bool)
        met[lists[done:depth, used[rising]]] = True
        met[lists[len(ids) - depth : len(ids) - done, used[~rising]]] = True
        if not len(used):
            met[:] = True
        met &= ~seen
        seen |= met
        new = np.flatnonzero(met)
        # Most of a block is read faster in its own order than row by row.
        scores = (vectors @ query)[new] if 4 * len(new) > len(ids) else vectors[new] @ query
        if len(best) == k:
            new, scores = new[scores >= best[-1]], scores[scores >= best[-1]]
        elif len(scores) > k:
            least = np.partition(scores, -k)[-k]
            new, scores = new[scores >= least], scores[scores >= least]
        best_ids, best = np.append(best_ids, ids[new]), np.append(best, scores)
        order = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[order], best[order]
        if depth == len(ids) or seen.all():
            return best_ids, best
        edge = np.where(rising, lists[depth - 1, used], lists[len(ids) - depth, used])
        if len(best) == k and vectors[edge, used] @ query[used] < best[-1]:
            return best_ids, best
        depth, done = 2 * depth, depth


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    return table.column("vec_id").to_numpy(), vectors


def _search(k: int):
    def run(block: pa.Table, queries: pa.Table) -> pa.Table:
        found = [np.zeros((0, 3), np.int64)]
        if block.num_rows and queries.num_rows:
            (ids, vectors), (query_ids, query_vectors) = _matrix(block), _matrix(queries)
            # Floating point is exact, and faster, as long as no sum can pass its digits.
            largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(query_vectors).max(initial=0)) * vectors.shape[1]
            kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
            lists, vectors = np.argsort(vectors, axis=0), vectors.astype(kind)
            for query_id, query in zip(query_ids, query_vectors.astype(kind)):
                best_ids, best = search_block(ids, vectors, query_id, query, lists, k)
                found.append(np.column_stack([np.full(len(best), query_id), best_ids, best.astype(np.int64)]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), np.concatenate(found).T)))

    return run


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For every query row, the k other rows with the largest inner products.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers;
    ``is_query`` picks the queries.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller vec_id.  Rows without id
    or vector take no part, equal rows count once, a row is never its own
    result, and only vectors of the same length are compared.
    """
    rows = staged(
        vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL")
        .select("vec_id", "vector", F.size("vector").alias("dims"), is_query.alias("asks"))
        .dropDuplicates(["vec_id", "vector"]),
        "vectors",
    )
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = -(-n // BLOCK_VECTORS) or 1, -(-asking // GROUP_QUERIES) or 1
    own = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    keys = ["dims", "block", "group"]
    searched = rows.select("vec_id", "vector", "dims", own(blocks).alias("block"), every(groups).alias("group"))
    queries = rows.where("asks").select("vec_id", "vector", "dims", own(groups).alias("group"), every(blocks).alias("block"))
    found = searched.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(_search(k), _FOUND)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", scaled_vector(F.col("embedding")).alias("vector"))
    return top_products(vectors, F.col("vec_id") % 50 == 0)

"""Exact search for the largest inner products by columnar branch and bound.

Vectors lie in blocks with their dimensions as columns.  For a query, partial
products are summed over a few dimensions at a time, the query's heaviest
first.  What the remaining dimensions can still add is bounded by the product of
the remaining lengths.  Vectors that can't reach the k-th best any more are
dropped, and the next dimensions are read for the survivors only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.llm.vectors import pack_blocks, unpack

BLOCK_ROWS = 8192     # vectors searched together
QUERY_ROWS = 1024     # queries that visit a block together
STEP = 8              # dimensions read at a time
SCALE = 64


def search_block(query: np.ndarray, own: int, ids: np.ndarray, columns: np.ndarray, squares: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the block's ``k`` best vectors for a query, ties to the smaller id.

    ``columns`` holds one row per dimension, ``squares`` the squared length of
    each group of ``STEP`` dimensions per vector.  All sums are of whole numbers
    below 2**53, hence exact.
    """
    groups = np.add.reduceat(query ** 2, np.arange(0, len(query), STEP))
    order = np.argsort(-groups)
    alive = np.flatnonzero(ids != own)
    score, rest = np.zeros(len(alive)), squares[:, alive].sum(0)
    query_rest = groups.sum()
    for group in order:
        at = slice(group * STEP, (group + 1) * STEP)
        score += query[at] @ (columns[at] if len(alive) == len(ids) else columns[at][:, alive])
        rest = np.maximum(rest - squares[group, alive], 0)
        query_rest = max(query_rest - groups[group], 0)
        if len(alive) > k:
            # one unit of slack makes up for rounding in the roots; scores are whole numbers
            reach = np.sqrt(rest * query_rest) * (1 + 1e-9) + 0.5
            needed = np.partition(score - reach, len(alive) - k)[len(alive) - k]
            keep = score + reach >= needed
            if not keep.all():
                alive, score, rest = alive[keep], score[keep], rest[keep]
    best = np.lexsort((ids[alive], -score))[:k]
    return ids[alive[best]], score[best]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """For each query its ``k`` other vectors with the largest inner product: query_id, rank, vec_id, score.

    ``vectors`` holds vec_id and v; components become floor(64 * x).  Ties go to
    the smaller vec_id.  Only vectors with as many dimensions as the query are
    compared; a query with fewer than ``k`` partners gets them all.  Every query
    meets every vector, block by block, so the work is the product of both
    counts divided by what the bounds save.  Scores are exact below 2**53.
    """
    whole = vectors.withColumn("v", F.transform("v", lambda x: F.floor(x * SCALE).cast("double")))
    queries = pack_blocks(whole.where(is_query), QUERY_ROWS)
    blocks = pack_blocks(whole, BLOCK_ROWS)

    def search(batches):
        for batch in batches:
            for q_ids, q_matrix, ids, matrix in zip(batch["q_ids"], batch["q_matrix"], batch["ids"], batch["matrix"]):
                (q_ids, queries), (ids, matrix) = unpack(q_ids, q_matrix), unpack(ids, matrix)
                columns = np.ascontiguousarray(matrix.T)
                squares = np.add.reduceat(columns ** 2, np.arange(0, len(columns), STEP))
                found = [search_block(query, own, ids, columns, squares, k) for own, query in zip(q_ids, queries)]
                yield pd.DataFrame({"query_id": np.repeat(q_ids, [len(i) for i, _ in found]),
                                    "vec_id": np.concatenate([i for i, _ in found]),
                                    "score": np.concatenate([s for _, s in found]).astype(np.int64)})

    # Each block of queries lies in one cell and each block of vectors in all of them.  So the rows joined are
    # blocks, thousands of times fewer than the pairs compared, and spread over the cells.
    cells = whole.where(is_query).count() // QUERY_ROWS + 1
    pairs = (queries.select("dims", F.col("ids").alias("q_ids"), F.col("matrix").alias("q_matrix"),
                            F.pmod(F.xxhash64("ids"), F.lit(cells)).alias("cell"))
             .join(blocks.withColumn("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(cells - 1).cast("long")))), ["dims", "cell"])
             .repartition(F.xxhash64("q_ids", "ids")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.select("q_ids", "q_matrix", "ids", "matrix")
            .mapInPandas(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

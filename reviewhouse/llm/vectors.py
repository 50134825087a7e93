"""Vectors as the search operators see them: one usable vector per id, and packed blocks of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, allow_zero: bool = True) -> DataFrame:
    """vec_id and v (array of doubles) for every vector that can be compared.

    Rows with a null id, null or empty vectors, and vectors with a null or
    non-finite component are left out, zero vectors too unless allowed.  A
    vec_id that occurs several times counts once, with its smallest vector.
    """
    v = F.col("v")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    found = found.where(F.col("vec_id").isNotNull() & (F.size(v) > 0) & finite)
    if not allow_zero:
        found = found.where(F.exists(v, lambda x: x != 0))
    return found.groupBy("vec_id").agg(F.min("v").alias("v"))


def pack_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of at most ``rows`` vectors with equally many dimensions: dims, ids and matrix (as bytes)."""

    def pack(batches):
        waiting: dict[int, list] = {}
        for batch in batches:
            for vec_id, v in zip(batch["vec_id"], batch["v"]):
                block = waiting.setdefault(len(v), [])
                block.append((vec_id, v))
                if len(block) == rows:
                    yield packed(waiting.pop(len(v)))
        for block in waiting.values():
            yield packed(block)

    def packed(block):
        ids, matrix = np.array([i for i, _ in block], np.int64), np.stack([v for _, v in block])
        return pd.DataFrame({"dims": [matrix.shape[1]], "ids": [ids.tobytes()], "matrix": [matrix.tobytes()]})

    return vectors.mapInPandas(pack, "dims int, ids binary, matrix binary")


def unpack(ids: bytes, matrix: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(matrix, np.float64).reshape(len(ids), -1)

"""What the corpus operators share: reading tables, written intermediate tables, bounded samples."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.session import shared_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def write_and_reread(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later jobs then start from stored rows: nothing is computed twice, values
    that a task numbered stay as they are, and a lost executor loses nothing.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` chosen by a hash of ``key``; all of them if there are fewer."""
    total = df.count()
    if total <= rows:
        return df
    share = int(rows / total * 1_000_000_000)
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000_000)) < share)


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


LONGEST_CACHED = 48  # letters; scripts without blanks make words as long as texts


class BoundedCache(dict):
    """A dict that computes missing values and starts afresh at ``limit`` entries.

    Values of long keys are computed each time, so what the cache holds is bounded in bytes too.
    """

    def __init__(self, compute, limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= LONGEST_CACHED:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value

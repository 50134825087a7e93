"""Surrogate keys: dense, deterministic integers without a single-task sort.

Rows are numbered in (group, bucket, order columns) order, where a group is
typically a batch (so later batches get larger ids) and the bucket is a hash
of the order columns that spreads one group over many tasks.  A per-(group,
bucket) count table -- groups x buckets rows, never data-sized -- gives each
bucket its starting offset; the rows themselves are numbered by a window
partitioned by (group, bucket), so no task ever sees a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def assign_ids(df: DataFrame, id_col: str, group_cols: Sequence[str], order_cols: Sequence[str],
               base: Column | int = 0, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``id_col`` = base + 1, 2, ... in (group, bucket, order) order.

    ``order_cols`` must identify a row within its group for the ids to be
    reproducible.  ``base`` is the last id already given (a literal or a
    column of one value, e.g. the previous maximum).
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order_cols]), F.lit(buckets)).cast("int")
    tagged = df.withColumn("_bucket", bucket)
    keys = group_cols + ["_bucket"]
    counts = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(keys)],
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    base_col = base if isinstance(base, Column) else F.lit(base)
    cond = [tagged[c].eqNullSafe(offsets[f"_k{i}"]) for i, c in enumerate(keys)]
    joined = tagged.join(F.broadcast(offsets), cond)
    return joined.select(
        *df.columns,
        (base_col + F.col("_offset") + F.row_number().over(within)).cast("bigint").alias(id_col))


def sequential_ids(df: DataFrame, id_col: str, base: Column | int = 0) -> DataFrame:
    """Add ``id_col`` = base + 1, 2, ... without shuffling the rows.

    For a DataFrame whose partitioning is reproducible (a file scan followed
    by narrow operators): rows are numbered by (task, position in task), with
    each task's offset taken from a per-task count table (one row per task).
    """
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    tagged = (tagged.withColumn("_task", F.shiftright(F.col("_mid"), 33))
              .withColumn("_row", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    counts = tagged.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    base_col = base if isinstance(base, Column) else F.lit(base)
    return (tagged.join(F.broadcast(offsets), "_task")
            .withColumn(id_col, (base_col + F.col("_offset") + F.col("_row") + 1).cast("bigint"))
            .select(*df.columns, id_col))

"""Ranking helpers: top-k overall and top-k / rank-1 within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as TakeOrderedAndProject: each task
    keeps its own k best, and only those reach the final merge)."""
    return df.orderBy(*order).limit(k)


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                  position: str = "position") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``position``.

    Spark plans a per-group limit (WindowGroupLimit) before the shuffle, so a
    large group sends at most k rows per task to the window.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def leaders_per_group(df: DataFrame, group: Sequence[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals their group's largest; ties are all kept."""
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")

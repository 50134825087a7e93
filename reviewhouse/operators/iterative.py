"""Helpers for iterative jobs: cut lineage on the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewhouse.session import shared_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and return it with a short plan.

    Reliable checkpoints survive a lost executor (the data is on shared
    storage, not on the executor that computed it).
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

"""Aggregates over all rows that lie below a row in two columns at once, without making pairs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def aggregate_below(points: DataFrame, asked: DataFrame, groups: list[str], measures: dict[str, Callable],
                    places: int) -> DataFrame:
    """Per distinct (groups, before, up_to) of ``asked``: its group's points with place < before and value <= up_to.

    ``points`` has the groups, an integer place from 0 to places - 1, a value, and the columns named in ``measures``
    with the function that merges each (sum, max or min).  A question without such points gets nulls, or no row.

    The places are covered by blocks of 1, 2, 4, ... neighbours.  A point lies in one block of each size, and the places
    before any other are a union of at most one block of each size.  Inside a block, one pass in order of value answers
    all questions.  Points of a block with the same value are merged first, so a pass takes at most one row for each
    value and question bound, however many rows a group has.
    """
    sizes = f"sequence(0, {max(places, 1).bit_length() - 1})"
    merge = lambda: [merged(name).alias(name) for name, merged in measures.items()]
    # only blocks at even positions are ever part of such a union
    blocks = (points.groupBy(*groups, "place", "value").agg(*merge())
              .withColumn("size", F.explode(F.expr(f"filter({sizes}, s -> shiftright(place, s) % 2 = 0)")))
              .withColumn("block", F.expr("shiftright(place, size)"))
              .groupBy(*groups, "size", "block", "value").agg(*merge()))
    parts = (asked.select(*groups, "before", "up_to").distinct()
             .withColumn("size", F.explode(F.expr(f"filter({sizes}, s -> shiftright(before, s) % 2 = 1)")))
             .withColumn("block", F.expr("shiftright(before, size) - 1")))
    bounds = parts.select(*groups, "size", "block", F.col("up_to").alias("value")).distinct()
    so_far = (Window.partitionBy(*groups, "size", "block").orderBy("value")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    answers = (blocks.withColumn("asked", F.lit(False))
               .unionByName(bounds.withColumn("asked", F.lit(True)), allowMissingColumns=True)
               .select(*groups, "size", "block", F.col("value").alias("up_to"), "asked",
                       *[merged(name).over(so_far).alias(name) for name, merged in measures.items()])
               .where("asked").drop("asked"))
    return parts.join(answers, [*groups, "size", "block", "up_to"]).groupBy(*groups, "before", "up_to").agg(*merge())

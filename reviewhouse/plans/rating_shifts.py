"""Days on which the level of a product's ratings shifted."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.plans.model import Warehouse

CUT_COST = 15.0  # what a further run of days must save in squared differences
EQUAL = 1e-6  # costs closer than this are equal
SHIFTS = ("asin string, shift_date date, reviews_before long, reviews_after long, avg_rating_before double, "
          "avg_rating_after double")


def cheapest_runs(n: np.ndarray, total: np.ndarray, squares: np.ndarray, cut_cost: float = CUT_COST) -> list[int]:
    """First days of the runs into which a series of days is divided most cheaply, then the number of days.

    Each day has its number of ratings, their sum and their sum of squares.  A run costs the squared differences from
    its mean, a cut ``cut_cost``.  Among equal divisions the fewest cuts win, then the earliest.

    Works from the last day back.  An end of the first run that is dearer than the best by more than a cut stays so for
    every earlier day, as longer runs only cost more, and is dropped for good.
    """
    days = len(n)
    n, total, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (n, total, squares))
    rest, cuts, following = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    rest[days], cuts[days] = -cut_cost, -1  # the last run ends without a cut
    ends = np.array([days])
    for day in range(days - 1, -1, -1):
        sums = total[ends] - total[day]
        run = squares[ends] - squares[day] - sums * sums / (n[ends] - n[day])
        cost = run + cut_cost + rest[ends]
        best = cost.min()
        equal = ends[cost < best + EQUAL]
        end = min(equal, key=lambda e: (cuts[e], e))
        rest[day], cuts[day], following[day] = cost[ends == end][0], cuts[end] + 1, end
        ends = np.append(ends[cost <= best + cut_cost + 2 * EQUAL], day)
    runs = [0]
    while runs[-1] < days:
        runs.append(int(following[runs[-1]]))
    return runs


def _shifts(series: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in series:
        rows = []
        for asin, days in zip(frame["asin"], frame["days"]):
            dates, n, total, squares = zip(*((d["day"], d["n"], d["total"], d["squares"]) for d in days))
            runs = cheapest_runs(np.array(n), np.array(total), np.array(squares))
            counts, sums = np.add.reduceat(n, runs[:-1]), np.add.reduceat(total, runs[:-1])
            rows += [(asin, dates[runs[i]], counts[i - 1], counts[i], sums[i - 1] / counts[i - 1], sums[i] / counts[i])
                     for i in range(1, len(counts))]
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in SHIFTS.split(", ")])


def shift_points(ratings: DataFrame) -> DataFrame:
    """Shifts in the level of the ratings (asin, reviewtime, rating) of each product; rows with a null don't count.

    Ratings are summed per day before they meet, so even the most reviewed product is one short series of days.
    """
    rating = F.col("rating").cast("double")
    daily = (ratings.where("asin IS NOT NULL AND reviewtime IS NOT NULL AND rating IS NOT NULL")
             .groupBy("asin", F.col("reviewtime").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(rating).alias("total"), F.sum(rating * rating).alias("squares")))
    series = (daily.groupBy("asin").agg(F.sort_array(F.collect_list(F.struct("day", "n", "total", "squares"))).alias("days"),
                                        (F.sum("squares") - F.sum("total") * F.sum("total") / F.sum("n")).alias("spread"))
              # no cut can save more than all differences of a product
              .where((F.size("days") > 1) & (F.col("spread") > CUT_COST - 1)).drop("spread"))
    return series.mapInPandas(_shifts, SHIFTS)


def rating_shift_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which the level of a product's ratings shifted, with the levels before and after."""
    return shift_points(Warehouse(spark, tables_dir).fact_rows)

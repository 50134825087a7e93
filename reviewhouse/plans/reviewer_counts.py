"""Exact numbers of reviewers for any set of categories and days.

Distinct counts of parts can't be added up.  So every reviewer gets a number, and
per category and day the numbers are kept as bitmaps.  Or-ing the bitmaps
of any categories and days counts their reviewers once each, without the facts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators.iterative import cut_lineage
from reviewhouse.operators.keys import assign_ids
from reviewhouse.plans.analytics import with_category
from reviewhouse.plans.model import Warehouse
from reviewhouse.session import shared_dir

NUMBERS = "reviewerid string, number long"
DAYS = "product_category string, day date, range long, reviewers binary, reviews long"


class ReviewerSummaries:
    """Reviewer numbers and daily bitmaps under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        spark.createDataFrame([], NUMBERS).write.mode("append").parquet(f"{folder}/numbers")

    def add(self, facts: DataFrame, batch_id: int) -> None:
        """Add a batch of facts (product_category, reviewtime, reviewerid); adding it again replaces it.

        Earlier facts aren't read.  Reviewers new in a batch get neighbouring numbers,
        so those who review only once fill few bitmaps.
        """
        facts = cut_lineage(facts.select("product_category", F.col("reviewtime").alias("day"), "reviewerid"))
        known = self.spark.read.schema(NUMBERS).parquet(f"{self.folder}/numbers")
        new = cut_lineage(facts.select("reviewerid").where("reviewerid IS NOT NULL").distinct().join(known, "reviewerid", "left_anti"))
        last = known.agg(F.max("number")).first()[0] or 0
        assign_ids(new, "number", [], ["reviewerid"], base=last).write.mode("append").parquet(f"{self.folder}/numbers")
        known = self.spark.read.schema(NUMBERS).parquet(f"{self.folder}/numbers")
        # repeated reviews of a reviewer on a day are counted first, so a busy one brings few rows to the join
        counted = facts.groupBy("product_category", "day", "reviewerid").agg(F.count(F.lit(1)).alias("reviews"))
        (counted.join(known, "reviewerid", "left")
         .groupBy("product_category", "day", F.bitmap_bucket_number("number").alias("range"))
         .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("reviewers"), F.sum("reviews").alias("reviews"))
         .write.mode("overwrite").parquet(f"{self.folder}/days/batch_id={batch_id}"))

    def days(self) -> DataFrame:
        return self.spark.read.schema(DAYS).parquet(f"{self.folder}/days")

    @staticmethod
    def count(days: DataFrame, *groups: str | Column) -> DataFrame:
        """reviews and reviewers of the given rows of ``days``, per ``groups`` or altogether."""
        names = days.select(*groups).columns if groups else []
        merged = days.groupBy(*groups, "range").agg(F.bitmap_or_agg("reviewers").alias("reviewers"), F.sum("reviews").alias("reviews"))
        present = F.when(F.col("range").isNotNull(), F.bitmap_count("reviewers")).otherwise(0)  # null: without reviewerid
        return merged.groupBy(*names).agg(F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
                                          F.coalesce(F.sum(present), F.lit(0)).alias("reviewers"))


def rollup(days: DataFrame) -> DataFrame:
    """Reviews and reviewers per day, month, year and overall, of each category and of all (null) together."""
    period = lambda name, start: F.struct(F.lit(name).alias("period"), start.cast("date").alias("period_start"))
    dated = [period(name, F.date_trunc(name, "day")) for name in ("day", "month", "year")]
    whole = period("all", F.lit(None))
    periods = F.when(F.col("day").isNull(), F.array(whole)).otherwise(F.array(whole, *dated))
    spread = (days.withColumn("p", F.explode(periods)).select(
        F.explode(F.array("product_category", F.lit(None))).alias("product_category"), "p.*", "range", "reviewers", "reviews"))
    return ReviewerSummaries.count(spread, "product_category", "period", "period_start")


def exact_reviewers_rollup(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Exact reviewer counts of all loaded reviews per category and period, from summaries written to ``folder``."""
    summaries = ReviewerSummaries(spark, folder or f"{shared_dir(spark)}/reviewers-{uuid.uuid4().hex}")
    summaries.add(with_category(Warehouse(spark, tables_dir)), 0)
    return rollup(summaries.days())

"""The warehouse as DataFrames derived from the landing feeds.

:class:`Warehouse` builds every table of the star -- raw records, staging,
the three dimensions, the fact and the rejects -- from the two feeds, for all
batches at once.  Each property is a lazy DataFrame; a query touches only the
ones it needs and Catalyst prunes the rest.  The scheduled load
(:mod:`reviewhouse.plans.load`) writes the same tables batch by batch.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.functions import load_date_of_path
from reviewhouse.operators import dimensions, facts, ingest, scd2, staging
from reviewhouse.operators.iterative import cut_lineage
from reviewhouse.operators.keys import assign_ids
from reviewhouse.sources import feeds


class Warehouse:
    """All tables of the warehouse, derived from the feeds under ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str,
                 product_lines: DataFrame | None = None, review_lines: DataFrame | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._product_lines = product_lines
        self._review_lines = review_lines

    # Landing ---------------------------------------------------------------
    @cached_property
    def product_lines(self) -> DataFrame:
        if self._product_lines is not None:
            return self._product_lines
        return feeds.read_feed(self.spark, self.tables_dir, "products")

    @cached_property
    def review_lines(self) -> DataFrame:
        if self._review_lines is not None:
            return self._review_lines
        return feeds.read_feed(self.spark, self.tables_dir, "reviews")

    def lines(self, feed: str) -> DataFrame:
        return self.product_lines if feed == "products" else self.review_lines

    # Ingest and staging ----------------------------------------------------
    @cached_property
    def product_records(self) -> DataFrame:
        return ingest.ingest_lines(self.product_lines)

    @cached_property
    def review_records(self) -> DataFrame:
        return ingest.ingest_lines(self.review_lines)

    def records(self, feed: str) -> DataFrame:
        return self.product_records if feed == "products" else self.review_records

    @cached_property
    def product_fields(self) -> DataFrame:
        return staging.product_fields(self.product_records)

    @cached_property
    def stage_products(self) -> DataFrame:
        """Staged products, materialised once on the shared checkpoint folder.

        Versions, both member dimensions and their id assignment all read
        them; without this each of those would parse the product feed again.
        """
        return cut_lineage(staging.stage_products(self.product_records))

    @cached_property
    def stage_reviews(self) -> DataFrame:
        return staging.stage_reviews(self.review_records)

    @cached_property
    def stage_reviews_with_text(self) -> DataFrame:
        """Staged reviews that also carry each record's JSON text (for rejects)."""
        return staging.stage_reviews(self.review_records, keep_record=True)

    # Dimensions ------------------------------------------------------------
    @cached_property
    def winners(self) -> DataFrame:
        return scd2.batch_winners(self.stage_products)

    @cached_property
    def dim_product(self) -> DataFrame:
        return scd2.version_history(self.winners)

    @cached_property
    def current_products(self) -> DataFrame:
        return self.dim_product.where(F.col("active_flag") == 1)

    @cached_property
    def dim_category(self) -> DataFrame:
        return dimensions.category_dimension(self.stage_products)

    @cached_property
    def dim_band(self) -> DataFrame:
        return dimensions.price_bucket_dimension(self.stage_products)

    # Fact and rejects ------------------------------------------------------
    @cached_property
    def resolved_reviews(self) -> DataFrame:
        return facts.resolve_reviews(self.stage_reviews_with_text, self.dim_product)

    @cached_property
    def fact_rows(self) -> DataFrame:
        """Fact rows without review_id: what every report reads."""
        return facts.fact_rows(self.resolved_reviews, self.dim_category, self.dim_band)

    @cached_property
    def fact(self) -> DataFrame:
        """The review fact with its surrogate review_id."""
        return assign_ids(self.fact_rows, "review_id", ["created_date"],
                          ["file_path", "line_no", "item"]).select(*facts.FACT_COLUMNS)

    @cached_property
    def rejects(self) -> DataFrame:
        """Rejected lines and records of both feeds, with their raw text."""
        return (facts.invalid_line_rejects(self.product_records, "products")
                .unionByName(facts.invalid_line_rejects(self.review_records, "reviews"))
                .unionByName(facts.product_rejects(self.product_fields))
                .unionByName(facts.review_rejects(self.resolved_reviews)))

    # Load dates ------------------------------------------------------------
    @cached_property
    def load_dates(self) -> DataFrame:
        """Distinct load dates of both feeds (one row per batch)."""
        raw = [self._product_lines, self._review_lines]
        raw = [df if df is not None else feeds.read_feed(self.spark, self.tables_dir, feed)
               for df, feed in zip(raw, ("products", "reviews"))]
        paths = raw[0].select("file_path").unionByName(raw[1].select("file_path")).distinct()
        return paths.select(load_date_of_path(F.col("file_path")).alias("load_date")).distinct()

    @cached_property
    def latest_load_date(self) -> DataFrame:
        """One row: the greatest load date in the feeds."""
        return self.load_dates.agg(F.max("load_date").alias("latest_load_date"))

    def latest_slice(self, df: DataFrame, date_col: str = "created_date") -> DataFrame:
        """Rows of ``df`` whose ``date_col`` is the latest load date (an equi-join on one row)."""
        latest = F.broadcast(self.latest_load_date)
        return df.join(latest, df[date_col] == latest["latest_load_date"]).drop("latest_load_date")

    @cached_property
    def latest_facts(self) -> DataFrame:
        """Fact rows of the latest load date.

        Only that batch's review lines are read and parsed: their range of paths is found first, from the path columns
        alone, and reaches the scan, so a report reads one batch of reviews however long the history is.
        Products still come from every batch, since versions need the history.
        """
        day = load_date_of_path(F.col("file_path"))
        own, others = (df.select(day.alias("day"), path.alias("path")) for df, path in
                       ((self.review_lines, F.col("file_path")), (self.product_lines, F.lit(None).cast("string"))))
        latest = (own.unionByName(others).where("day IS NOT NULL").groupBy("day")
                  .agg(F.min("path").alias("low"), F.max("path").alias("high")).orderBy(F.desc("day")).first())
        date, low, high = latest or (None, None, None)
        batch = self.review_lines.where(F.col("file_path").between(low or "", high or "") & (day == F.lit(date)))
        staged = staging.stage_reviews(ingest.ingest_lines(batch))
        resolved = facts.resolve_reviews(staged, self.dim_product)
        return facts.fact_rows(resolved, self.dim_category, self.dim_band)

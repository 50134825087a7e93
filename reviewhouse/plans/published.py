"""The four reports over the published warehouse tables, as analysts read them after a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewhouse.plans import reports
from reviewhouse.plans.operations import run_full_load
from reviewhouse.sources.tables import WarehouseStore


class PublishedWarehouse:
    """What the reports read, taken from the last published batch of a store; no feed line is read."""

    def __init__(self, store: WarehouseStore):
        latest = store.published_batches().agg(F.max("batch_id")).first()[0]
        self.current_products = store.snapshot("dim_product", latest).where(F.col("active_flag") == 1)
        self.dim_category = store.snapshot("dim_prod_category", latest)
        self.dim_band = store.snapshot("dim_price_bucket", latest)
        self.latest_facts = store.read("fact_product_reviews").where(F.col("batch_id") == F.lit(latest))


def reports_of(wh: PublishedWarehouse) -> DataFrame:
    """The rows of all four reports, numbered in each report's order (price bands have none).

    Also opens the views on active products, categories, price bands and the latest facts.
    """
    reports.register_views(wh)
    found = {
        "brand_preference": reports.brand_preference_of(wh),
        "top_brand_per_category": reports.top_brand_per_category_of(wh),
        "top_categories": reports.top_categories_of(wh),
        "reviews_by_price_bucket": reports.reviews_by_price_bucket_of(wh).withColumnRenamed(
            "total_products_reviewed", "total_reviews"),
    }
    columns = {"product_category": "string", "product_brand": "string", "price_bucket": "string", "total_reviews": "bigint",
               "highest_rated_reviews": "bigint", "lowest_rated_reviews": "bigint", "preference_ratio": "double"}
    aligned = [df.select(F.lit(name).alias("report"),
                         *[(F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()])
               for name, df in found.items()]
    # Columns that a report lacks are NULL in all its rows, so one order serves every report.
    in_order = Window.partitionBy("report").orderBy(
        F.col("total_reviews").desc(), *[F.col(c).asc_nulls_first() for c in ("preference_ratio", "product_category", "product_brand")])
    position = F.when(F.col("report") != "reviews_by_price_bucket", F.row_number().over(in_order))
    return reduce(DataFrame.unionByName, aligned).select("report", position.cast("int").alias("position"), *columns)


def warehouse_reports(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load both feeds into a warehouse, then run the four reports on its published tables."""
    return reports_of(PublishedWarehouse(run_full_load(spark, tables_dir, warehouse_dir)))

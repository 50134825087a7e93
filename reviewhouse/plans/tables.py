"""Queries that return the warehouse tables themselves, derived from the feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.functions import differs
from reviewhouse.operators import ingest
from reviewhouse.operators.facts import REJECT_COLUMNS
from reviewhouse.plans.model import Warehouse
from reviewhouse.sources import feeds
from reviewhouse import schemas


def ingest_product_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product-feed record (and every invalid line) with its lineage and status."""
    return ingest.ingest_summary(Warehouse(spark, tables_dir).product_records)


def ingest_review_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review-feed record (and every invalid line) with its lineage and status."""
    return ingest.ingest_summary(Warehouse(spark, tables_dir).review_records)


def stage_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed product staging rows of every batch."""
    return Warehouse(spark, tables_dir).stage_products


def stage_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed review staging rows of every batch."""
    return Warehouse(spark, tables_dir).stage_reviews


def product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type-2 product dimension after every batch."""
    return Warehouse(spark, tables_dir).dim_product


def category_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One keyed row per primary category (NULL included)."""
    return Warehouse(spark, tables_dir).dim_category


def price_bucket_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One keyed row per price band that occurs among staged prices."""
    return Warehouse(spark, tables_dir).dim_band


def review_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review fact of every batch."""
    return Warehouse(spark, tables_dir).fact


def load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line or record kept out of the warehouse, with its reason."""
    return Warehouse(spark, tables_dir).rejects.select(*REJECT_COLUMNS)


def latest_load_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows of the latest load date, as the reports read them."""
    wh = Warehouse(spark, tables_dir)
    return wh.latest_facts.select("file_path", "line_no", "item", "asin", "rating", "helpful",
                                  "reviewtime", "created_date")


def current_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The active version of every product."""
    return Warehouse(spark, tables_dir).current_products.select(
        "product_id", "asin", "title", "price", "url", "brand", "category", "record_start_date")


def product_as_of_day(wh: Warehouse, day: dt.date) -> DataFrame:
    """Each asin's version valid on ``day`` (start on or before it, end after it or open)."""
    d = F.lit(day).cast("date")
    valid = wh.dim_product.where((F.col("record_start_date") <= d)
                                 & (F.col("record_end_date").isNull() | (F.col("record_end_date") > d)))
    return valid.select("asin", "product_id", "title", "price", "url", "brand", "category",
                        "record_start_date")


def product_as_of(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2014, 4, 15)) -> DataFrame:
    """The product dimension as it stood on a given day."""
    return product_as_of_day(Warehouse(spark, tables_dir), day)


def product_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tracked change: asins whose price or image URL changed, with old and new values."""
    dim = Warehouse(spark, tables_dir).dim_product
    old = dim.where(F.col("record_end_date").isNotNull()).select(
        "asin", F.col("record_end_date").alias("load_date"),
        F.col("price").alias("old_price"), F.col("url").alias("old_url"))
    new = dim.select("asin", F.col("record_start_date").alias("load_date"),
                     F.col("price").alias("new_price"), F.col("url").alias("new_url"))
    joined = old.join(new, ["asin", "load_date"])
    return joined.select(
        "asin", "load_date", "old_price", "new_price", "old_url", "new_url",
        differs(F.col("old_price"), F.col("new_price")).alias("price_changed"),
        differs(F.col("old_url"), F.col("new_url")).alias("url_changed"))


def create_warehouse_tables(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Create the empty typed tables of the warehouse and list their columns.

    The tables are written under ``warehouse_dir`` (by default a new folder in
    the session's shared folder) and read back, so the listing shows what a
    reader of the stored tables sees.  The landing tables' columns are listed
    too, read from their files under ``tables_dir``.
    """
    from reviewhouse.sources.tables import WarehouseStore
    store = WarehouseStore.create(spark, warehouse_dir)
    store.create_tables()
    rows = []
    for name in schemas.TABLES:
        schema = store.read(name).schema
        rows += [(name, "warehouse", i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    for name in ("product_feed", "review_feed", "file_ledger", "run_log"):
        schema = feeds.read_table(spark, tables_dir, name).schema
        rows += [(name, "landing", i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(
        rows, "table_name string, layer string, position int, column_name string, data_type string")

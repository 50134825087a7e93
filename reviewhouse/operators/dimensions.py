"""Category and price-band dimensions: one keyed row per member seen in staging.

Ids are stable: a member keeps its id forever and members first seen in a
later batch get larger ids.  NULL is one member of the category dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions import band_bounds, price_band, primary_category
from reviewhouse.operators.keys import assign_ids


def _members(staged_products: DataFrame, member, name: str) -> DataFrame:
    """Distinct members with the load date each was first seen (partial aggregation)."""
    return (staged_products.select("load_date", member.alias(name))
            .groupBy(name).agg(F.min("load_date").alias("first_seen")))


def category_dimension(staged_products: DataFrame) -> DataFrame:
    """category_id, category over all batches of staged products (records without asin included)."""
    members = _members(staged_products, primary_category(F.col("categories")), "category")
    return assign_ids(members, "category_id", ["first_seen"], ["category"]).select("category_id", "category")


def _with_bounds(bands: DataFrame) -> DataFrame:
    lo, hi = band_bounds(F.col("price_bucket_name"))
    return bands.select("price_bucket_id", "price_bucket_name", lo.alias("min_price"), hi.alias("max_price"))


def price_bucket_dimension(staged_products: DataFrame) -> DataFrame:
    """price_bucket_id, price_bucket_name, min_price, max_price for bands that occur."""
    members = _members(staged_products, price_band(F.col("price")), "price_bucket_name")
    return _with_bounds(assign_ids(members, "price_bucket_id", ["first_seen"], ["price_bucket_name"]))


def add_categories(dimension: DataFrame, staged_batch: DataFrame, load_date, last_id: int) -> DataFrame:
    """The category dimension after one batch (``last_id`` = largest id so far)."""
    members = staged_batch.select(primary_category(F.col("categories")).alias("category")).distinct()
    fresh = members.join(dimension, members["category"].eqNullSafe(dimension["category"]), "left_anti")
    fresh = fresh.withColumn("first_seen", F.lit(load_date).cast("date"))
    numbered = assign_ids(fresh, "category_id", ["first_seen"], ["category"], base=last_id)
    return dimension.select("category_id", "category").unionByName(numbered.select("category_id", "category"))


def add_price_buckets(dimension: DataFrame, staged_batch: DataFrame, load_date, last_id: int) -> DataFrame:
    """The price-band dimension after one batch (``last_id`` = largest id so far)."""
    members = staged_batch.select(price_band(F.col("price")).alias("price_bucket_name")).distinct()
    fresh = members.join(dimension, "price_bucket_name", "left_anti")
    fresh = fresh.withColumn("first_seen", F.lit(load_date).cast("date"))
    numbered = assign_ids(fresh, "price_bucket_id", ["first_seen"], ["price_bucket_name"], base=last_id)
    cols = ["price_bucket_id", "price_bucket_name", "min_price", "max_price"]
    return dimension.select(*cols).unionByName(_with_bounds(numbered).select(*cols))

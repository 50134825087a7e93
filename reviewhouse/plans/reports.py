"""The four warehouse reports, and brand preference over the whole history.

The reports read the fact rows of the latest load date.  Brand reports join
the active product versions (facts of closed versions drop out); the category
and price-band reports join their dimension only, so those facts still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.functions import preference_ratio
from reviewhouse.operators.ranking import leaders_per_group, top_k
from reviewhouse.plans.model import Warehouse

VIEW_NAMES = {"product": "vw_product", "category": "vw_prod_category",
              "band": "vw_price_bucket", "fact": "vw_fct_product_review"}


def register_views(wh: Warehouse) -> None:
    """Expose active products, categories, price bands and the latest facts to SQL."""
    wh.current_products.createOrReplaceTempView(VIEW_NAMES["product"])
    wh.dim_category.createOrReplaceTempView(VIEW_NAMES["category"])
    wh.dim_band.createOrReplaceTempView(VIEW_NAMES["band"])
    wh.latest_facts.createOrReplaceTempView(VIEW_NAMES["fact"])


def _brand_counts(facts: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    joined = (facts.select("product_id", "category_id", "rating")
              .join(products.select("product_id", "brand"), "product_id")
              .join(categories, "category_id"))
    return joined.groupBy(F.col("category").alias("product_category"),
                          F.col("brand").alias("product_brand")).agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_if(F.col("rating") == 5).alias("highest_rated_reviews"),
        F.count_if(F.col("rating") == 1).alias("lowest_rated_reviews"))


def _preference(counts: DataFrame, k: int) -> DataFrame:
    ranked = counts.withColumn("preference_ratio", preference_ratio(
        F.col("highest_rated_reviews"), F.col("lowest_rated_reviews")))
    return top_k(ranked, [F.col("total_reviews").desc(), F.col("preference_ratio").asc_nulls_first(),
                          F.col("product_category").asc_nulls_first(),
                          F.col("product_brand").asc_nulls_first()], k)


def brand_preference_of(wh: Warehouse, k: int = 10) -> DataFrame:
    register_views(wh)
    return _preference(_brand_counts(wh.latest_facts, wh.current_products, wh.dim_category), k)


def brand_preference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most-reviewed (category, brand) pairs of the latest load with their
    five-star and one-star counts and the ratio between them."""
    return brand_preference_of(Warehouse(spark, tables_dir))


def top_brand_per_category_of(wh: Warehouse, k: int = 10) -> DataFrame:
    counts = _brand_counts(wh.latest_facts, wh.current_products, wh.dim_category)
    leaders = leaders_per_group(counts, ["product_category"], "total_reviews")
    return top_k(leaders.select("product_category", "product_brand", "total_reviews"),
                 [F.col("total_reviews").desc(), F.col("product_category").asc_nulls_first(),
                  F.col("product_brand").asc_nulls_first()], k)


def top_brand_per_category(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most-reviewed brand of each category in the latest load (ties kept), ten largest."""
    return top_brand_per_category_of(Warehouse(spark, tables_dir), k)


def top_categories_of(wh: Warehouse, k: int = 10) -> DataFrame:
    counts = (wh.latest_facts.select("category_id").join(wh.dim_category, "category_id")
              .groupBy(F.col("category").alias("product_category"))
              .agg(F.count(F.lit(1)).alias("total_reviews")))
    return top_k(counts, [F.col("total_reviews").desc(), F.col("product_category").asc_nulls_first()], k)


def top_categories(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ten most-reviewed product categories in the latest load."""
    return top_categories_of(Warehouse(spark, tables_dir), k)


def reviews_by_price_bucket_of(wh: Warehouse) -> DataFrame:
    bands = F.broadcast(wh.dim_band.select("price_bucket_id", "price_bucket_name"))
    return (wh.latest_facts.select("price_bucket_id").join(bands, "price_bucket_id")
            .groupBy(F.col("price_bucket_name").alias("price_bucket"))
            .agg(F.count(F.lit(1)).alias("total_products_reviewed")))


def reviews_by_price_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per price band in the latest load (a review count, not distinct products)."""
    return reviews_by_price_bucket_of(Warehouse(spark, tables_dir))


def brand_preference_history(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Brand preference over every load, each review judged with the version it was loaded against."""
    wh = Warehouse(spark, tables_dir)
    return _preference(_brand_counts(wh.fact_rows, wh.dim_product, wh.dim_category), k)

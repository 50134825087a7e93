"""Review analytics over the whole fact history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewhouse.operators.ranking import top_k, top_per_group
from reviewhouse.plans.model import Warehouse


def with_category(wh: Warehouse, facts: DataFrame | None = None) -> DataFrame:
    facts = wh.fact_rows if facts is None else facts
    return facts.join(wh.dim_category, "category_id").withColumnRenamed("category", "product_category")


def category_review_trend_of(wh: Warehouse) -> DataFrame:
    return (with_category(wh).groupBy("product_category", F.col("created_date").alias("load_date"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg(F.col("rating").cast("double")).alias("avg_rating")))


def category_review_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and mean rating per category and load date."""
    return category_review_trend_of(Warehouse(spark, tables_dir))


def review_length_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review-text length per star rating (characters are code points)."""
    facts = Warehouse(spark, tables_dir).fact_rows
    chars = F.char_length("reviewtext")
    return facts.groupBy("rating").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("reviewtext").alias("with_text"),
        F.avg(chars).cast("double").alias("avg_chars"), F.max(chars).cast("int").alias("max_chars"))


def most_helpful_reviews(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The three most helpful reviews of each category."""
    wh = Warehouse(spark, tables_dir)
    rated = with_category(wh, wh.fact_rows.where(F.col("helpful_ratio").isNotNull()))
    top = top_per_group(rated, ["product_category"],
                        [F.col("helpful_ratio").desc(), F.col("file_path").asc(), F.col("line_no").asc(),
                         F.col("item").asc()], k)
    return top.select("product_category", F.col("position").cast("int"), "file_path", "line_no", "item",
                      "asin", "helpful_ratio", "summary")


def rating_distribution_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each star rating within each category."""
    counts = (with_category(Warehouse(spark, tables_dir)).groupBy("product_category", "rating")
              .agg(F.count(F.lit(1)).alias("reviews")))
    total = F.sum("reviews").over(Window.partitionBy("product_category"))
    return counts.withColumn("share", (F.col("reviews") / total).cast("double"))


def average_rating_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rating and review count per brand, each review with its own product version."""
    wh = Warehouse(spark, tables_dir)
    joined = wh.fact_rows.select("product_id", "rating").join(
        wh.dim_product.select("product_id", "brand"), "product_id")
    return joined.groupBy("brand").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated_reviews"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"))


def review_volume_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly review volume and distinct reviewers by review date.

    Distinct reviewers are counted exactly: rows are first reduced to distinct
    (month, reviewer) pairs, which aggregates map-side, then counted per month.
    """
    facts = Warehouse(spark, tables_dir).fact_rows
    month = F.trunc("reviewtime", "month").alias("review_month")
    volume = facts.groupBy(month).agg(F.count(F.lit(1)).alias("reviews"))
    reviewers = (facts.where(F.col("reviewerid").isNotNull())
                 .select(F.trunc("reviewtime", "month").alias("review_month"), "reviewerid").distinct()
                 .groupBy("review_month").agg(F.count(F.lit(1)).alias("reviewers")))
    return (volume.join(reviewers, volume["review_month"].eqNullSafe(reviewers["review_month"]), "left")
            .select(volume["review_month"], "reviews",
                    F.coalesce(F.col("reviewers"), F.lit(0)).cast("bigint").alias("reviewers")))


def helpfulness_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How helpful readers found the reviews of each star rating."""
    facts = Warehouse(spark, tables_dir).fact_rows.where(F.col("helpful_ratio").isNotNull())
    return facts.groupBy("rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.col("helpful_ratio").cast("double")).alias("mean_helpful_ratio"),
        (F.count_if(F.col("helpful") >= 1) / F.count(F.lit(1))).cast("double").alias("helpful_share"))


def product_review_counts(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The twenty most-reviewed products over all loads."""
    facts = Warehouse(spark, tables_dir).fact_rows
    counts = facts.groupBy("asin").agg(F.count(F.lit(1)).alias("reviews"),
                                       F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    return top_k(counts, [F.col("reviews").desc(), F.col("asin").asc()], k)


def reviewer_activity(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The hundred most active reviewers with their product spread and date range."""
    facts = Warehouse(spark, tables_dir).fact_rows.where(F.col("reviewerid").isNotNull())
    # Distinct products via distinct (reviewer, asin) pairs: map-side reduced, no per-group sets.
    per_pair = facts.groupBy("reviewerid", "asin").agg(
        F.count(F.lit(1)).alias("n"), F.min("reviewtime").alias("first_review"),
        F.max("reviewtime").alias("last_review"))
    per_reviewer = per_pair.groupBy("reviewerid").agg(
        F.sum("n").alias("reviews"), F.count(F.lit(1)).alias("products"),
        F.min("first_review").alias("first_review"), F.max("last_review").alias("last_review"))
    return top_k(per_reviewer.select("reviewerid", F.col("reviews").cast("bigint"), "products",
                                     "first_review", "last_review"),
                 [F.col("reviews").desc(), F.col("reviewerid").asc()], k)


def reviewer_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewer ids that appear under more than one name (NULL counts as a name)."""
    staged = Warehouse(spark, tables_dir).stage_reviews.where(F.col("reviewerid").isNotNull())
    per_name = staged.groupBy("reviewerid", "reviewername").agg(F.count(F.lit(1)).alias("n"))
    return (per_name.groupBy("reviewerid").agg(F.count(F.lit(1)).alias("names"),
                                               F.sum("n").cast("bigint").alias("reviews"))
            .where(F.col("names") >= 2))


def review_fact_by_reviewer_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded reviews and distinct products per reviewer and review day."""
    facts = Warehouse(spark, tables_dir).fact_rows.where(
        F.col("reviewerid").isNotNull() & F.col("reviewtime").isNotNull())
    return facts.groupBy("reviewerid", F.col("reviewtime").alias("review_day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.countDistinct("asin").alias("products"))


def reviewer_day_bursts(spark: SparkSession, tables_dir: str, min_reviews: int = 3) -> DataFrame:
    """Reviewers who posted at least ``min_reviews`` loaded reviews on one review day.

    Many reviews from one account on one day is a common sign of paid or
    automated reviews.  One row per (reviewerid, review_day): reviews, distinct
    products, and the mean rating of that day's reviews.  Rows are reduced to
    (reviewer, day, product) counts map-side before the shuffle.
    """
    facts = Warehouse(spark, tables_dir).fact_rows.where(
        F.col("reviewerid").isNotNull() & F.col("reviewtime").isNotNull())
    per_product = facts.groupBy("reviewerid", F.col("reviewtime").alias("review_day"), "asin").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("double")).alias("rating_sum"),
        F.count("rating").alias("rated"))
    per_day = per_product.groupBy("reviewerid", "review_day").agg(
        F.sum("n").cast("bigint").alias("reviews"), F.count(F.lit(1)).alias("products"),
        F.when(F.sum("rated") > 0, F.sum("rating_sum") / F.sum("rated")).alias("avg_rating"))
    return per_day.where(F.col("reviews") >= min_reviews)

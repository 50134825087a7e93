"""What reviews say about products: category trees, price changes, complaints, shared reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewhouse.functions import differs
from reviewhouse.operators.iterative import cut_lineage
from reviewhouse.operators.ranking import top_per_group
from reviewhouse.operators.scd2 import RECORD_ORDER
from reviewhouse.plans.model import Warehouse


def _review_totals(facts: DataFrame, key: str) -> DataFrame:
    """Reviews, rated reviews and their summed rating per ``key``."""
    return facts.groupBy(key).agg(F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"),
                                  F.sum(F.col("rating").cast("decimal(20,2)")).alias("stars"))


def _mean(stars: str, rated: str):
    return F.when(F.col(rated) > 0, F.col(stars).cast("double") / F.col(rated))


def category_tree_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products, reviews and mean rating for every node of the category tree.

    The warehouse keeps only the first name of a product's first path.  Here
    every leading part of every path of its latest record is a node, and a product
    counts once per node, whichever of its paths lead through it.
    """
    wh = Warehouse(spark, tables_dir)
    latest = F.struct("load_date", *RECORD_ORDER)
    products = (wh.stage_products.where(F.col("asin").isNotNull())
                .groupBy("asin").agg(F.max_by(F.struct("categories"), latest).alias("w")))
    paths = products.select("asin", F.explode("w.categories").alias("names")).where(F.size("names") > 0)
    nodes = (paths.select("asin", "names", F.explode(F.sequence(F.lit(1), F.size("names"))).alias("depth"))
             .select("asin", F.slice("names", 1, F.col("depth")).alias("path")).distinct())
    return (nodes.join(_review_totals(wh.fact_rows, "asin"), "asin", "left")
            .groupBy("path").agg(F.count(F.lit(1)).alias("products"),
                                 F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
                                 F.sum("stars").alias("stars"), F.sum("rated").alias("rated"))
            .select("path", F.size("path").alias("depth"), "products", "reviews", _mean("stars", "rated").alias("avg_rating")))


def price_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and mean rating of each product before and after every price change.

    Versions that follow each other with the same price (a new image URL alone
    opens one) form one price period; each period is set beside the one before it.
    """
    wh = Warehouse(spark, tables_dir)
    by_start = Window.partitionBy("asin").orderBy("record_start_date")
    new_price = F.lag("record_start_date").over(by_start).isNull() | differs(F.lag("price").over(by_start), F.col("price"))
    versions = (wh.dim_product.select("product_id", "asin", "record_start_date", "price", new_price.cast("int").alias("new"))
                .withColumn("period", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0))))
    periods = (versions.join(_review_totals(wh.fact_rows, "product_id"), "product_id", "left")
               .groupBy("asin", "period", "price")
               .agg(F.min("record_start_date").alias("load_date"),
                    F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("reviews_after"),
                    F.sum("stars").alias("stars"), F.sum("rated").alias("rated"))
               .withColumn("avg_rating_after", _mean("stars", "rated")))
    before = lambda column: F.lag(column).over(Window.partitionBy("asin").orderBy("period"))
    return (periods.select("asin", "load_date", "period", before("price").alias("previous_price"), "price",
                           before("reviews_after").alias("reviews_before"), "reviews_after",
                           before("avg_rating_after").alias("avg_rating_before"), "avg_rating_after")
            .where("period > 1").drop("period"))


def complaint_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Per category, the words whose share of one-star reviews most exceeds that of five-star reviews.

    A word is a run of letters in the lower-cased text and counts once per review.
    Shares are compared as exact decimals, so equal ones tie and go by word.
    """
    wh = Warehouse(spark, tables_dir)
    reviews = (wh.fact_rows.where(F.col("rating").isin(1, 5) & F.col("reviewtext").isNotNull())
               .join(wh.dim_category, "category_id")
               .select(F.col("category").alias("product_category"), "reviewtext",
                       (F.col("rating") == 1).cast("long").alias("one"), (F.col("rating") == 5).cast("long").alias("five")))
    totals = reviews.groupBy("product_category").agg(F.sum("one").alias("ones"), F.sum("five").alias("fives"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("reviewtext"), F.lit(r"\p{L}+"), F.lit(0)))
    counts = (reviews.select("product_category", "one", "five", F.explode(words).alias("word"))
              .groupBy("product_category", "word")
              .agg(F.sum("one").alias("one_star_reviews"), F.sum("five").alias("five_star_reviews")))
    exact = lambda column: F.col(column).cast("decimal(18,0)")
    excess = ((exact("one_star_reviews") * exact("fives") - exact("five_star_reviews") * exact("ones"))
              / (exact("ones") * exact("fives")))
    compared = (counts.join(totals.where("ones > 0 and fives > 0"), "product_category")
                .withColumn("excess", F.round(excess, 6)).where("excess > 0"))
    top = top_per_group(compared, ["product_category"], [F.col("excess").desc(), F.col("word").asc()], k)
    return top.select("product_category", F.col("position").cast("int"), "word", "one_star_reviews", "five_star_reviews",
                      F.col("excess").cast("double"))


def co_reviewed_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every product the ten others that share the largest part of their reviewers with it.

    Products meet through their common reviewers, each pair in one direction
    only, and are counted before the shuffle; both directions are ranked afterwards.
    """
    facts = Warehouse(spark, tables_dir).fact_rows.where(F.col("reviewerid").isNotNull())
    reviewed = cut_lineage(facts.select("reviewerid", "asin").distinct())  # read four times below
    sizes = reviewed.groupBy("asin").agg(F.count(F.lit(1)).alias("reviewers"))
    shared = (reviewed.withColumnRenamed("asin", "a").join(reviewed.withColumnRenamed("asin", "b"), "reviewerid")
              .where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_reviewers"))
              .join(sizes.select(F.col("asin").alias("a"), F.col("reviewers").alias("a_reviewers")), "a")
              .join(sizes.select(F.col("asin").alias("b"), F.col("reviewers").alias("b_reviewers")), "b"))
    similarity = F.col("shared_reviewers") / (F.col("a_reviewers") + F.col("b_reviewers") - F.col("shared_reviewers"))
    way = lambda one, other: F.struct(F.col(one).alias("asin"), F.col(other).alias("other_asin"))
    both = (shared.withColumn("similarity", similarity)
            .select(F.explode(F.array(way("a", "b"), way("b", "a"))).alias("p"), "shared_reviewers", "similarity")
            .select("p.*", "shared_reviewers", "similarity"))
    top = top_per_group(both, ["asin"], [F.col("similarity").desc(), F.col("shared_reviewers").desc(),
                                         F.col("other_asin").asc()], k)
    return top.select("asin", F.col("position").cast("int"), "other_asin", "shared_reviewers", "similarity")

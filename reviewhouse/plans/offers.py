"""How products compare with their rivals: offers at about the same price, and each category's best buys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators.dominance import aggregate_below
from reviewhouse.operators.iterative import cut_lineage
from reviewhouse.plans.model import Warehouse

OFFER = ["category", "cents", "first_day", "end_day"]


def count_rivals(versions: DataFrame) -> DataFrame:
    """Rivals of every product version (asin, category, price, record_start_date, record_end_date).

    A rival is another product's version of the same category whose price differs by at most a tenth.  Versions of one
    product must not overlap in time.  Those without price or category are left out.

    A version's rivals over time are those that began before it ended, less those that had ended when it began.  So each
    figure is a difference of counts of rows below a day and a price, and no version meets another.
    """
    versions = cut_lineage(versions.where("price IS NOT NULL AND category IS NOT NULL")
                           .select("asin", "category", "price", "record_start_date", "record_end_date"))
    first, last = versions.agg(F.min("record_start_date"), F.max(F.greatest("record_start_date", "record_end_date"))).first()
    days = (last - first).days + 1 if first else 1
    day = lambda name: F.datediff(name, F.lit(first).cast("date"))
    versions = versions.select("*", (F.col("price") * 100).cast("int").alias("cents"), day("record_start_date").alias("first_day"),
                               F.coalesce(day("record_end_date"), F.lit(days)).alias("end_day"))
    offers = versions.groupBy(*OFFER).agg(F.count(F.lit(1)).alias("n"))
    event = lambda place, started, ended: F.struct(F.col(place).alias("place"), started.alias("started"), ended.alias("ended"))
    points = (offers.select("category", F.col("cents").alias("value"), F.explode(F.array(
        event("first_day", F.col("n"), F.lit(0).cast("long")), event("end_day", F.lit(0).cast("long"), F.col("n")))).alias("e"))
        .select("category", "value", "e.*").where(F.col("place") < days))

    reach = F.floor(F.abs("cents") / 10).cast("int")
    below, at_most = F.col("cents") - reach - 1, F.col("cents") + reach

    def term(before, up_to, present=0, cheaper=0, started=0, ended=0):
        """One count and the signs with which it enters the figures."""
        signs = {"present": present, "cheaper": cheaper, "started_in_time": started, "ended_before": ended}
        return F.struct(before.alias("before"), up_to.alias("up_to"), *[F.lit(s).alias(name) for name, s in signs.items()])

    begun = F.col("first_day") + 1
    terms = cut_lineage(offers.select(*OFFER, F.explode(F.array(
        term(begun, at_most, present=1, ended=1), term(begun, below, present=-1, cheaper=-1, ended=-1),
        term(begun, F.col("cents") - 1, cheaper=1),
        term(F.col("end_day"), at_most, started=1), term(F.col("end_day"), below, started=-1))).alias("t")).select(*OFFER, "t.*"))
    counts = aggregate_below(points, terms, ["category"], {"started": F.sum, "ended": F.sum}, days)
    started, ended = F.coalesce("started", F.lit(0)), F.coalesce("ended", F.lit(0))
    figures = terms.join(counts, ["category", "before", "up_to"], "left").groupBy(*OFFER).agg(
        # a version counts itself once where its own price is in reach
        (F.sum(F.col("present") * (started - ended)) - 1).alias("rivals_at_start"),
        F.sum(F.col("cheaper") * (started - ended)).alias("cheaper_at_start"),
        (F.sum(F.col("started_in_time") * started - F.col("ended_before") * ended) - 1).alias("rivals_over_time"))
    return versions.join(figures, OFFER).select("asin", "record_start_date", "category", "price", "rivals_at_start",
                                                "cheaper_at_start", "rivals_over_time")


def competing_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every price a product has had, how many rivals of its category were on offer at about that price."""
    return count_rivals(Warehouse(spark, tables_dir).dim_product)


def unbeaten(products: DataFrame) -> DataFrame:
    """Products (category, asin, price, rating_sum, reviews) that none of their category beats.

    One beats another if it is no worse in price, mean rating and reviews, and better in one of them.  Of all products
    that cost no more and have no fewer reviews, take the greatest by mean, then reviews, then lower price: a product is
    unbeaten exactly if that one is its equal.
    """
    # 23 decimals tell any two means of up to ten billion ratings apart
    mean = F.col("rating_sum").cast("decimal(14,2)") / F.col("reviews").cast("decimal(20,0)")
    products = cut_lineage(products.withColumn("mean", mean).withColumn("cents", (F.col("price") * 100).cast("int")))
    most = products.agg(F.max("reviews")).first()[0] or 0
    merit = F.struct("mean", "reviews", (-F.col("cents")).alias("cheapness"))
    products = products.withColumn("merit", merit).withColumn("before", F.lit(most + 1) - F.col("reviews"))
    points = products.select("category", (F.col("before") - 1).alias("place"), F.col("cents").alias("value"), F.col("merit").alias("best"))
    asked = products.select("category", "before", F.col("cents").alias("up_to"))
    best = aggregate_below(points, asked, ["category"], {"best": F.max}, most + 1).withColumnRenamed("up_to", "cents")
    return products.join(best, ["category", "before", "cents"]).where("merit = best")


def product_skyline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's best buys: current products that no other beats in price, mean rating and number of reviews."""
    wh = Warehouse(spark, tables_dir)
    rated = (wh.fact_rows.where("rating IS NOT NULL").groupBy("asin")
             .agg(F.sum("rating").alias("rating_sum"), F.count("rating").alias("reviews")))
    current = wh.current_products.where("price IS NOT NULL AND category IS NOT NULL").select("category", "asin", "price")
    return unbeaten(current.join(rated, "asin")).select(
        F.col("category").alias("product_category"), "asin", "price", F.col("mean").cast("double").alias("avg_rating"), "reviews")

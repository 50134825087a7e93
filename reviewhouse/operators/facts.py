"""Review fact: resolve staged reviews against the star's dimensions.

A review of batch d belongs to the version of its asin that was active after
batch d's products loaded: ``record_start_date <= d`` and
``record_end_date`` NULL or after d.  Reviews are tested in order and the
first failing test names the reject reason:

* ``no_product``  -- no such version (unknown asin, or first sent later);
* ``no_category`` -- the version has no primary category;
* ``bad_date``    -- reviewTime is present but is no real ``MM d, yyyy`` date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions import batch_id_of, helpful_ratio, helpful_score, price_band, review_date

FACT_COLUMNS = ["file_path", "line_no", "item", "review_id", "product_id", "category_id",
                "price_bucket_id", "asin", "helpful", "helpful_ratio", "reviewtext", "reviewtime",
                "reviewerid", "reviewername", "summary", "rating", "created_date", "batch_id"]
REJECT_COLUMNS = ["file_path", "line_no", "item", "feed", "load_date", "reason"]
REJECT_TEXT_COLUMNS = REJECT_COLUMNS + ["raw_text"]


def resolve_reviews(staged_reviews: DataFrame, dim_product: DataFrame,
                    hot_asins: DataFrame | None = None) -> DataFrame:
    """Staged reviews with their product version (if any) and a reject reason (if any).

    One left join on asin with the validity interval as a join condition:
    intervals of one asin never overlap, so each review matches at most one
    version.  The review side is the large, possibly skewed side (one product
    may hold a large share of reviews).  Adaptive execution splits skewed
    partitions of a shuffled join; when ``hot_asins`` (a bounded list of the
    heaviest asins, see :mod:`reviewhouse.operators.sketches`) is given, their
    reviews skip the shuffle entirely and join a broadcast of just their own
    versions, while all other reviews take the shuffled join.
    """
    versions = dim_product.select(
        F.col("asin").alias("v_asin"), "product_id", F.col("category").alias("v_category"),
        F.col("price").alias("v_price"), "record_start_date", "record_end_date")

    def join(reviews: DataFrame, candidates: DataFrame) -> DataFrame:
        cond = ((reviews["asin"] == candidates["v_asin"])
                & (candidates["record_start_date"] <= reviews["load_date"])
                & (candidates["record_end_date"].isNull()
                   | (candidates["record_end_date"] > reviews["load_date"])))
        return reviews.join(candidates, cond, "left")

    r = staged_reviews
    if hot_asins is None:
        joined = join(r, versions)
    else:
        hot = F.broadcast(hot_asins.select(F.col("asin").alias("_hot")).distinct())
        hot_versions = versions.join(hot, versions["v_asin"] == hot["_hot"], "left_semi")
        hot_rows = r.join(hot, r["asin"] == hot["_hot"], "left_semi")
        cold_rows = r.join(hot, r["asin"] == hot["_hot"], "left_anti")
        joined = join(hot_rows, F.broadcast(hot_versions)).unionByName(join(cold_rows, versions))
    parsed_date = review_date(F.col("reviewtime"))
    reason = (F.when(F.col("product_id").isNull(), F.lit("no_product"))
              .when(F.col("v_category").isNull(), F.lit("no_category"))
              .when(F.col("reviewtime").isNotNull() & parsed_date.isNull(), F.lit("bad_date")))
    return joined.select(*r.columns, "product_id", "v_category", "v_price",
                         parsed_date.alias("review_day"), reason.alias("reason"))


def fact_rows(resolved: DataFrame, dim_category: DataFrame, dim_band: DataFrame,
              keep: tuple | list = ()) -> DataFrame:
    """Fact rows of the resolved reviews that passed every test (review_id not yet set).

    The band dimension has at most twelve rows by construction and is
    broadcast; the category dimension is left to the planner, which
    broadcasts it when its measured size is small.
    """
    ok = resolved.where(F.col("reason").isNull())
    ok = ok.join(dim_category, ok["v_category"] == dim_category["category"], "inner")
    ok = ok.join(F.broadcast(dim_band.select("price_bucket_id", "price_bucket_name")),
                 price_band(ok["v_price"]) == F.col("price_bucket_name"), "inner")
    return ok.select(
        "file_path", "line_no", "item", "product_id", "category_id", "price_bucket_id", "asin",
        helpful_score(F.col("helpful")).alias("helpful"),
        helpful_ratio(F.col("helpful")).alias("helpful_ratio"),
        "reviewtext", F.col("review_day").alias("reviewtime"), "reviewerid", "reviewername",
        "summary", "rating", F.col("load_date").alias("created_date"),
        batch_id_of(F.col("load_date")).alias("batch_id"), *keep)


def _text(df: DataFrame, col: str):
    return F.col(col) if col in df.columns else F.lit(None).cast("string")


def review_rejects(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "item", F.lit("reviews").alias("feed"), "load_date", "reason",
        _text(resolved, "record").alias("raw_text"))


def product_rejects(product_fields: DataFrame) -> DataFrame:
    """bad_value for an untypable price; no_asin for a staged record without asin."""
    reason = (F.when(~F.col("price_ok"), F.lit("bad_value"))
              .when(F.col("asin").isNull(), F.lit("no_asin")))
    return (product_fields.select("file_path", "line_no", "item", F.lit("products").alias("feed"),
                                  "load_date", reason.alias("reason"),
                                  _text(product_fields, "record").alias("raw_text"))
            .where(F.col("reason").isNotNull()))


def invalid_line_rejects(records: DataFrame, feed: str) -> DataFrame:
    return records.where(F.col("status") == "invalid").select(
        "file_path", "line_no", F.lit(None).cast("int").alias("item"), F.lit(feed).alias("feed"),
        "load_date", F.lit("invalid_json").alias("reason"), F.col("line").alias("raw_text"))

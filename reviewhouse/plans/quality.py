"""Data-quality queries over the landing feeds, staging and the load's rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewhouse.functions import json_field, load_date_of_path, review_date
from reviewhouse.operators import ingest
from reviewhouse.plans.model import Warehouse
from reviewhouse.sources import feeds

FEED_NAMES = ("products", "reviews")


def _both(fn) -> DataFrame:
    a, b = (fn(feed) for feed in FEED_NAMES)
    return a.unionByName(b)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines and records per load date, feed and reason."""
    rejects = Warehouse(spark, tables_dir).rejects
    return rejects.groupBy("load_date", "feed", "reason").agg(F.count(F.lit(1)).alias("rejects"))


def invalid_feed_lines_of(wh: Warehouse) -> DataFrame:
    return _both(lambda feed: ingest.invalid_lines(wh.records(feed)).select(
        F.lit(feed).alias("feed"), "file_path", "line_no", "load_date",
        F.char_length("line").cast("int").alias("line_chars")))


def invalid_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines of either feed that fail strict JSON validation."""
    return invalid_feed_lines_of(Warehouse(spark, tables_dir))


def array_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landing lines that wrap several records in one outer array."""
    wh = Warehouse(spark, tables_dir)
    return _both(lambda feed: ingest.array_lines(wh.lines(feed)).select(
        F.lit(feed).alias("feed"), "file_path", "line_no", "elements"))


def explicit_null_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and top-level field: records holding a value, an explicit null, or missing it."""
    wh = Warehouse(spark, tables_dir)

    def profile(feed: str) -> DataFrame:
        valid = ingest.valid_records(wh.records(feed))
        records = valid.groupBy(F.lit(feed).alias("feed")).agg(F.count(F.lit(1)).alias("_records"))
        fields = valid.select(F.explode(F.try_variant_get("doc", "$", "map<string,variant>"))
                              .alias("field", "value"))
        counts = fields.groupBy(F.lit(feed).alias("feed"), "field").agg(
            F.count_if(~F.is_variant_null("value")).alias("present"),
            F.count_if(F.is_variant_null("value")).alias("explicit_null"))
        # The per-feed record count is one row, joined to every field of the feed.
        return counts.join(F.broadcast(records), "feed").select(
            "feed", "field", "present", "explicit_null",
            (F.col("_records") - F.col("present") - F.col("explicit_null")).alias("missing"))

    return _both(profile)


def duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review records sent more than once, within a batch or again in later batches."""
    staged = Warehouse(spark, tables_dir).stage_reviews
    keys = ["asin", "reviewerid", "reviewername", "helpful", "rating", "reviewtext", "summary",
            "reviewtime", "unixreviewtime"]
    # Count copies per (values, load date) first: partial aggregation keeps a
    # heavily repeated review to one row per task before the shuffle.
    per_batch = staged.groupBy(*keys, "load_date").agg(F.count(F.lit(1)).alias("n"))
    return (per_batch.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("batches"),
        F.min("load_date").alias("first_load_date"))
        .where(F.col("copies") > 1))


def _dated_reviews(wh: Warehouse) -> DataFrame:
    return (wh.stage_reviews.select("file_path", "line_no", "item", "load_date",
                                    review_date(F.col("reviewtime")).alias("review_day"))
            .where(F.col("review_day").isNotNull()))


def late_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: dated reviews, those dated before the previous load date, and the largest lag."""
    wh = Warehouse(spark, tables_dir)
    prev = wh.load_dates.select(
        "load_date", F.lag("load_date").over(Window.orderBy("load_date")).alias("previous_load_date"))
    dated = _dated_reviews(wh).join(F.broadcast(prev), "load_date", "left")
    return dated.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("dated_reviews"),
        F.count_if(F.col("review_day") < F.col("previous_load_date")).alias("late_reviews"),
        F.max(F.datediff("load_date", "review_day")).cast("int").alias("max_lag_days"))


def future_dated_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews dated after the load date that delivered them."""
    dated = _dated_reviews(Warehouse(spark, tables_dir)).where(F.col("review_day") > F.col("load_date"))
    return dated.select("file_path", "line_no", "item", "load_date",
                        F.col("review_day").alias("reviewtime"),
                        F.datediff("review_day", "load_date").cast("int").alias("days_ahead"))


def unknown_product_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asins named by reviews that no product record of any batch carries."""
    wh = Warehouse(spark, tables_dir)
    known = wh.stage_products.where(F.col("asin").isNotNull()).select("asin").distinct()
    reviews = wh.stage_reviews.where(F.col("asin").isNotNull())
    return (reviews.join(known, "asin", "left_anti").groupBy("asin")
            .agg(F.count(F.lit(1)).alias("reviews"), F.min("load_date").alias("first_load_date")))


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct landing files of both feeds with their load date and line count."""
    def files(feed: str) -> DataFrame:
        return (feeds.read_feed(spark, tables_dir, feed)
                .groupBy("file_path", "file_size", "file_mtime")
                .agg(F.count(F.lit(1)).alias("lines"))
                .select("file_path", F.lit(feed).alias("feed"), "file_size", "file_mtime",
                        load_date_of_path(F.col("file_path")).alias("load_date"), "lines"))
    return _both(files)


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files whose modification time is more than a day after their load date."""
    files = (landing_files(spark, tables_dir).select("feed", "file_path", "load_date", "file_mtime")
             .distinct())
    seconds = F.unix_micros("file_mtime") / 1_000_000 - F.unix_date("load_date").cast("bigint") * 86400
    return (files.where(seconds > 86400)
            .select("feed", "file_path", "load_date", "file_mtime",
                    F.floor(seconds / 3600).cast("bigint").alias("hours_late")))


def raw_feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and load date: files, lines, invalid lines, records and distinct asins."""
    wh = Warehouse(spark, tables_dir)

    def profile(feed: str) -> DataFrame:
        lines = (wh.lines(feed).groupBy(load_date_of_path(F.col("file_path")).alias("load_date"))
                 .agg(F.count_distinct("file_path").alias("files"), F.count(F.lit(1)).alias("lines")))
        recs = wh.records(feed)
        per_line = recs.groupBy("load_date").agg(
            F.count_if(F.col("status") == "invalid").alias("invalid_lines"),
            F.count_if(F.col("status") == "valid").alias("records"))
        asins = (recs.where(F.col("status") == "valid")
                 .select("load_date", json_field(F.col("doc"), "asin", "string").alias("asin"))
                 .where(F.col("asin").isNotNull()).distinct()
                 .groupBy("load_date").agg(F.count(F.lit(1)).alias("asins")))
        out = lines.join(per_line, "load_date", "left").join(asins, "load_date", "left")
        return out.select(F.lit(feed).alias("feed"), "load_date", "files", "lines",
                          *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                            for c in ("invalid_lines", "records", "asins")])

    return _both(profile)


# Expected-result SQL (DuckDB dialect, landing tables registered as views under
# their names) stating what late_files returns.
LATE_FILES_SQL = r"""
WITH files AS (
  SELECT DISTINCT 'products' AS feed, file_path, file_mtime FROM product_feed
  UNION
  SELECT DISTINCT 'reviews' AS feed, file_path, file_mtime FROM review_feed),
dated AS (
  SELECT feed, file_path, file_mtime,
         CAST(regexp_extract(file_path, 'load_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS load_date
  FROM files)
SELECT feed, file_path, load_date, file_mtime,
       CAST(floor((epoch(file_mtime) - epoch(CAST(load_date AS TIMESTAMP))) / 3600) AS BIGINT) AS hours_late
FROM dated
WHERE epoch(file_mtime) - epoch(CAST(load_date AS TIMESTAMP)) > 86400
"""

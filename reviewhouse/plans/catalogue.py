"""Catalogue queries: how products, prices and attributes moved across batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewhouse.functions import differs, price_band
from reviewhouse.operators.graph import connected_components
from reviewhouse.operators.iterative import cut_lineage
from reviewhouse.operators.ranking import top_k, top_per_group
from reviewhouse.plans.model import Warehouse
from reviewhouse.operators.scd2 import RECORD_ORDER
from reviewhouse.operators.spelling import similar_names


def price_history_of(wh: Warehouse) -> DataFrame:
    by_asin = Window.partitionBy("asin").orderBy("record_start_date")
    prev = F.lag("price").over(by_asin)
    hist = wh.dim_product.select(
        "asin", "record_start_date", "record_end_date",
        F.row_number().over(by_asin).cast("int").alias("version_no"), "price", "category",
        prev.alias("previous_price"))
    pct = F.when(F.col("price").isNotNull() & F.col("previous_price").isNotNull()
                 & (F.col("previous_price") != 0),
                 (F.col("price").cast("double") - F.col("previous_price").cast("double"))
                 / F.col("previous_price").cast("double") * 100)
    return hist.withColumn("price_change_pct", pct)


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product version's price with the change from the previous version."""
    return price_history_of(Warehouse(spark, tables_dir)).select(
        "asin", "record_start_date", "record_end_date", "version_no", "price", "previous_price",
        "price_change_pct")


def price_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price changes per load date and category, with the mean relative change."""
    hist = price_history_of(Warehouse(spark, tables_dir))
    changed = hist.where((F.col("version_no") > 1) & differs(F.col("price"), F.col("previous_price")))
    return changed.groupBy(F.col("record_start_date").alias("load_date"), "category").agg(
        F.count(F.lit(1)).alias("price_changes"),
        F.count_if(F.col("price") > F.col("previous_price")).alias("raised"),
        F.avg("price_change_pct").cast("double").alias("mean_change_pct"))


def _winner_history(wh: Warehouse) -> DataFrame:
    """Each batch winner beside the previous winner of its asin (the active version's values)."""
    by_asin = Window.partitionBy("asin").orderBy("load_date")
    cols = ["title", "price", "url", "brand", "category"]
    return wh.winners.select("asin", "load_date", *cols,
                             *[F.lag(c).over(by_asin).alias(f"prev_{c}") for c in cols],
                             F.lag("load_date").over(by_asin).alias("prev_load_date"))


def untracked_attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load date, products whose title, brand or category was overwritten in place."""
    wh = Warehouse(spark, tables_dir)
    h = _winner_history(wh)
    same = (h.where(F.col("prev_load_date").isNotNull()
                    & ~differs(F.col("price"), F.col("prev_price"))
                    & ~differs(F.col("url"), F.col("prev_url"))))
    counts = same.groupBy("load_date").agg(
        F.count_if(differs(F.col("title"), F.col("prev_title"))).alias("title_changed"),
        F.count_if(differs(F.col("brand"), F.col("prev_brand"))).alias("brand_changed"),
        F.count_if(differs(F.col("category"), F.col("prev_category"))).alias("category_changed"))
    dates = wh.stage_products.select("load_date").distinct()
    first = dates.agg(F.min("load_date").alias("_first"))
    later = dates.join(F.broadcast(first), F.col("load_date") > F.col("_first")).select("load_date")
    return (later.join(counts, "load_date", "left")
            .select("load_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                   for c in ("title_changed", "brand_changed", "category_changed")]))


def catalogue_changes_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load date: new products, changed products, absent products and asins sent twice."""
    wh = Warehouse(spark, tables_dir)
    dim = wh.dim_product
    dates = wh.stage_products.select("load_date").distinct()
    first_versions = dim.groupBy("asin").agg(F.min("record_start_date").alias("load_date"))
    new = first_versions.groupBy("load_date").agg(F.count(F.lit(1)).alias("new_products"))
    changed = (dim.where(F.col("record_end_date").isNotNull())
               .groupBy(F.col("record_end_date").alias("load_date"))
               .agg(F.count(F.lit(1)).alias("changed_products")))
    per_batch = (wh.stage_products.where(F.col("asin").isNotNull())
                 .groupBy("load_date", "asin").agg(F.count(F.lit(1)).alias("n")))
    repeated = (per_batch.where(F.col("n") > 1).groupBy("load_date")
                .agg(F.count(F.lit(1)).alias("repeated_asins")))
    # Asins known before d but not sent on d: for each asin, the batches it was
    # sent in; an asin is absent on every batch date after its first that it skipped.
    sent = per_batch.select("asin", "load_date")
    known = first_versions.withColumnRenamed("load_date", "first_date")
    candidates = known.join(F.broadcast(dates), F.col("load_date") > F.col("first_date"))
    absent = (candidates.join(sent, ["asin", "load_date"], "left_anti")
              .groupBy("load_date").agg(F.count(F.lit(1)).alias("absent_products")))
    out = dates
    for part in (new, changed, absent, repeated):
        out = out.join(part, "load_date", "left")
    return out.select("load_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                                     ("new_products", "changed_products", "absent_products", "repeated_asins")])


def _latest_winners(wh: Warehouse) -> DataFrame:
    """Last record per asin of the greatest load date's staged products."""
    latest = wh.latest_slice(wh.stage_products.where(F.col("asin").isNotNull()), "load_date")
    order = F.struct(*[F.col(c) for c in RECORD_ORDER])
    return (latest.groupBy("asin").agg(F.max_by(F.struct("related", "salesrank"), order).alias("w"))
            .select("asin", "w.related", "w.salesrank"))


def sales_rank_leaders(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The five best sales-ranked products per sales-rank category in the latest load."""
    winners = _latest_winners(Warehouse(spark, tables_dir))
    ranks = winners.select("asin", F.explode(F.from_json("salesrank", "map<string,bigint>"))
                           .alias("rank_category", "sales_rank")).where(F.col("sales_rank").isNotNull())
    top = top_per_group(ranks, ["rank_category"], [F.col("sales_rank").asc(), F.col("asin").asc()], k)
    return top.select("rank_category", F.col("position").cast("int"), "asin", "sales_rank")


def co_bought_leaders(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Products most often listed as bought together by the latest load's products."""
    winners = _latest_winners(Warehouse(spark, tables_dir))
    listed = winners.select(
        F.col("asin").alias("lister"),
        F.explode(F.array_distinct(F.from_json(F.get_json_object("related", "$.also_bought"),
                                               "array<string>"))).alias("asin"))
    listed = listed.where(F.col("asin").isNotNull() & (F.col("asin") != F.col("lister")))
    # Listers are distinct winners and each list is deduplicated, so rows are distinct pairs.
    counts = listed.groupBy("asin").agg(F.count(F.lit(1)).alias("listed_by"))
    return top_k(counts, [F.col("listed_by").desc(), F.col("asin").asc()], k)


def category_price_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current products per category and price band, with the price range."""
    cur = Warehouse(spark, tables_dir).current_products
    return cur.groupBy("category", price_band(F.col("price")).alias("price_bucket_name")).agg(
        F.count(F.lit(1)).alias("products"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"))


def products_without_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current products that no loaded review names."""
    wh = Warehouse(spark, tables_dir)
    reviewed = wh.fact_rows.select("asin").distinct()
    return (wh.current_products.select("asin", "category", "brand")
            .join(reviewed, "asin", "left_anti"))


def brand_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand spellings that differ only in case or surrounding blanks."""
    staged = Warehouse(spark, tables_dir).stage_products.where(F.col("brand").isNotNull())
    per_text = staged.groupBy("brand").agg(F.count(F.lit(1)).alias("records"))
    per_text = per_text.withColumn("normalized", F.lower(F.trim(F.col("brand"))))
    shared = (per_text.groupBy("normalized").agg(F.count(F.lit(1)).alias("_texts"))
              .where(F.col("_texts") >= 2).select("normalized"))
    return per_text.join(shared, "normalized").select("brand", "normalized", "records")


def brand_spelling_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands that differ by one or two letters and may be misspellings, with the first brand of each chain of them."""
    brands = Warehouse(spark, tables_dir).stage_products.select(F.lower(F.trim(F.col("brand"))).alias("name"))
    brands = cut_lineage(brands.where("name != ''").groupBy("name").agg(F.count(F.lit(1)).alias("records")))
    pairs = cut_lineage(similar_names(brands))
    clusters = connected_components(pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    known = brands.join(clusters.withColumnRenamed("node", "name"), "name")
    return (pairs.join(known.select(F.col("name").alias("a"), F.col("records").alias("records_a"), "component"), "a")
            .join(known.select(F.col("name").alias("b"), F.col("records").alias("records_b")), "b")
            .select(F.col("a").alias("brand_a"), F.col("b").alias("brand_b"), "edits", "records_a", "records_b",
                    F.col("component").alias("cluster")))


def dimension_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load date, products whose brand or category text changed only in case or blanks.

    Brand and category are overwritten in place, so such a change makes no product version, but
    it splits what reports group by them and can add a category row.  The rows name the field and
    both texts so the feed owner can fix the spelling at the source.
    """
    h = _winner_history(Warehouse(spark, tables_dir)).where(F.col("prev_load_date").isNotNull())
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"prev_{c}").alias("previous_value"),
                               F.col(c).alias("value")) for c in ("brand", "category")])
    drift = h.select("load_date", "asin", F.explode(pairs).alias("p")).select("load_date", "asin", "p.*")
    same_text = F.lower(F.trim(F.col("value"))) == F.lower(F.trim(F.col("previous_value")))
    return drift.where(F.col("value").isNotNull() & F.col("previous_value").isNotNull()
                       & (F.col("value") != F.col("previous_value")) & same_text)

"""Type-2 versioning of the product dimension.

Rules: per batch, the last record of an asin in (file_path, line_no, item)
order wins.  A winner opens a version when its asin has no active version,
or when its price or image URL differs from the active version (NULL equal
only to NULL); the replaced version closes with the batch's load date as its
end date and keeps its values.  Otherwise the winner overwrites title, brand
and category of the active version in place.  Asins absent from a batch stay
as they are.

Two equivalent forms are provided:

* :func:`version_history` derives every version of every asin from all
  batches at once, with windows partitioned by asin (each asin holds at most
  one winner per batch, so no partition is ever hot);
* :func:`apply_batch` applies one batch to the previous snapshot, as the
  scheduled load does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.functions import differs, primary_category, title_or_default
from reviewhouse.operators.keys import assign_ids

DIM_PRODUCT_COLUMNS = ["product_id", "asin", "title", "price", "url", "brand", "category",
                       "record_start_date", "record_end_date", "active_flag"]
TRACKED = ("price", "url")
RECORD_ORDER = ("file_path", "line_no", "item")


def batch_winners(staged_products: DataFrame) -> DataFrame:
    """One row per (load_date, asin): the batch's last record of the asin.

    A grouped ``max_by`` aggregates map-side before the shuffle, so an asin
    sent many times in one batch costs one row per task, not one per record.
    Output: load_date, asin, title ('No Name' for NULL), price, url, brand,
    category (the primary category).
    """
    order = F.struct(*[F.col(c) for c in RECORD_ORDER])
    values = F.struct(
        title_or_default(F.col("title")).alias("title"), F.col("price"),
        F.col("imurl").alias("url"), F.col("brand"),
        primary_category(F.col("categories")).alias("category"))
    return (staged_products.where(F.col("asin").isNotNull())
            .groupBy("load_date", "asin").agg(F.max_by(values, order).alias("w"))
            .select("load_date", "asin", "w.title", "w.price", "w.url", "w.brand", "w.category"))


def version_history(winners: DataFrame, id_buckets: int = 64) -> DataFrame:
    """All product versions from the winners of every batch.

    A winner opens a version when it is its asin's first or when its tracked
    values differ from the previous winner's (which are the active version's:
    a winner that keeps them opens nothing).  Within a version, the last
    winner's title, brand and category are the ones left in place.
    """
    by_asin = Window.partitionBy("asin").orderBy("load_date")
    prev = {c: F.lag(c).over(by_asin) for c in TRACKED}
    opens = F.lag("load_date").over(by_asin).isNull()
    for c in TRACKED:
        opens = opens | differs(prev[c], F.col(c))
    flagged = winners.withColumn("_opens", opens.cast("int"))
    sequenced = flagged.withColumn(
        "_version", F.sum("_opens").over(by_asin.rowsBetween(Window.unboundedPreceding, 0)))
    versions = sequenced.groupBy("asin", "_version").agg(
        F.min("load_date").alias("record_start_date"),
        F.min_by(F.struct("price", "url"), F.col("load_date")).alias("_opened"),
        F.max_by(F.struct("title", "brand", "category"), F.col("load_date")).alias("_latest"))
    next_start = F.lead("record_start_date").over(Window.partitionBy("asin").orderBy("_version"))
    versions = versions.select(
        "asin", "record_start_date", next_start.alias("record_end_date"),
        "_opened.price", "_opened.url", "_latest.title", "_latest.brand", "_latest.category")
    versions = versions.withColumn(
        "active_flag", F.when(F.col("record_end_date").isNull(), 1).otherwise(0).cast("int"))
    numbered = assign_ids(versions, "product_id", ["record_start_date"], ["asin"], buckets=id_buckets)
    return numbered.select(*DIM_PRODUCT_COLUMNS)


def apply_batch(dimension: DataFrame, winners: DataFrame, load_date, last_id,
                id_buckets: int = 64) -> DataFrame:
    """The dimension after one batch's winners (all of one load date).

    ``load_date`` is a ``datetime.date``; ``last_id`` is the largest
    product_id given so far (a literal or a one-value Column); the batch's new
    versions are numbered after it.
    """
    d = F.lit(load_date).cast("date")
    w = winners.select("asin", F.lit(True).alias("_seen"),
                       *[F.col(c).alias(f"w_{c}") for c in ("title", "price", "url", "brand", "category")])
    active = dimension.where(F.col("active_flag") == 1)
    closed = dimension.where(F.col("active_flag") != 1)
    matched = active.join(w, "asin", "left")
    seen = F.coalesce(F.col("_seen"), F.lit(False))
    change = seen & (differs(F.col("price"), F.col("w_price")) | differs(F.col("url"), F.col("w_url")))
    overwrite = seen & ~change
    kept = matched.select(
        "product_id", "asin",
        F.when(overwrite, F.col("w_title")).otherwise(F.col("title")).alias("title"),
        "price", "url",
        F.when(overwrite, F.col("w_brand")).otherwise(F.col("brand")).alias("brand"),
        F.when(overwrite, F.col("w_category")).otherwise(F.col("category")).alias("category"),
        "record_start_date",
        F.when(change, d).otherwise(F.col("record_end_date")).alias("record_end_date"),
        F.when(change, 0).otherwise(F.col("active_flag")).cast("int").alias("active_flag"))
    current = active.select("asin", F.lit(True).alias("_active"),
                            F.col("price").alias("a_price"), F.col("url").alias("a_url"))
    candidates = winners.join(current, "asin", "left")
    opens = (F.col("_active").isNull() | differs(F.col("a_price"), F.col("price"))
             | differs(F.col("a_url"), F.col("url")))
    opened = candidates.where(opens).select(
        "asin", "title", "price", "url", "brand", "category",
        d.alias("record_start_date"), F.lit(None).cast("date").alias("record_end_date"),
        F.lit(1).alias("active_flag"))
    opened = assign_ids(opened, "product_id", ["record_start_date"], ["asin"], base=last_id,
                        buckets=id_buckets)
    return (closed.select(*DIM_PRODUCT_COLUMNS)
            .unionByName(kept.select(*DIM_PRODUCT_COLUMNS))
            .unionByName(opened.select(*DIM_PRODUCT_COLUMNS)))

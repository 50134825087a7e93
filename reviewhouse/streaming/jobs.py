"""Streaming jobs: landing files are read as a stream, each file once.

Sources are folders of landed-line files (the columns of a feed: file_path,
file_size, file_mtime, line_no, line), one folder per feed.  Every job keeps
its progress in a checkpoint folder, so a restart resumes after the last
committed micro-batch:

* stateless jobs write each micro-batch with ``foreachBatch`` into an
  ``epoch=<id>`` partition, overwritten if the batch is replayed after a
  failure, so nothing is lost or doubled;
* aggregating jobs keep their state in the checkpoint's state store and emit
  only the groups a micro-batch changed (update mode); readers take each
  group's latest row (:func:`latest_rows`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewhouse import schemas
from reviewhouse.functions import load_date_of_path, review_date
from reviewhouse.operators import facts, ingest, scd2, staging
from reviewhouse.operators.keys import sequential_ids
from reviewhouse.operators.dimensions import add_categories, add_price_buckets

LINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("file_size", T.LongType()),
    T.StructField("file_mtime", T.TimestampType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType())])


def stream_lines(spark: SparkSession, feed_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines of one feed as a stream, oldest files first, each file once."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(feed_dir)


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, handler: Callable | None = None,
           mode: str = "append", sink: str | None = None):
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if handler is not None:
        writer = writer.foreachBatch(handler)
        return writer.start()
    return writer.format("parquet").start(sink)


def _write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Replace this micro-batch's partition (a replayed batch overwrites its own output)."""
    (df.withColumn("epoch", F.lit(epoch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path))


def _write_groups(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write the groups that a micro-batch changed, with two files per core.

    They come in one part per partition of the state.  A file for each would take longer than its rows.
    """
    _write_epoch(df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism), path, epoch_id)


def latest_rows(spark: SparkSession, path: str, keys: list[str], schema: T.StructType | None = None) -> DataFrame:
    """Each key's row from the latest micro-batch that emitted it."""
    df = spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)
    value_cols = [c for c in df.columns if c not in keys and c != "epoch"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("epoch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


# Invalid lines ---------------------------------------------------------------
def invalid_lines_job(spark: SparkSession, feed_dirs: dict[str, str], sink: str, checkpoint: str,
                      trigger: dict | None = None, files_per_trigger: int | None = None):
    """Quarantine every invalid landing line of the given feeds (with its text), once."""
    parts = []
    for feed, path in sorted(feed_dirs.items()):
        parts.append(ingest.invalid_landing_lines(stream_lines(spark, path, files_per_trigger)).select(
            F.lit(feed).alias("feed"), "file_path", "line_no", "load_date",
            F.char_length("line").cast("int").alias("line_chars"), "line"))
    stream = parts[0]
    for p in parts[1:]:
        stream = stream.unionByName(p)
    return _start(stream, checkpoint, trigger, sink=sink)


# Review facts ------------------------------------------------------------------
WAITING_SCHEMA = T.StructType([*LINE_SCHEMA.fields, T.StructField("epoch", T.LongType()), T.StructField("day", T.DateType())])
NO_DAY = dt.date(1970, 1, 1)  # of lines whose path names no load date
RELEASES = "release long, epoch long, day date, product_records long"


class FactLoad:
    """Load review files as they arrive, each after the products of its load date.

    Arriving lines wait under ``state_dir/waiting``.  They are released into facts and rejects once ``products`` has
    applied their load date, and resolve against the products as they stood after that date, so the result does not
    depend on which feed is ahead.  A release writes its rows first and its log entries last; readers take only logged
    rows, so a stop at any point neither loses nor doubles a review.

    If a late product file changes a load date, its reviews and those of later dates are released again and replace
    what was there.  The waiting lines are kept for that.
    """

    def __init__(self, spark: SparkSession, review_dir: str, state_dir: str, products: ProductUpsert):
        self.spark, self.review_dir, self.state, self.products = spark, review_dir, state_dir.rstrip("/"), products

    def start(self, trigger: dict | None = None, files_per_trigger: int | None = None):
        def handle(batch: DataFrame, epoch_id: int) -> None:
            # lines without a load date can't name a product version; they are rejected with the first release
            day = F.coalesce(load_date_of_path(F.col("file_path")), F.lit(NO_DAY))
            (batch.withColumn("epoch", F.lit(epoch_id).cast("long")).withColumn("day", day).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("epoch", "day").parquet(f"{self.state}/waiting"))
            self.release()
        return _start(stream_lines(self.spark, self.review_dir, files_per_trigger), f"{self.state}/checkpoint", trigger, handle)

    def _read(self, name: str, schema: T.StructType | str) -> DataFrame:
        if not self.products.store.folder_exists(f"{self.state}/{name}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.state}/{name}")

    def _released(self) -> DataFrame:
        """How many product records each micro-batch's part of a load date was last resolved with."""
        return self._read("releases", RELEASES).groupBy("epoch", "day").agg(F.max_by("product_records", "release").alias("product_records"))

    def release(self, complete: bool = False) -> int:
        """Resolve all waiting reviews whose products are applied; returns how many groups of lines that were.

        ``complete`` says that no more product files will come, so load dates without products need not wait.
        """
        applied = self.products.applied_records()
        if not applied:
            return 0
        released = {(r.epoch, r.day): r.product_records for r in self._released().collect()}
        due = []
        for epoch, day in self._read("waiting", WAITING_SCHEMA).select("epoch", "day").distinct().collect():
            records = sum(n for d, n in applied.items() if d <= day)
            if (complete or day <= max(applied)) and released.get((epoch, day)) != records:
                due.append((epoch, day, records))
        if not due:
            return 0
        number = 1 + (self._read("releases", RELEASES).agg(F.max("release")).first()[0] or 0)
        wanted = self.spark.createDataFrame([d[:2] for d in due], "epoch long, day date")
        lines = (self._read("waiting", WAITING_SCHEMA).where(F.col("epoch").isin([d[0] for d in due]))
                 .join(F.broadcast(wanted), ["epoch", "day"], "left_semi"))
        # kept for numbering, facts and rejects, so each line is parsed once
        records = ingest.without_repeated_text(ingest.ingest_lines(lines)).persist()
        staged = sequential_ids(staging.stage_reviews(records, keep_record=True), "review_id", base=number << 36)
        resolved = facts.resolve_reviews(staged, self.products.versions_after({d[1] for d in due}))
        _, dim_category, dim_band = self.products.dimensions()
        fact = facts.fact_rows(resolved, dim_category, dim_band, keep=["review_id"]).select(*facts.FACT_COLUMNS)
        rejects = (facts.invalid_line_rejects(records, "reviews").unionByName(facts.review_rejects(resolved))
                   .select(*facts.REJECT_TEXT_COLUMNS))
        for name, rows in (("facts", fact), ("rejects", rejects)):
            rows.write.mode("overwrite").parquet(f"{self.state}/{name}/release={number}")
        records.unpersist()
        log = self.spark.createDataFrame([(number, *d) for d in due], RELEASES)
        log.coalesce(1).write.mode("append").parquet(f"{self.state}/releases")
        return len(due)

    def _current(self, name: str, table: str, columns: list[str], date: str) -> DataFrame:
        """Stored rows of a load date, from its releases with the newest products."""
        types = {f.name: f for f in schemas.TABLES[table].fields}
        rows = self._read(name, T.StructType([*[types[c] for c in columns], T.StructField("release", T.LongType())]))
        log = self._read("releases", RELEASES)
        newest = log.groupBy("day").agg(F.max_by("product_records", "release").alias("product_records"))
        current = log.join(newest, ["day", "product_records"]).select("release", "day").distinct()
        return (rows.withColumn("day", F.coalesce(date, F.lit(NO_DAY)))
                .join(F.broadcast(current), ["release", "day"], "left_semi").select(*columns))

    def facts(self) -> DataFrame:
        return self._current("facts", "fact_product_reviews", facts.FACT_COLUMNS, "created_date")

    def rejects(self) -> DataFrame:
        return self._current("rejects", "rejects", facts.REJECT_TEXT_COLUMNS, "load_date")


# Running aggregates --------------------------------------------------------------
def category_counts_job(spark: SparkSession, review_dir: str, sink: str, checkpoint: str,
                        trigger: dict | None = None, files_per_trigger: int | None = None):
    """Running reviews, rating sum and rated count per (asin, load date), kept in the checkpoint's state store.

    The products are looked up only when the counts are read, so reviews may arrive before them.
    """
    staged = staging.stage_reviews(ingest.ingest_lines(stream_lines(spark, review_dir, files_per_trigger)))
    counts = (staged.where(F.col("reviewtime").isNull() | review_date(F.col("reviewtime")).isNotNull())
              .groupBy("asin", "load_date")
              .agg(F.count(F.lit(1)).alias("reviews"), F.sum(F.col("rating").cast("double")).alias("rating_sum"),
                   F.count("rating").alias("rated")))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        _write_groups(batch, sink, epoch_id)

    return _start(counts, checkpoint, trigger, handle, mode="update")


def category_counts_result(spark: SparkSession, sink: str, products: ProductUpsert) -> DataFrame:
    """Reviews and mean rating per category and load date, for the load dates whose products are applied."""
    counts = latest_rows(spark, sink, ["asin", "load_date"]).withColumn("reviewtime", F.lit(None).cast("string"))
    loaded = facts.resolve_reviews(counts, products.versions_after()).where(F.col("reason").isNull())
    totals = loaded.groupBy(F.col("v_category").alias("product_category"), "load_date").agg(
        F.sum("reviews").alias("reviews"), F.sum("rating_sum").alias("rating_sum"), F.sum("rated").alias("rated"))
    return totals.select("product_category", "load_date", "reviews",
                         F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).alias("avg_rating"))


DEDUP_FIELDS = ["asin", "reviewerid", "reviewername", "helpful", "rating", "reviewtext", "summary",
                "reviewtime", "unixreviewtime"]


def review_dedup_job(spark: SparkSession, review_dir: str, sink: str, checkpoint: str,
                     trigger: dict | None = None, files_per_trigger: int | None = None):
    """Keep, per distinct staged review, its first copy and the number of copies seen.

    A review is identified by a SHA-256 digest of its nine staged fields
    (NULLs marked by omission in the JSON encoding), which keeps the state
    small however long the texts are.  The first copy is the smallest
    (load_date, file_path, line_no, item), so the result does not depend on
    the order in which files arrive.
    """
    staged = staging.stage_reviews(ingest.ingest_lines(stream_lines(spark, review_dir, files_per_trigger)))
    digest = F.sha2(F.to_json(F.struct(*DEDUP_FIELDS)), 256)
    order = F.struct("load_date", "file_path", "line_no", "item")
    first = F.struct("load_date", "file_path", "line_no", "item", "asin", "reviewerid")
    seen = (staged.select(digest.alias("review_key"), order.alias("_order"), first.alias("_first"))
            .groupBy("review_key").agg(F.min_by("_first", "_order").alias("first"),
                                       F.count(F.lit(1)).alias("copies")))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        _write_groups(batch, sink, epoch_id)

    return _start(seen, checkpoint, trigger, handle, mode="update")


def review_dedup_result(spark: SparkSession, sink: str) -> DataFrame:
    rows = latest_rows(spark, sink, ["review_key"])
    return rows.select("first.file_path", "first.line_no", "first.item", "first.load_date",
                       "first.asin", "first.reviewerid", "copies")


# Product dimension -----------------------------------------------------------------
class ProductUpsert:
    """Apply product files to the type-2 dimension as they arrive, one load date at a time.

    Staged rows of every micro-batch are kept under ``state_dir/pending``.  A
    load date is applied once it is closed: a file of a later load date has
    arrived, or :meth:`close` is called when the landing of that date is
    known to be complete.  Dates are applied in order, each as a new snapshot
    (``state_dir/dim_product/batch_id=...``) followed by a marker row, so a
    restart re-applies at most the date it stopped in, from the previous
    snapshot.
    """

    def __init__(self, spark: SparkSession, product_dir: str, state_dir: str):
        from reviewhouse.sources.tables import WarehouseStore
        self.spark = spark
        self.product_dir = product_dir
        self.state = state_dir.rstrip("/")
        self.store = WarehouseStore(spark, f"{self.state}/dims")
        self._open = None  # the newest staged load date, if all before it are applied

    def start(self, trigger: dict | None = None, files_per_trigger: int | None = None):
        def handle(batch: DataFrame, epoch_id: int) -> None:
            staged = staging.stage_products(ingest.ingest_lines(batch))
            _write_epoch(staged, f"{self.state}/pending", epoch_id)
            arrived = {r.load_date for r in self._pending().where(F.col("epoch") == epoch_id).select("load_date").distinct().collect()}
            if self._open is None or arrived - {self._open}:  # more files of the open date close nothing
                self.apply_closed(final=False)
        return _start(stream_lines(self.spark, self.product_dir, files_per_trigger),
                      f"{self.state}/checkpoint", trigger, handle)

    def _pending(self) -> DataFrame:
        schema = T.StructType(staging_schema().fields + [T.StructField("epoch", T.LongType())])
        return self.spark.read.schema(schema).parquet(f"{self.state}/pending")

    def applied_records(self) -> dict:
        """Staged records behind each applied load date."""
        return {r.load_date: r.product_records for r in self.store.published("load_audit").collect() if r.product_records >= 0}

    def _applied(self) -> list:
        return sorted(r.load_date for r in self.store.published("load_audit").select("load_date").collect())

    def apply_closed(self, final: bool) -> None:
        """Apply every closed, unapplied load date in order (all of them when ``final``)."""
        self._open = None
        if not self.store.exists("load_audit"):
            self.store.create_tables()
        if not self.store.folder_exists(f"{self.state}/pending"):
            return  # nothing has been staged yet
        pending = self._pending()
        staged = {r.load_date: r.n for r in pending.groupBy("load_date").agg(
            F.countDistinct("file_path", "line_no", "item").alias("n")).collect()}
        applied = {r.load_date: r.product_records for r in
                   self.store.published("load_audit").select("load_date", "product_records").collect()}
        # A file may arrive after its date was applied.  Later dates build on that one, so all are applied again;
        # their markers are voided first, so that a restart goes on with them.
        late = [d for d, n in staged.items() if applied.get(d, 0) != n]
        again = sorted(d for d in applied if late and d >= min(late))
        for d in reversed(again):
            self._mark(d, -1)
        for d in sorted(staged):
            if d in again or d not in applied and (final or d < max(staged)):
                self._apply(pending, d, staged[d])
        newest = max(staged, default=None)
        self._open = None if final or newest in applied else newest

    def close(self) -> None:
        self.apply_closed(final=True)

    def _mark(self, d, records: int) -> None:
        """Note how many staged records the snapshot of a load date holds."""
        b = int(d.strftime("%Y%m%d"))
        row = (b, d, None, None, None, records, None, None, None, None, None, "success")
        self.store.write_batch("load_audit", self.spark.createDataFrame([row], schemas.TABLES["load_audit"]), b)

    def _apply(self, pending: DataFrame, d, records: int) -> None:
        store = self.store
        b = int(d.strftime("%Y%m%d"))
        previous = [x for x in self._applied() if x < d]
        prev_b = int(previous[-1].strftime("%Y%m%d")) if previous else None
        batch = pending.where(F.col("load_date") == F.lit(d)).drop("epoch")
        # A file replayed in another micro-batch lands twice; keep one copy per record.
        batch = batch.dropDuplicates(["file_path", "line_no", "item"])
        dim_prev = store.snapshot("dim_product", prev_b)
        last_id = dim_prev.agg(F.max("product_id")).first()[0] or 0
        store.write_batch("dim_product", scd2.apply_batch(dim_prev, scd2.batch_winners(batch), d, last_id), b)
        cat_prev = store.snapshot("dim_prod_category", prev_b)
        store.write_batch("dim_prod_category", add_categories(
            cat_prev, batch, d, cat_prev.agg(F.max("category_id")).first()[0] or 0), b)
        band_prev = store.snapshot("dim_price_bucket", prev_b)
        store.write_batch("dim_price_bucket", add_price_buckets(
            band_prev, batch, d, band_prev.agg(F.max("price_bucket_id")).first()[0] or 0), b)
        self._mark(d, records)

    def versions_after(self, days: set | None = None) -> DataFrame:
        """The versions active after each applied load date, valid until the next one; only those for ``days``, if given."""
        applied = sorted(self.applied_records())
        spans = [(int(d.strftime("%Y%m%d")), d, end) for d, end in zip(applied, [*applied[1:], None])
                 if days is None or any(d <= day and (end is None or day < end) for day in days)]
        active = self.store.read("dim_product").where((F.col("active_flag") == 1) & F.col("batch_id").isin([s[0] for s in spans]))
        valid = self.spark.createDataFrame(spans, "batch_id long, record_start_date date, record_end_date date")
        return active.drop("record_start_date", "record_end_date").join(F.broadcast(valid), "batch_id").drop("batch_id")

    def dimensions(self) -> tuple:
        """(dim_product, dim_category, dim_band) as of the last applied load date."""
        applied = self._applied()
        b = int(applied[-1].strftime("%Y%m%d")) if applied else None
        return (self.store.snapshot("dim_product", b), self.store.snapshot("dim_prod_category", b),
                self.store.snapshot("dim_price_bucket", b))


def staging_schema() -> T.StructType:
    from reviewhouse.schemas import TABLES
    names = staging.STAGE_PRODUCT_COLUMNS
    fields = {f.name: f for f in TABLES["stg_products"].fields}
    return T.StructType([fields[n] for n in names])

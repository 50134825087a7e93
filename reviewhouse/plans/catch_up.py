"""Brings a loaded warehouse up to date with files that came late or were rewritten.

Batches after the last published one are loaded as usual.  Files of earlier days
are put in their place as if they had come in time:

1. their records replace what an earlier file of the same path brought;
2. the versions of the products in them are derived again from all batches;
3. reviews are resolved again if they are new or their product's versions changed.

All other rows stay as they are and keep their ids.  The corrected batches are
written beside the published ones and take effect together, so readers see the
warehouse before or after the job, and a job that fails has changed nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse import schemas
from reviewhouse.functions import batch_id_of, price_band, primary_category
from reviewhouse.operators import dimensions, facts, ingest, scd2, staging
from reviewhouse.operators.bookkeeping import FILE_KEY, landing_files
from reviewhouse.operators.iterative import cut_lineage
from reviewhouse.operators.keys import assign_ids
from reviewhouse.plans.load import load_warehouse
from reviewhouse.sources.tables import WarehouseStore

RECORD = ["file_path", "line_no", "item"]
RAW = {"products": "raw_products", "reviews": "raw_reviews"}


def file_actions(store: WarehouseStore, product_lines: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Every landing file with what a catch-up does: ``kept``, ``new``, or ``rewritten`` since it was loaded."""
    files = landing_files(product_lines, "products").unionByName(landing_files(review_lines, "reviews"))
    ledger = store.published("file_ledger")
    same = ledger.select(*FILE_KEY).distinct().withColumn("same", F.lit(True))
    known = ledger.select("file_path").distinct().withColumn("known", F.lit(True))
    action = F.when(F.col("same"), "kept").when(F.col("known"), "rewritten").otherwise("new")
    return (files.join(same, FILE_KEY, "left").join(known, "file_path", "left")
            .select(*files.columns, batch_id_of(F.col("load_date")).alias("batch_id"), action.alias("action")))


def catch_up(spark: SparkSession, store: WarehouseStore, product_lines: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Load what the warehouse has not loaded yet, and return ``file_actions`` as they were before.

    Invalid lines are quarantined.  Files that left the landing stay loaded.  A
    second run finds nothing to do.
    """
    store.create_tables()
    lines = {"products": product_lines, "reviews": review_lines}
    files = cut_lineage(file_actions(store, product_lines, review_lines))
    pending = files.where("action != 'kept'")
    last = store.published_batches().agg(F.max("batch_id")).first()[0]
    if last is not None and not pending.where(F.col("batch_id") <= last).isEmpty():
        Correction(store, files, pending.where(F.col("batch_id") <= last), lines, last).run()
    later = [r.load_date for r in pending.where(F.col("batch_id") > (last or 0)).select("load_date").distinct().collect()]
    if later:
        load_warehouse(spark, store, product_lines, review_lines, quarantine=True, batches=later)
    return files


class Correction:
    """Puts late files into a warehouse whose last published batch is ``last``."""

    def __init__(self, store: WarehouseStore, files: DataFrame, late: DataFrame, lines: dict[str, DataFrame], last: int):
        self.store, self.draft, self.files, self.late, self.lines, self.last = store, store.draft(), files, late, lines, last
        self.late_paths = late.select("file_path").distinct()
        self.touched = {feed: self._batches(late.where(F.col("feed") == feed)) for feed in RAW}
        self.published = self._batches(store.published_batches())

    def run(self) -> None:
        """Write the corrections of all tables and publish them together."""
        records = {feed: self._ingest(feed).persist() for feed in RAW}
        self._replace_raw(records)
        moved = self._correct_versions(records["products"]) if self.touched["products"] else None
        self._correct_reviews(records, moved)
        self._record_files()
        self._count_again()
        self.draft.publish_draft()
        for rows in records.values():
            rows.unpersist()

    @staticmethod
    def _batches(rows: DataFrame) -> set[int]:
        return {r.batch_id for r in rows.select("batch_id").distinct().collect()}

    def _ingest(self, feed: str) -> DataFrame:
        own = self.late.where(F.col("feed") == feed)
        low, high, count = own.agg(F.min("file_path"), F.max("file_path"), F.sum("lines")).first()
        lines = self.lines[feed].where(F.col("file_path").between(low or "", high or ""))  # reaches the scan
        lines = lines.join(own.select("file_path"), "file_path", "left_semi")
        return (ingest.ingest_lines(ingest.deal_lines(lines, count or 0))
                .withColumn("batch_id", batch_id_of(F.col("load_date"))))

    def _without_late_files(self, table: str, batches: set[int]) -> DataFrame:
        """What the published rows of these batches keep."""
        rows = self.store.published(table).where(F.col("batch_id").isin(list(batches)))
        return rows.join(self.late_paths, "file_path", "left_anti")

    def _replace_raw(self, records: dict[str, DataFrame]) -> None:
        for feed, table in RAW.items():
            if self.touched[feed]:
                kept = self._without_late_files(table, self.touched[feed])
                self.draft.revise(table, kept.unionByName(records[feed].where("status = 'valid'").select(*kept.columns)), self.touched[feed])
        batches = self.touched["products"] | self.touched["reviews"]
        kept = self._without_late_files("quarantine", batches)
        for feed in RAW:
            invalid = records[feed].where("status = 'invalid'").withColumn("feed", F.lit(feed))
            kept = kept.unionByName(invalid.select(*kept.columns))
        self.draft.revise("quarantine", kept, batches)

    def _raw(self, feed: str) -> DataFrame:
        """All valid records of a feed with the corrections."""
        batches = self.published | self.touched["products"] | self.touched["reviews"]
        return self.draft.read(RAW[feed]).where(F.col("batch_id").isin(list(batches))).withColumn("status", F.lit("valid"))

    # Products ------------------------------------------------------------------
    def _correct_versions(self, records: DataFrame) -> DataFrame:
        """Correct the three dimensions; returns the asins whose versions changed, and since which load date."""
        staged = staging.stage_products(self._raw("products"))
        earlier = self.store.published("raw_products").join(self.late_paths, "file_path", "left_semi")
        asins = cut_lineage(staging.stage_products(records).select("asin").unionByName(
            staging.stage_products(earlier.withColumn("status", F.lit("valid"))).select("asin")).distinct())
        before = self.store.snapshot("dim_product", self.last)
        versions = scd2.version_history(scd2.batch_winners(staged.join(asins, "asin", "left_semi"))).drop("product_id")
        key = ["asin", "record_start_date"]
        versions = cut_lineage(versions.join(before.select(*key, "product_id"), key, "left"))
        opened = assign_ids(versions.where("product_id IS NULL").drop("product_id"), "product_id", ["record_start_date"],
                            ["asin"], base=self._largest(before, "product_id"))
        after = (before.join(asins, "asin", "left_anti").unionByName(versions.where("product_id IS NOT NULL"))
                 .unionByName(opened))
        self._revise_snapshot("dim_product", after)

        # a category and a price that stand for each pair of members that occurs
        members = cut_lineage(
            staged.groupBy(primary_category(F.col("categories")).alias("category"), price_band(F.col("price")).alias("price_bucket_name"))
            .agg(F.min("price").alias("price")).withColumn("categories", F.array(F.array("category"))))
        day = dt.datetime.strptime(str(self.last), "%Y%m%d").date()
        for table, member, id_name, add in (
                ("dim_prod_category", "category", "category_id", dimensions.add_categories),
                ("dim_price_bucket", "price_bucket_name", "price_bucket_id", dimensions.add_price_buckets)):
            known = self.store.snapshot(table, self.last)
            found = members.select(F.col(member).alias("found")).distinct()
            kept = known.join(found, F.col(member).eqNullSafe(F.col("found")), "left_semi")
            self._revise_snapshot(table, add(kept, members, day, self._largest(known, id_name)))

        seen = [*key, "record_end_date", "price", "category"]  # what reviews take from a version
        old, new = before.join(asins, "asin", "left_semi").select(*seen), versions.select(*seen)
        return cut_lineage(old.exceptAll(new).unionByName(new.exceptAll(old))
                           .groupBy("asin").agg(F.min("record_start_date").alias("since")))

    @staticmethod
    def _largest(rows: DataFrame, id_name: str) -> int:
        return rows.agg(F.max(id_name)).first()[0] or 0

    def _revise_snapshot(self, table: str, rows: DataFrame) -> None:
        self.draft.revise(table, rows.withColumn("batch_id", F.lit(self.last).cast("long")), {self.last})

    # Reviews -------------------------------------------------------------------
    def _correct_reviews(self, records: dict[str, DataFrame], moved: DataFrame | None) -> None:
        """Resolve the reviews of late files and of products whose versions changed."""
        reviews = staging.stage_reviews(self._raw("reviews"), keep_record=True)
        affected = reviews.join(self.late_paths, "file_path", "left_semi")
        if moved is not None:
            others = reviews.join(self.late_paths, "file_path", "left_anti").join(moved, "asin")
            affected = affected.unionByName(others.where("load_date >= since").select(*reviews.columns))
        affected = cut_lineage(affected)
        snapshot = lambda table: self.draft.snapshot(table, self.last)
        resolved = facts.resolve_reviews(affected, snapshot("dim_product"))
        found = facts.fact_rows(resolved, snapshot("dim_prod_category"), snapshot("dim_price_bucket"))
        known = self.store.published("fact_product_reviews").select(*RECORD, "review_id")
        found = cut_lineage(found.join(known, RECORD, "left"))
        numbered = assign_ids(found.where("review_id IS NULL").drop("review_id"), "review_id", ["created_date"], RECORD,
                              base=self._largest(known, "review_id"))

        batches = self.touched["reviews"] | self._batches(affected.select(batch_id_of(F.col("load_date")).alias("batch_id")))
        self.touched["facts"] = batches
        done = affected.select(*RECORD)
        kept = self._without_late_files("fact_product_reviews", batches).join(done, RECORD, "left_anti")
        self.draft.revise("fact_product_reviews", kept.unionByName(found.where("review_id IS NOT NULL")).unionByName(numbered), batches)

        rejects = facts.review_rejects(resolved).unionByName(facts.product_rejects(staging.product_fields(records["products"])))
        for feed in RAW:
            rejects = rejects.unionByName(facts.invalid_line_rejects(records[feed], feed))
        batches = batches | self.touched["products"]
        kept = self._without_late_files("rejects", batches).join(done, RECORD, "left_anti")
        rejects = rejects.withColumn("batch_id", batch_id_of(F.col("load_date")))
        self.draft.revise("rejects", kept.unionByName(rejects.select(*kept.columns)), batches)

    # Bookkeeping ---------------------------------------------------------------
    def _record_files(self) -> None:
        """Add the late files to the ledger; what it says of earlier contents stays."""
        batches = self.touched["products"] | self.touched["reviews"]
        run_id = max(self._largest(self.store.read(table), "run_id") for table in ("run_log", "file_ledger")) + 1
        loaded = assign_ids(self.late, "load_id", [], ["file_path"], base=self._largest(self.store.read("file_ledger"), "load_id"))
        loaded = loaded.withColumn("run_id", F.lit(run_id).cast("long")).withColumn("loaded_at", F.current_timestamp())
        kept = self.store.published("file_ledger").where(F.col("batch_id").isin(list(batches)))
        self.draft.revise("file_ledger", kept.unionByName(loaded.select(*kept.columns)), batches)

    def _count_again(self) -> None:
        """Write the audit rows of all batches that may have changed."""
        first = min(set().union(*self.touched.values()))
        batches = {b for b in set().union(self.published, *self.touched.values()) if b >= first}
        versions = self.draft.snapshot("dim_product", self.last)
        lines = self.files.groupBy("batch_id", "feed").agg(F.sum("lines").alias("n"))
        count = lambda rows: rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
        tables = {"product_lines": lines.where("feed = 'products'"), "review_lines": lines.where("feed = 'reviews'"),
                  "invalid_lines": count(self.draft.read("quarantine")),
                  "product_records": count(staging.stage_products(self._raw("products")).withColumn("batch_id", batch_id_of(F.col("load_date")))),
                  "review_records": count(self._raw("reviews")),
                  "versions_opened": count(versions.select(batch_id_of(F.col("record_start_date")).alias("batch_id"))),
                  "versions_closed": count(versions.select(batch_id_of(F.col("record_end_date")).alias("batch_id"))),
                  "facts": count(self.draft.read("fact_product_reviews")), "rejects": count(self.draft.read("rejects"))}
        counts = {(name, r.batch_id): r.n for name, rows in tables.items() for r in rows.select("batch_id", "n").collect()}
        day = lambda batch: dt.datetime.strptime(str(batch), "%Y%m%d").date()
        rows = [(b, day(b), *(int(counts.get((name, b), 0)) for name in tables), "success") for b in sorted(batches)]
        self.draft.revise("load_audit", self.store.spark.createDataFrame(rows, schemas.TABLES["load_audit"]), batches)


def file_report(store: WarehouseStore, files: DataFrame) -> DataFrame:
    """``files`` as returned by ``catch_up``, with each one's records, facts and rejects in the warehouse."""
    count = lambda rows, name: rows.groupBy("file_path").agg(F.count(F.lit(1)).alias(name))
    records = store.published("raw_products").select("file_path").unionByName(store.published("raw_reviews").select("file_path"))
    counts = (count(records, "records"), count(store.published("fact_product_reviews"), "facts"),
              count(store.published("rejects"), "rejects"))
    for rows in counts:
        files = files.join(rows, "file_path", "left")
    return files.select("file_path", "feed", "load_date", "action",
                        *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("records", "facts", "rejects")))

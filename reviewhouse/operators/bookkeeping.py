"""Load bookkeeping: which landing files a load must read and where a stopped
load resumes, from the run log, the file ledger and the landing itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.functions import batch_id_of, load_date_of_path

FILE_KEY = ["file_path", "file_size", "file_mtime"]


def landing_files(lines: DataFrame, feed: str) -> DataFrame:
    """Distinct landing files of a feed with their load date and line count."""
    return (lines.groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("lines"))
            .select("file_path", F.lit(feed).alias("feed"), "file_size", "file_mtime",
                    load_date_of_path(F.col("file_path")).alias("load_date"), "lines"))


def published_runs(run_log: DataFrame) -> DataFrame:
    """Run ids that reached 'publish' with 'success'."""
    return (run_log.where((F.col("stage") == "publish") & (F.col("status") == "success"))
            .select("run_id").distinct())


def published_batches(run_log: DataFrame) -> DataFrame:
    return (run_log.where((F.col("stage") == "publish") & (F.col("status") == "success"))
            .select("batch_id").distinct())


def files_to_ingest(files: DataFrame, ledger: DataFrame, run_log: DataFrame) -> DataFrame:
    """Landing files that no ledger row of a published run records with the same
    path, size and modification time (a rewritten file therefore comes back)."""
    counted = ledger.join(published_runs(run_log), "run_id", "left_semi").select(*FILE_KEY)
    return files.join(counted, FILE_KEY, "left_anti")


def restart_plan(load_dates: DataFrame, pending_files: DataFrame, run_log: DataFrame) -> DataFrame:
    """Batches to run (never published) or to reload (published, with pending files).

    ``load_dates``: one row per load date in the landing; ``pending_files``:
    the output of :func:`files_to_ingest`.  One row per batch, numbered in
    load-date order.
    """
    batches = load_dates.select("load_date", batch_id_of(F.col("load_date")).alias("batch_id"))
    done = published_batches(run_log).withColumn("_published", F.lit(True))
    pending = pending_files.groupBy("load_date").agg(F.count(F.lit(1)).alias("files_to_load"))
    last_run = run_log.groupBy("batch_id").agg(F.max("run_id").alias("last_run_id"))
    last_row = (run_log.join(last_run.withColumnRenamed("last_run_id", "run_id"), ["batch_id", "run_id"])
                .groupBy("batch_id").agg(
                    F.max_by(F.struct("stage", "status"), F.col("started_at")).alias("_last")))
    plan = (batches.join(done, "batch_id", "left")
            .join(pending, "load_date", "left")
            .join(last_run, "batch_id", "left")
            .join(last_row, "batch_id", "left"))
    published = F.coalesce(F.col("_published"), F.lit(False))
    files = F.coalesce(F.col("files_to_load"), F.lit(0)).cast("bigint")
    action = F.when(~published, F.lit("run")).when(files > 0, F.lit("reload"))
    plan = plan.select("batch_id", "load_date", action.alias("action"), "last_run_id",
                       F.col("_last.stage").alias("last_stage"), F.col("_last.status").alias("last_status"),
                       files.alias("files_to_load")).where(F.col("action").isNotNull())
    # One row per batch: a bookkeeping-sized table.
    return plan.withColumn("run_order", F.row_number().over(Window.orderBy("load_date")).cast("int"))

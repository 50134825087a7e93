"""Landing feeds and load bookkeeping.

A feed is a table of landing lines: ``file_path, file_size, file_mtime,
line_no, line``.  It comes either from a table of already-landed lines
(:func:`read_feed`) or straight from gzipped JSON-lines files in a landing
folder (:func:`read_landing_files`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FEEDS = {"products": "product_feed", "reviews": "review_feed"}

LINE_COLUMNS = ["file_path", "file_size", "file_mtime", "line_no", "line"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """Landing lines of one feed (``products`` or ``reviews``)."""
    return read_table(spark, tables_dir, FEEDS[feed]).select(*LINE_COLUMNS)


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "file_ledger")


def read_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_log")


def read_landing_files(spark: SparkSession, landing_dir: str, feed: str,
                       glob: str = "*.json*") -> DataFrame:
    """Landing lines read from the files of one feed under a landing folder.

    Files live at ``<landing_dir>/<feed>/load_date=YYYY-MM-DD/<name>``; gzip
    is decompressed by the reader.  Line numbers are exact even when a plain
    file is split across tasks: each split's rows keep their order, and a
    split's first line number is the count of lines in the splits before it,
    found from a per-split count table (one row per split).
    """
    base = f"{landing_dir.rstrip('/')}/{feed}"
    raw = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
           .text(base)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("abs_path"),
                   F.col("_metadata.file_size").alias("file_size"),
                   F.col("_metadata.file_modification_time").alias("file_mtime"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.monotonically_increasing_id().alias("row_in_task")))
    # Rows of one split sit together in one task, in file order, so a row's
    # place in its split is its id minus the split's smallest id.  Only the
    # per-split table (one row per split, metadata-sized) is aggregated and
    # broadcast; the lines themselves are never shuffled.
    splits = raw.groupBy("abs_path", "block_start").agg(
        F.min("row_in_task").alias("first_id"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("abs_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    lines = raw.join(F.broadcast(splits), ["abs_path", "block_start"]).withColumn(
        "pos", F.col("row_in_task") - F.col("first_id") + 1)
    marker = f"{feed}/load_date="
    return lines.select(
        F.when(F.instr("abs_path", marker) > 0,
               F.concat(F.lit(f"landing/{feed}/load_date="), F.substring_index("abs_path", marker, -1)))
        .otherwise(F.col("abs_path")).alias("file_path"),
        "file_size", "file_mtime",
        (F.col("first") + F.col("pos")).cast("bigint").alias("line_no"),
        "line")

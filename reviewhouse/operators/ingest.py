"""Ingest: validate landing lines as strict JSON and split them into records.

A valid line is strict JSON holding an object (one record, item 0) or an
array of objects (one record per element, item = 0-based position).  Every
other line is invalid and yields one row with a NULL item, so nothing read
from the landing disappears silently.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions import load_date_of_path, strict_json_document

LINES_PER_TASK = 25_000  # parsed in a few seconds

RECORD_COLUMNS = ["file_path", "line_no", "item", "load_date", "status", "doc", "record", "line"]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Per landing line: its variant value, whether it is valid and whether it is an array.

    Adds ``_doc``, ``_valid``, ``_is_array`` and ``_elements`` (the number of
    records a valid line contributes) to file_path, line_no and line.
    """
    doc = strict_json_document(F.col("line"))
    if lines.sparkSession.conf.get("spark.sql.variant.allowDuplicateKeys", "false").lower() == "true":
        raise ValueError("strict JSON validation needs spark.sql.variant.allowDuplicateKeys=false")
    parsed = lines.select("file_path", "line_no", "line", doc.alias("_doc"))
    # A valid line's first non-blank character tells an object from an array.
    first = F.regexp_extract(F.col("line"), r"^[ \t\n\r]*(.)", 1)
    elements = F.try_variant_get(F.col("_doc"), "$", "array<variant>")
    all_objects = F.forall(elements, lambda e: F.try_variant_get(e, "$", "map<string,variant>").isNotNull())
    is_object = F.col("_doc").isNotNull() & (first == "{")
    is_array = F.col("_doc").isNotNull() & (first == "[")
    valid = F.coalesce(is_object | (is_array & all_objects), F.lit(False))
    return parsed.select(
        "*", valid.alias("_valid"), F.coalesce(is_array, F.lit(False)).alias("_is_array"),
        F.when(valid, F.when(is_array, F.size(elements)).otherwise(F.lit(1))).alias("_elements"))


def deal_lines(lines: DataFrame, count: int) -> DataFrame:
    """Landing lines (about ``count`` of them) dealt evenly over tasks, for jobs that store what they parse.

    A scan gives all lines of a row group to one task.  Without this, that task would parse them alone and write them to
    one file, which the later stages would again read in one task.
    """
    return lines.repartition(max(1, math.ceil(count / LINES_PER_TASK)), "file_path", "line_no")


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Landing lines -> one row per record plus one row per invalid line.

    Output: file_path, line_no, item (NULL for an invalid line), load_date,
    status ('valid' or 'invalid'), doc (the record as a variant, NULL when
    invalid), record (the record's own JSON text), line (the landing text).
    A narrow, per-line transformation: no shuffle.
    """
    parsed = classify_lines(lines)
    # Array lines carry each element's text in source key order; objects are the line itself.
    texts = F.from_json(F.col("line"), "array<string>")
    records = F.when(
        F.col("_valid"),
        F.when(F.col("_is_array"),
               F.arrays_zip(F.try_variant_get(F.col("_doc"), "$", "array<variant>").alias("d"),
                            texts.alias("t")))
        .otherwise(F.array(F.struct(F.col("_doc").alias("d"), F.col("line").alias("t"))))
    ).otherwise(F.array(F.struct(F.lit(None).cast("variant").alias("d"),
                                 F.lit(None).cast("string").alias("t"))))
    exploded = parsed.select("file_path", "line_no", "line", "_valid",
                             F.posexplode(records).alias("_pos", "_rec"))
    return exploded.select(
        "file_path", "line_no",
        F.when(F.col("_valid"), F.col("_pos")).cast("int").alias("item"),
        load_date_of_path(F.col("file_path")).alias("load_date"),
        F.when(F.col("_valid"), F.lit("valid")).otherwise(F.lit("invalid")).alias("status"),
        F.col("_rec.d").alias("doc"),
        F.col("_rec.t").alias("record"),
        "line")


def ingest_summary(records: DataFrame) -> DataFrame:
    """The ingest result as reported: file_path, line_no, item, load_date, status."""
    return records.select("file_path", "line_no", "item", "load_date", "status")


def valid_records(records: DataFrame) -> DataFrame:
    """The valid records, which are those with a document.

    The optimizer would move a test of ``status`` before the split into records, where it parses every line again.
    """
    return records.where(F.col("doc").isNotNull())


def invalid_landing_lines(lines: DataFrame) -> DataFrame:
    """Only the invalid landing lines: file_path, line_no, load_date, line.

    They need no split into records, which would have each line parsed once before and once after it.
    """
    return (classify_lines(lines).where(~F.col("_valid"))
            .select("file_path", "line_no", load_date_of_path(F.col("file_path")).alias("load_date"), "line"))


def without_repeated_text(records: DataFrame) -> DataFrame:
    """Ingested records to be kept for several uses: ``line`` is only set where it is invalid, else ``record`` has the text."""
    return records.withColumn("line", F.when(F.col("status") == "invalid", F.col("line")))


def invalid_lines(records: DataFrame) -> DataFrame:
    return records.where(F.col("status") == "invalid")


def array_lines(lines: DataFrame) -> DataFrame:
    """Valid landing lines whose value is an outer array: file_path, line_no, elements."""
    return (classify_lines(lines).where(F.col("_valid") & F.col("_is_array"))
            .select("file_path", "line_no", F.col("_elements").cast("int").alias("elements")))

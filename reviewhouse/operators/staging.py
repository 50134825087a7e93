"""Staging: flatten raw JSON records into typed rows.

Fields are read by exact, case-sensitive key; a missing key and an explicit
JSON null both give NULL.  Text fields are taken as they are (untrimmed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions import json_field, json_field_text
from reviewhouse.operators.ingest import valid_records

LINEAGE = ["file_path", "line_no", "item", "load_date"]

STAGE_PRODUCT_COLUMNS = LINEAGE + ["asin", "title", "price", "imurl", "brand", "categories",
                                   "related", "salesrank"]
STAGE_REVIEW_COLUMNS = LINEAGE + ["asin", "reviewerid", "reviewername", "helpful", "rating",
                                  "reviewtext", "summary", "reviewtime", "unixreviewtime"]

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _nested_text(doc: Column, record: Column, key: str) -> Column:
    """Compact JSON text of a field: objects and arrays keep the source key order."""
    value = F.variant_get(doc, f"$['{key}']", "variant")
    nested = (F.try_variant_get(value, "$", "map<string,variant>").isNotNull()
              | F.try_variant_get(value, "$", "array<variant>").isNotNull())
    return (F.when(value.isNull() | F.is_variant_null(value), F.lit(None).cast("string"))
            .when(nested, json_field_text(record, key))
            .otherwise(F.to_json(value)))


def product_fields(records: DataFrame) -> DataFrame:
    """Valid product records with typed fields and a ``price_ok`` flag.

    ``price_ok`` is false when the record has a price that is not a JSON
    number, or that rounds (half up, to 2 places) to 10000 or more.
    """
    doc, record = F.col("doc"), F.col("record")
    price_value = F.variant_get(doc, "$['price']", "variant")
    price = json_field(doc, "price", "decimal(6,2)")
    has_price = price_value.isNotNull() & ~F.is_variant_null(price_value)
    numeric = F.schema_of_variant(price_value).rlike(_NUMERIC)
    price_ok = ~has_price | (numeric & price.isNotNull())
    return valid_records(records).select(
        *LINEAGE,
        json_field(doc, "asin", "string").alias("asin"),
        json_field(doc, "title", "string").alias("title"),
        F.when(price_ok, price).alias("price"),
        json_field(doc, "imUrl", "string").alias("imurl"),
        json_field(doc, "brand", "string").alias("brand"),
        json_field(doc, "categories", "array<array<string>>").alias("categories"),
        _nested_text(doc, record, "related").alias("related"),
        _nested_text(doc, record, "salesRank").alias("salesrank"),
        F.coalesce(price_ok, F.lit(False)).alias("price_ok"),
        record)


def stage_products(records: DataFrame) -> DataFrame:
    """Staged product rows: one per valid record whose price can be typed."""
    return product_fields(records).where(F.col("price_ok")).select(*STAGE_PRODUCT_COLUMNS)


def stage_reviews(records: DataFrame, keep_record: bool = False) -> DataFrame:
    """Staged review rows: one per valid review record; nothing is deduplicated.

    ``keep_record`` adds the record's JSON text as ``record``.
    """
    doc = F.col("doc")
    extra = [F.col("record")] if keep_record else []
    return valid_records(records).select(
        *LINEAGE,
        json_field(doc, "asin", "string").alias("asin"),
        json_field(doc, "reviewerID", "string").alias("reviewerid"),
        json_field(doc, "reviewerName", "string").alias("reviewername"),
        json_field(doc, "helpful", "array<bigint>").alias("helpful"),
        json_field(doc, "overall", "decimal(6,2)").alias("rating"),
        json_field(doc, "reviewText", "string").alias("reviewtext"),
        json_field(doc, "summary", "string").alias("summary"),
        json_field(doc, "reviewTime", "string").alias("reviewtime"),
        json_field(doc, "unixReviewTime", "bigint").cast("string").alias("unixreviewtime"),
        *extra)

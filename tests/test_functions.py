"""Column expressions: strict JSON, staging types and the domain rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reviewhouse.functions import (band_bounds, helpful_ratio, helpful_score, load_date_of_path,
                                   price_band, primary_category, review_date, strict_json_document)
from reviewhouse.operators import ingest, staging


def _one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], f"v {schema}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("line, ok", [
    ('{"asin":"A"}', True),
    ('  {"asin":"A"}\t', True),
    ('[{"asin":"A"},{"asin":"B"}]', True),
    ('{"price":012}', False),          # leading zero
    ('{"price":-012}', False),
    ('{"asin":"A","asin":"B"}', False),  # a key twice
    ('{"x":{"a":1,"a":2}}', False),     # a key twice, nested
    ("{'asin':'A'}", False),            # single quotes
    ('{"asin":"A"', False),             # truncated
    ('{"asin":"A"} x', False),          # text after the value
    ('{"asin":"A"}]', False),
    ('{"asin":"A"},0]', False),
    ('{"asin":"A"}{"b":1}', False),
    ('{"a":NaN}', False),
    ('"text"', True),                   # strict JSON, but not an object (refused later)
    ('{"a":[1,true]}', True),
    ('{"a":1},true]', False),           # made up to close the array that the line is parsed in
    ('{"a":1},true ] x', False),
    ('{"a":1},"true"]', False),
    ('{"a":1},1]', False),
])
def test_strict_json(spark, line, ok):
    assert (_one(spark, strict_json_document, line, "string") is not None) == ok


def test_records_and_item_numbers(spark):
    rows = [("landing/products/load_date=2024-01-01/a.json.gz", 1, '[{"asin":"A"},{"asin":"B"}]'),
            ("landing/products/load_date=2024-01-01/a.json.gz", 2, '{"asin":"C"}'),
            ("landing/products/load_date=2024-01-01/a.json.gz", 3, '[{"asin":"D"}, 3]'),
            ("landing/products/load_date=2024-01-01/a.json.gz", 4, '"scalar"'),
            ("landing/products/load_date=2024-01-01/a.json.gz", 5, '[]'),
            ("landing/products/load_date=2024-01-01/a.json.gz", 6, '{"asin":"C"}')]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    out = sorted((r.line_no, r.item, r.status) for r in ingest.ingest_lines(lines).collect())
    assert out == [(1, 0, "valid"), (1, 1, "valid"), (2, 0, "valid"), (3, None, "invalid"),
                   (4, None, "invalid"), (6, 0, "valid")]
    arrays = sorted((r.line_no, r.elements) for r in ingest.array_lines(lines).collect())
    assert arrays == [(1, 2), (5, 0)]


def _stage(spark, line):
    lines = spark.createDataFrame([("landing/products/load_date=2024-01-01/a.json.gz", 1, line)],
                                  "file_path string, line_no long, line string")
    return staging.product_fields(ingest.ingest_lines(lines)).first()


@pytest.mark.parametrize("line, price, ok", [
    ('{"asin":"A","price":1.005}', Decimal("1.01"), True),
    ('{"asin":"A","price":12.345}', Decimal("12.35"), True),
    ('{"asin":"A","price":25}', Decimal("25.00"), True),
    ('{"asin":"A","price":9999.99}', Decimal("9999.99"), True),
    ('{"asin":"A","price":9999.995}', None, False),
    ('{"asin":"A","price":10000}', None, False),
    ('{"asin":"A","price":"12.50"}', None, False),
    ('{"asin":"A","price":true}', None, False),
    ('{"asin":"A","price":null}', None, True),
    ('{"asin":"A"}', None, True),
])
def test_price_typing(spark, line, price, ok):
    row = _stage(spark, line)
    assert (row.price, row.price_ok) == (price, ok)


def test_staging_keeps_source_text(spark):
    row = _stage(spark, '{"asin":"A","imurl":"x","brand":" Acme ","related":{"b":["Z"],"a":["É"]},'
                        '"salesRank":{"Toys":5},"categories":[[]]}')
    assert row.imurl is None                       # the key is imUrl, exactly
    assert row.brand == " Acme "
    assert row.related == '{"b":["Z"],"a":["É"]}'  # source key order, characters kept
    assert row.salesrank == '{"Toys":5}'
    assert row.categories == [[]]


@pytest.mark.parametrize("cats, want", [
    ([["Home", "Kitchen"]], "Home"), ([["Books"], ["Travel", "Maps"]], "Books"),
    ([["Shoes, Bags", "Men"]], "Shoes, Bags"), ([[]], None), ([], None), (None, None)])
def test_primary_category(spark, cats, want):
    assert _one(spark, primary_category, cats, "array<array<string>>") == want


@pytest.mark.parametrize("price, band, lo, hi", [
    (None, "NA", None, None),
    ("-1", "Below_100", "-9999.99", "99.99"), ("0", "Below_100", "-9999.99", "99.99"),
    ("0.99", "Below_100", "-9999.99", "99.99"), ("99.99", "Below_100", "-9999.99", "99.99"),
    ("100", "Below_200", "100.00", "199.99"), ("199.99", "Below_200", "100.00", "199.99"),
    ("200", "Below_300", "200.00", "299.99"), ("999.99", "Below_1000", "900.00", "999.99"),
    ("1000", "Above_1000", "1000.00", "9999999.00"), ("9999.99", "Above_1000", "1000.00", "9999999.00")])
def test_price_bands(spark, price, band, lo, hi):
    df = spark.createDataFrame([(Decimal(price) if price else None,)], "p decimal(6,2)")
    name = df.select(price_band(F.col("p")).alias("n")).first().n
    assert name == band
    b_lo, b_hi = band_bounds(F.lit(name))
    got = df.select(b_lo.alias("lo"), b_hi.alias("hi")).first()
    assert (got.lo, got.hi) == ((Decimal(lo) if lo else None), (Decimal(hi) if hi else None))
    if price is not None:
        assert got.lo <= Decimal(price) <= got.hi


@pytest.mark.parametrize("votes, ratio, score", [
    ([2, 3], "0.67", 1), ([0, 0], "0.00", 0), ([1, 3], "0.33", 0), ([1, 2], "0.50", 1),
    ([3, 0], "3.00", 3), ([23, 40], "0.58", 1), ([99, 200], "0.50", 1), (None, None, None),
    ([1], None, None), ([1, 2, 3], None, None)])
def test_helpfulness(spark, votes, ratio, score):
    df = spark.createDataFrame([(votes,)], "h array<bigint>")
    got = df.select(helpful_ratio(F.col("h")).alias("r"), helpful_score(F.col("h")).alias("s")).first()
    assert got.r == (Decimal(ratio) if ratio else None)
    assert got.s == score


@pytest.mark.parametrize("text, day", [
    ("09 13, 2009", dt.date(2009, 9, 13)), ("3 7, 2014", dt.date(2014, 3, 7)),
    ("02 29, 2012", dt.date(2012, 2, 29)), ("02 30, 2012", None), ("13 1, 2012", None), (None, None)])
def test_review_dates(spark, text, day):
    assert _one(spark, review_date, text, "string") == day


def test_load_date_from_path(spark):
    assert _one(spark, load_date_of_path, "landing/reviews/load_date=2014-03-01/r.json.gz",
                "string") == dt.date(2014, 3, 1)
    assert _one(spark, load_date_of_path, "landing/reviews/r.json.gz", "string") is None

"""The Spark tables against the plain-Python model, on the small and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewhouse.plans import reports
from reviewhouse.plans.model import Warehouse
from tests import brute_force


@pytest.fixture(scope="module", params=["small", "odd"])
def pair(request, spark, small_dir, odd_dir):
    folder = small_dir if request.param == "small" else odd_dir
    return Warehouse(spark, folder), brute_force.build(folder)


def _keys(rows, cols):
    return sorted((tuple(r[c] for c in cols) for r in rows), key=repr)


def test_ingest_statuses(pair):
    wh, bf = pair
    cols = ["file_path", "line_no", "item", "status"]
    got = _keys([r.asDict() for r in wh.product_records.select(*cols).collect()], cols)
    assert got == _keys(bf["product_records"], cols)
    got = _keys([r.asDict() for r in wh.review_records.select(*cols).collect()], cols)
    assert got == _keys(bf["review_records"], cols)


def test_staged_products(pair):
    wh, bf = pair
    cols = ["file_path", "line_no", "item", "asin", "title", "price", "imurl", "brand", "categories"]
    got = sorted(map(str, _keys([r.asDict() for r in wh.stage_products.select(*cols).collect()], cols)))
    want = sorted(map(str, _keys(bf["stage_products"], cols)))
    assert got == want


def test_staged_reviews(pair):
    wh, bf = pair
    cols = ["file_path", "line_no", "item", "asin", "reviewerid", "reviewername", "helpful", "rating",
            "reviewtext", "summary", "reviewtime", "unixreviewtime"]
    got = sorted(map(str, _keys([r.asDict() for r in wh.stage_reviews.select(*cols).collect()], cols)))
    want = sorted(map(str, _keys(bf["stage_reviews"], cols)))
    assert got == want


def test_product_dimension(pair):
    wh, bf = pair
    cols = ["product_id", "asin", "title", "price", "url", "brand", "category", "record_start_date",
            "record_end_date", "active_flag"]
    got = [r.asDict() for r in wh.dim_product.collect()]
    assert _keys(got, cols[1:]) == _keys(bf["dim_product"], cols[1:])
    ids = [r["product_id"] for r in got]
    assert len(ids) == len(set(ids))
    # Versions opened later get larger ids.
    by_date = {}
    for r in got:
        by_date.setdefault(r["record_start_date"], []).append(r["product_id"])
    dates = sorted(by_date)
    for a, b in zip(dates, dates[1:]):
        assert max(by_date[a]) < min(by_date[b])


def test_fact_and_rejects(pair):
    wh, bf = pair
    cols = ["file_path", "line_no", "item", "asin", "helpful", "helpful_ratio", "reviewtime", "rating",
            "created_date"]
    got = [r.asDict() for r in wh.fact.select(*cols, "review_id").collect()]
    assert _keys(got, cols) == _keys(bf["facts"], cols)
    assert len({r["review_id"] for r in got}) == len(got)
    rcols = ["file_path", "line_no", "item", "feed", "load_date", "reason"]
    got = [r.asDict() for r in wh.rejects.select(*rcols).collect()]
    assert sorted(map(str, _keys(got, rcols))) == sorted(map(str, _keys(bf["rejects"], rcols)))


def test_staged_reviews_are_facts_plus_rejects(pair):
    wh, _ = pair
    staged = wh.stage_reviews.count()
    facts = wh.fact_rows.count()
    rejects = wh.rejects.where((F.col("feed") == "reviews") & (F.col("reason") != "invalid_json")).count()
    assert staged == facts + rejects


def test_brand_preference(pair):
    wh, bf = pair
    got = [tuple(r) for r in reports.brand_preference_of(wh).collect()]
    assert got == brand_preference_expected(bf)


def brand_preference_expected(bf):
    return [tuple(r) for r in brute_force.brand_preference(bf)]

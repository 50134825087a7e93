"""Two hand-written batches end to end: reports, versions, the load job and recovery.

Every record here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from reviewhouse.plans import reports
from reviewhouse.plans.model import Warehouse

BATCH1_PRODUCTS = [
    '{"asin":"P1","title":"Kettle","price":25.00,"imUrl":"u1","brand":"Acme","categories":[["Home","Kitchen"]],'
    '"related":{"also_bought":["P2"]},"salesRank":{"Home":7}}',
    '{"asin":"P2","price":150.00,"imUrl":"u2","brand":"Bolt","categories":[["Home","Garden"]]}',
    '{"asin":"P3","title":"Novel","price":12.50,"imUrl":"u3","categories":[["Books"]]}',
    '{"asin":"P4","title":"Atlas","price":40.00,"imUrl":"u4","brand":"Cart","categories":[["Books"],["Travel","Maps"]]}',
    '{"asin":"P5","title":"Boots","price":99.50,"imUrl":"u5","brand":"Dune","categories":[["Shoes, Bags","Men"]]}',
    '{"asin":"P6","title":"Lamp","price":null,"imUrl":"u6","brand":"Acme","categories":[["Home","Light"]]}',
    '{"asin":"P7","title":"Clip","price":0.99,"imUrl":"u7","brand":"Bolt","categories":[["Home","Office"]]}',
    '{"asin":"P8","title":"Crate","price":10.00,"imUrl":"u8","brand":"Echo"}',
]
BATCH1_REVIEWS = [
    '{"reviewerID":"U1","asin":"P1","overall":5,"helpful":[2,3],"reviewTime":"09 13, 2009","reviewerName":"Zoë",'
    '"reviewText":"Boils fast.","summary":"Good","unixReviewTime":1252800000}',
    '{"reviewerID":"U2","asin":"P1","overall":1,"helpful":[0,0],"reviewTime":"01 2, 2014"}',
    '{"reviewerID":"U3","asin":"P2","overall":5,"helpful":[1,3],"reviewTime":"02 29, 2012"}',
    '{"reviewerID":"U4","asin":"P2","overall":5,"helpful":[1,2],"reviewTime":"12 31, 2013"}',
    '{"reviewerID":"U5","asin":"P3","overall":4,"helpful":[10,12],"reviewTime":"03 5, 2013"}',
    '{"reviewerID":"U6","asin":"P4","overall":1,"helpful":[3,0],"reviewTime":"03 6, 2013"}',
    '{"reviewerID":"U7","asin":"P4","overall":5}',
    '{"reviewerID":"U8","asin":"P5","overall":5,"helpful":[23,40],"reviewTime":"03 8, 2013"}',
    '{"reviewerID":"U9","asin":"P6","overall":5,"helpful":[1,1],"reviewTime":"03 9, 2013"}',
    '{"reviewerID":"U10","asin":"P7","overall":3,"helpful":[99,200],"reviewTime":"03 10, 2013"}',
    '{"reviewerID":"U11","asin":"P8","overall":2,"helpful":[0,1],"reviewTime":"03 11, 2013"}',
    '{"reviewerID":"U12","asin":"PX","overall":5,"helpful":[0,1],"reviewTime":"03 12, 2013"}',
]
BATCH2_PRODUCTS = [
    '{"asin":"P1","title":"Kettle","price":30.00,"imUrl":"u1","brand":"Acme","categories":[["Home","Kitchen"]]}',
    '{"asin":"P2","price":150.00,"imUrl":"u2","brand":"Bolt","categories":[["Home","Garden"]]}',
    '{"asin":"P3","title":"Novel","price":12.50,"imUrl":"u3b","categories":[["Books"]]}',
    '{"asin":"P4","title":"World Atlas","price":40.00,"imUrl":"u4","brand":"Cart","categories":[["Books"],["Travel","Maps"]]}',
    '{"asin":"P6","title":"Lamp","price":20.00,"imUrl":"u6","brand":"Acme","categories":[["Home","Light"]]}',
    '{"asin":"P9","title":"Piano","price":1100.00,"imUrl":"u9","brand":"Fort","categories":[["Music","Keys"]]}',
    '{"asin":"P9","title":"Piano","price":1200.00,"imUrl":"u9","brand":"Fort","categories":[["Music","Keys"]]}',
]
D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
MTIME = dt.datetime(2024, 1, 1, 3, 0)


def _lines(spark, feed, batches):
    rows = []
    for d, lines in batches:
        path = f"landing/{feed}/load_date={d.isoformat()}/part-0.json.gz"
        rows += [(path, 1000, MTIME, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, file_size long, file_mtime timestamp, "
                                       "line_no long, line string")


@pytest.fixture(scope="module")
def first_batch(spark):
    return Warehouse(spark, "unused", _lines(spark, "products", [(D1, BATCH1_PRODUCTS)]),
                     _lines(spark, "reviews", [(D1, BATCH1_REVIEWS)]))


@pytest.fixture(scope="module")
def both_batches(spark):
    return Warehouse(spark, "unused",
                     _lines(spark, "products", [(D1, BATCH1_PRODUCTS), (D2, BATCH2_PRODUCTS)]),
                     _lines(spark, "reviews", [(D1, BATCH1_REVIEWS)]))


def test_first_batch_tables(first_batch):
    wh = first_batch
    assert wh.current_products.count() == 8
    assert wh.current_products.where(F.col("asin") == "P2").first().title == "No Name"
    assert sorted(wh.dim_category.select("category").collect(), key=repr) == sorted(
        [(None,), ("Home",), ("Books",), ("Shoes, Bags",)], key=repr)
    assert sorted(r.price_bucket_name for r in wh.dim_band.collect()) == ["Below_100", "Below_200", "NA"]
    facts = {r.reviewerid: r for r in wh.fact.collect()}
    assert sorted(facts) == sorted(f"U{i}" for i in range(1, 11))
    assert (facts["U6"].helpful_ratio, facts["U6"].helpful) == (Decimal("3.00"), 3)
    assert (facts["U7"].helpful_ratio, facts["U7"].reviewtime) == (None, None)
    rejects = {(r.reason) for r in wh.rejects.collect()}
    assert rejects == {"no_category", "no_product"}


def test_first_batch_reports(spark, first_batch):
    wh = first_batch
    assert [tuple(r) for r in reports.brand_preference_of(wh).collect()] == [
        ("Home", "Bolt", 3, 2, 0, None), ("Home", "Acme", 3, 2, 1, 2.0), ("Books", "Cart", 2, 1, 1, 1.0),
        ("Books", None, 1, 0, 0, None), ("Shoes, Bags", "Dune", 1, 1, 0, None)]
    bands = {r.price_bucket_name: r.price_bucket_id for r in wh.dim_band.collect()}
    per_band = (wh.latest_facts.groupBy("price_bucket_id").count().collect())
    names = {v: k for k, v in bands.items()}
    assert sorted((names[r.price_bucket_id], r["count"]) for r in per_band) == [
        ("Below_100", 7), ("Below_200", 2), ("NA", 1)]


def test_second_batch_versions(both_batches):
    dim = {(r.asin, r.record_start_date): r for r in both_batches.dim_product.collect()}
    assert len(dim) == 12
    assert sum(r.active_flag for r in dim.values()) == 9
    for asin in ("P1", "P3", "P6"):
        old, new = dim[(asin, D1)], dim[(asin, D2)]
        assert (old.active_flag, old.record_end_date, new.active_flag) == (0, D2, 1)
    assert dim[("P1", D1)].price == Decimal("25.00")          # closed rows keep their values
    assert dim[("P4", D1)].title == "World Atlas"              # untracked change: in place
    assert dim[("P9", D2)].price == Decimal("1200.00")         # the later record wins
    later = [r.product_id for r in dim.values() if r.record_start_date == D2]
    earlier = [r.product_id for r in dim.values() if r.record_start_date == D1]
    assert min(later) > max(earlier)


def test_second_batch_dimensions_keep_ids(first_batch, both_batches):
    before = {r.category: r.category_id for r in first_batch.dim_category.collect()}
    after = {r.category: r.category_id for r in both_batches.dim_category.collect()}
    assert all(after[k] == v for k, v in before.items())
    assert after["Music"] > max(before.values())
    assert "Above_1000" in {r.price_bucket_name for r in both_batches.dim_band.collect()}


def _table(store, name, cols):
    return sorted((tuple(r) for r in store.published(name).select(*cols).collect()), key=repr)

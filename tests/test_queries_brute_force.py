"""Aggregate queries against plain-Python versions built on the independent model."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from reviewhouse.plans import analytics, catalogue, quality, reports, tables
from tests import brute_force as bf


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, small_dir, odd_dir):
    folder = small_dir if request.param == "small" else odd_dir
    return folder, bf.build(folder)


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def _approx(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


def _category_of(m, f):
    return f["category"]


def test_top_categories(spark, case):
    folder, m = case
    c = Counter(f["category"] for f in m["facts"] if f["created_date"] == m["latest"])
    want = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [tuple(r) for r in reports.top_categories(spark, folder).collect()] == want


def test_reviews_by_price_bucket(spark, case):
    folder, m = case
    c = Counter(f["band"] for f in m["facts"] if f["created_date"] == m["latest"])
    assert _rows(reports.reviews_by_price_bucket(spark, folder)) == sorted(c.items(), key=repr)


def test_top_brand_per_category(spark, case):
    folder, m = case
    c = Counter((f["category"], f["brand"]) for f in m["facts"] if f["created_date"] == m["latest"] and f["active"])
    best = defaultdict(int)
    for (cat, _), n in c.items():
        best[cat] = max(best[cat], n)
    rows = [(cat, brand, n) for (cat, brand), n in c.items() if n == best[cat]]
    rows.sort(key=lambda r: (-r[2], r[0], r[1] is not None, r[1] or ""))
    assert [tuple(r) for r in reports.top_brand_per_category(spark, folder).collect()] == rows[:10]


def test_category_review_trend(spark, case):
    folder, m = case
    g = defaultdict(list)
    for f in m["facts"]:
        g[(f["category"], f["created_date"])].append(f["rating"])
    want = [(c, d, len(v), (float(sum(x for x in v if x is not None) / len([x for x in v if x is not None]))
                           if any(x is not None for x in v) else None)) for (c, d), v in g.items()]
    assert _approx(_rows(analytics.category_review_trend(spark, folder))) == _approx(want)


def test_review_volume_by_month(spark, case):
    folder, m = case
    g = defaultdict(lambda: [0, set()])
    for f in m["facts"]:
        month = f["reviewtime"].replace(day=1) if f["reviewtime"] else None
        g[month][0] += 1
        if f["reviewerid"] is not None:
            g[month][1].add(f["reviewerid"])
    want = [(k, n, len(s)) for k, (n, s) in g.items()]
    assert _rows(analytics.review_volume_by_month(spark, folder)) == sorted(want, key=repr)


def test_reviewer_activity(spark, case):
    folder, m = case
    g = defaultdict(list)
    for f in m["facts"]:
        if f["reviewerid"] is not None:
            g[f["reviewerid"]].append(f)
    rows = []
    for rid, fs in g.items():
        days = [f["reviewtime"] for f in fs if f["reviewtime"]]
        rows.append((rid, len(fs), len({f["asin"] for f in fs}), min(days, default=None), max(days, default=None)))
    rows.sort(key=lambda r: (-r[1], r[0]))
    assert [tuple(r) for r in analytics.reviewer_activity(spark, folder).collect()] == rows[:100]


def test_most_helpful_reviews(spark, case):
    folder, m = case
    g = defaultdict(list)
    for f in m["facts"]:
        if f["helpful_ratio"] is not None:
            g[f["category"]].append(f)
    want = []
    for cat, fs in g.items():
        fs.sort(key=lambda f: (-f["helpful_ratio"], f["file_path"], f["line_no"], f["item"]))
        want += [(cat, i + 1, f["file_path"], f["line_no"], f["item"]) for i, f in enumerate(fs[:3])]
    got = analytics.most_helpful_reviews(spark, folder)
    assert _rows(got, ["product_category", "position", "file_path", "line_no", "item"]) == sorted(want, key=repr)


def test_duplicate_reviews(spark, case):
    folder, m = case
    keys = ["asin", "reviewerid", "reviewername", "helpful", "rating", "reviewtext", "summary", "reviewtime",
            "unixreviewtime"]
    g = defaultdict(list)
    for r in m["stage_reviews"]:
        g[repr(tuple(r[k] for k in keys))].append(r["load_date"])
    want = sorted((len(v), len(set(v)), min(v)) for v in g.values() if len(v) > 1)
    got = sorted((r.copies, r.batches, r.first_load_date) for r in quality.duplicate_reviews(spark, folder).collect())
    assert got == want


def test_reviewer_name_variants(spark, case):
    folder, m = case
    g = defaultdict(list)
    for r in m["stage_reviews"]:
        if r["reviewerid"] is not None:
            g[r["reviewerid"]].append(r["reviewername"])
    want = [(k, len(set(v)), len(v)) for k, v in g.items() if len(set(v)) >= 2]
    assert _rows(analytics.reviewer_name_variants(spark, folder)) == sorted(want, key=repr)


def test_unknown_product_reviews(spark, case):
    folder, m = case
    known = {r["asin"] for r in m["stage_products"] if r["asin"] is not None}
    g = defaultdict(list)
    for r in m["stage_reviews"]:
        if r["asin"] is not None and r["asin"] not in known:
            g[r["asin"]].append(r["load_date"])
    want = [(a, len(v), min(v)) for a, v in g.items()]
    assert _rows(quality.unknown_product_reviews(spark, folder)) == sorted(want, key=repr)


def test_late_and_future_reviews(spark, case):
    folder, m = case
    dates = sorted({r["load_date"] for r in m["product_records"] + m["review_records"]})
    prev = {d: (dates[i - 1] if i else None) for i, d in enumerate(dates)}
    g = defaultdict(list)
    future = []
    for r in m["stage_reviews"]:
        day = bf.review_day(r["reviewtime"])
        if day in (None, "bad"):
            continue
        g[r["load_date"]].append(day)
        if day > r["load_date"]:
            future.append((r["file_path"], r["line_no"], r["item"], r["load_date"], day, (day - r["load_date"]).days))
    want = [(d, len(v), sum(1 for x in v if prev[d] and x < prev[d]), max((d - x).days for x in v))
            for d, v in g.items()]
    assert _rows(quality.late_reviews(spark, folder)) == sorted(want, key=repr)
    assert _rows(quality.future_dated_reviews(spark, folder)) == sorted(future, key=repr)


def test_explicit_null_fields(spark, case):
    folder, m = case
    want = []
    for feed, recs in (("products", m["product_records"]), ("reviews", m["review_records"])):
        docs = [r["doc"] for r in recs if r["status"] == "valid"]
        for key in {k for d in docs for k in d}:
            present = sum(1 for d in docs if key in d and d[key] is not None)
            null = sum(1 for d in docs if key in d and d[key] is None)
            want.append((feed, key, present, null, len(docs) - present - null))
    assert _rows(quality.explicit_null_fields(spark, folder)) == sorted(want, key=repr)


def test_reject_summary_and_invalid_lines(spark, case):
    folder, m = case
    c = Counter((r["load_date"], r["feed"], r["reason"]) for r in m["rejects"])
    assert _rows(quality.reject_summary(spark, folder)) == sorted(((*k, v) for k, v in c.items()), key=repr)
    invalid = [(feed, r["file_path"], r["line_no"], r["load_date"], len(r["line"]))
               for feed, recs in (("products", m["product_records"]), ("reviews", m["review_records"]))
               for r in recs if r["status"] == "invalid"]
    assert _rows(quality.invalid_feed_lines(spark, folder)) == sorted(invalid, key=repr)


def test_price_history_and_changes(spark, case):
    folder, m = case
    g = defaultdict(list)
    for v in m["dim_product"]:
        g[v["asin"]].append(v)
    hist, changes = [], []
    for asin, vs in g.items():
        vs.sort(key=lambda v: v["record_start_date"])
        for i, v in enumerate(vs):
            prev = vs[i - 1]["price"] if i else None
            pct = (float((v["price"] - prev) / prev * 100) if v["price"] is not None and prev not in (None, 0)
                   else None)
            hist.append((asin, v["record_start_date"], i + 1, v["price"], prev, pct))
            if i:
                old = vs[i - 1]
                changes.append((asin, v["record_start_date"], old["price"], v["price"], old["url"], v["url"],
                                bf.differs(old["price"], v["price"]), bf.differs(old["url"], v["url"])))
    got = catalogue.price_history(spark, folder)
    assert _approx(_rows(got, ["asin", "record_start_date", "version_no", "price", "previous_price",
                               "price_change_pct"])) == _approx(hist)
    assert _rows(tables.product_changes(spark, folder)) == sorted(changes, key=repr)


def test_product_as_of(spark, case):
    folder, m = case
    day = dt.date(2014, 4, 15)
    want = [(v["asin"], v["price"], v["record_start_date"]) for v in m["dim_product"]
            if v["record_start_date"] <= day and (v["record_end_date"] is None or v["record_end_date"] > day)]
    assert _rows(tables.product_as_of(spark, folder), ["asin", "price", "record_start_date"]) == sorted(want, key=repr)


def test_catalogue_changes_per_batch(spark, case):
    folder, m = case
    dates = sorted({r["load_date"] for r in m["stage_products"]})
    first = {}
    for v in m["dim_product"]:
        first[v["asin"]] = min(first.get(v["asin"], v["record_start_date"]), v["record_start_date"])
    sent = defaultdict(Counter)
    for r in m["stage_products"]:
        if r["asin"] is not None:
            sent[r["load_date"]][r["asin"]] += 1
    want = []
    for d in dates:
        new = sum(1 for a, f in first.items() if f == d)
        changed = sum(1 for v in m["dim_product"] if v["record_end_date"] == d)
        absent = sum(1 for a, f in first.items() if f < d and a not in sent[d])
        repeated = sum(1 for a, n in sent[d].items() if n > 1)
        want.append((d, new, changed, absent, repeated))
    assert _rows(catalogue.catalogue_changes_per_batch(spark, folder)) == sorted(want, key=repr)


def test_helpfulness_and_length_by_rating(spark, case):
    folder, m = case
    g = defaultdict(list)
    for f in m["facts"]:
        g[f["rating"]].append(f)
    lengths = []
    for rating, fs in g.items():
        texts = [len(f["reviewtext"]) for f in fs if f["reviewtext"] is not None]
        lengths.append((rating, len(fs), len(texts), (sum(texts) / len(texts)) if texts else None,
                        max(texts, default=None)))
    assert _approx(_rows(analytics.review_length_by_rating(spark, folder))) == _approx(lengths)
    helpful = []
    for rating, fs in g.items():
        fs = [f for f in fs if f["helpful_ratio"] is not None]
        if fs:
            helpful.append((rating, len(fs), float(sum(f["helpful_ratio"] for f in fs) / len(fs)),
                            sum(1 for f in fs if f["helpful"] >= 1) / len(fs)))
    assert _approx(_rows(analytics.helpfulness_by_rating(spark, folder))) == _approx(helpful)


def test_average_rating_by_brand(spark, case):
    folder, m = case
    g = defaultdict(list)
    for f in m["facts"]:
        g[f["brand"]].append(f["rating"])
    want = []
    for brand, rs in g.items():
        rated = [r for r in rs if r is not None]
        want.append((brand, len(rs), len(rated), float(sum(rated) / len(rated)) if rated else None))
    assert _approx(_rows(analytics.average_rating_by_brand(spark, folder))) == _approx(want)


def test_brand_preference_history(spark, case):
    folder, m = case
    g = defaultdict(lambda: [0, 0, 0])
    for f in m["facts"]:
        x = g[(f["category"], f["brand"])]
        x[0] += 1
        x[1] += f["rating"] == 5
        x[2] += f["rating"] == 1
    rows = []
    for (cat, brand), (n, hi, lo) in g.items():
        ratio = None if lo == 0 else float((Decimal(hi) / Decimal(lo)).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP"))
        rows.append((cat, brand, n, hi, lo, ratio))
    rows.sort(key=lambda r: (-r[2], r[5] is not None, r[5] or 0, r[0], r[1] is not None, r[1] or ""))
    assert [tuple(r) for r in reports.brand_preference_history(spark, folder).collect()] == rows[:10]


def test_reviewer_day_bursts(spark, case):
    folder, m = case
    g = defaultdict(list)
    for f in m["facts"]:
        if f["reviewerid"] is not None and f["reviewtime"] is not None:
            g[(f["reviewerid"], f["reviewtime"])].append(f)
    want = []
    for (rid, day), fs in g.items():
        if len(fs) >= 3:
            rated = [f["rating"] for f in fs if f["rating"] is not None]
            want.append((rid, day, len(fs), len({f["asin"] for f in fs}),
                         float(sum(rated) / len(rated)) if rated else None))
    assert _approx(_rows(analytics.reviewer_day_bursts(spark, folder))) == _approx(want)

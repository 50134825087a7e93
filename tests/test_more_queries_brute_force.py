"""More queries against plain-Python versions built on the independent model."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from reviewhouse.plans import analytics, catalogue, quality
from tests import brute_force as bf
from tests.test_queries_brute_force import _approx, _rows


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, small_dir, odd_dir):
    folder = small_dir if request.param == "small" else odd_dir
    return folder, bf.build(folder)


def _latest_winner_docs(m):
    latest = max(r["load_date"] for r in m["stage_products"])
    staged = {(r["file_path"], r["line_no"], r["item"]) for r in m["stage_products"]
              if r["load_date"] == latest and r["asin"] is not None}
    docs = {}
    for rec in sorted((r for r in m["product_records"] if r["status"] == "valid"),
                      key=lambda r: (r["file_path"], r["line_no"], r["item"])):
        if (rec["file_path"], rec["line_no"], rec["item"]) in staged:
            docs[rec["doc"]["asin"]] = rec["doc"]
    return docs


def test_sales_rank_leaders(spark, case):
    folder, m = case
    entries = defaultdict(list)
    for asin, doc in _latest_winner_docs(m).items():
        ranks = doc.get("salesRank")
        if isinstance(ranks, dict):
            for cat, rank in ranks.items():
                if isinstance(rank, int) and not isinstance(rank, bool):
                    entries[cat].append((rank, asin))
    want = [(cat, i + 1, asin, rank) for cat, es in entries.items()
            for i, (rank, asin) in enumerate(sorted(es)[:5])]
    assert _rows(catalogue.sales_rank_leaders(spark, folder)) == sorted(want, key=repr)


def test_co_bought_leaders(spark, case):
    folder, m = case
    listed = Counter()
    for asin, doc in _latest_winner_docs(m).items():
        related = doc.get("related")
        items = related.get("also_bought") if isinstance(related, dict) else None
        if isinstance(items, list):
            listed.update({x for x in items if isinstance(x, str) and x != asin})
    want = sorted(listed.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert [tuple(r) for r in catalogue.co_bought_leaders(spark, folder).collect()] == want


def test_brand_name_variants(spark, case):
    folder, m = case
    per_text = Counter(r["brand"] for r in m["stage_products"] if r["brand"] is not None)
    groups = defaultdict(set)
    for text in per_text:
        groups[text.strip(" ").lower()].add(text)
    want = [(t, norm, per_text[t]) for norm, texts in groups.items() if len(texts) >= 2 for t in texts]
    assert _rows(catalogue.brand_name_variants(spark, folder)) == sorted(want, key=repr)


def test_category_price_profile(spark, case):
    folder, m = case
    g = defaultdict(list)
    for v in m["dim_product"]:
        if v["active_flag"] == 1:
            g[(v["category"], bf.price_band(v["price"]))].append(v["price"])
    want = []
    for (cat, band), ps in g.items():
        real = [p for p in ps if p is not None]
        want.append((cat, band, len(ps), min(real, default=None), max(real, default=None)))
    assert _rows(catalogue.category_price_profile(spark, folder)) == sorted(want, key=repr)


def test_products_without_reviews(spark, case):
    folder, m = case
    reviewed = {f["asin"] for f in m["facts"]}
    want = [(v["asin"], v["category"], v["brand"]) for v in m["dim_product"]
            if v["active_flag"] == 1 and v["asin"] not in reviewed]
    assert _rows(catalogue.products_without_reviews(spark, folder)) == sorted(want, key=repr)


def test_untracked_changes_and_price_summary(spark, case):
    folder, m = case
    winners = defaultdict(dict)
    for row in sorted(m["stage_products"], key=lambda r: (r["file_path"], r["line_no"], r["item"])):
        if row["asin"] is not None:
            winners[row["load_date"]][row["asin"]] = row
    dates = sorted(winners)
    active, want = {}, []
    for d in dates:
        counts = [0, 0, 0]
        for asin, w in winners[d].items():
            new = (w["title"] if w["title"] is not None else "No Name", w["brand"], bf.primary(w["categories"]))
            cur = active.get(asin)
            if cur is not None and not bf.differs(cur["price"], w["price"]) and not bf.differs(cur["url"], w["imurl"]):
                for i in range(3):
                    counts[i] += bf.differs(cur["attrs"][i], new[i])
            active[asin] = {"price": w["price"], "url": w["imurl"], "attrs": new}
        if d != dates[0]:
            want.append((d, *counts))
    assert _rows(catalogue.untracked_attribute_changes(spark, folder)) == sorted(want, key=repr)

    by_asin = defaultdict(list)
    for v in m["dim_product"]:
        by_asin[v["asin"]].append(v)
    g = defaultdict(list)
    for vs in by_asin.values():
        vs.sort(key=lambda v: v["record_start_date"])
        for prev, v in zip(vs, vs[1:]):
            if bf.differs(prev["price"], v["price"]):
                g[(v["record_start_date"], v["category"])].append((prev["price"], v["price"]))
    summary = []
    for (d, cat), pairs in g.items():
        pcts = [float((b - a) / a * 100) for a, b in pairs if a is not None and b is not None and a != 0]
        summary.append((d, cat, len(pairs), sum(1 for a, b in pairs if a is not None and b is not None and b > a),
                        sum(pcts) / len(pcts) if pcts else None))
    assert _approx(_rows(catalogue.price_change_summary(spark, folder))) == _approx(summary)


def test_raw_feed_profile_and_array_lines(spark, case):
    folder, m = case
    want, arrays = [], []
    for feed, table, recs in (("products", "product_feed", m["product_records"]),
                              ("reviews", "review_feed", m["review_records"])):
        lines = bf.read_lines(folder, table)
        g = defaultdict(lambda: {"files": set(), "lines": 0, "invalid": 0, "records": 0, "asins": set()})
        for line in lines:
            x = g[bf.load_date_of(line["file_path"])]
            x["files"].add(line["file_path"])
            x["lines"] += 1
        for r in recs:
            x = g[r["load_date"]]
            if r["status"] == "invalid":
                x["invalid"] += 1
            else:
                x["records"] += 1
                asin = r["doc"].get("asin")
                if asin is not None:
                    x["asins"].add(bf._str(asin))
        want += [(feed, d, len(x["files"]), x["lines"], x["invalid"], x["records"], len(x["asins"]))
                 for d, x in g.items()]
        for line in lines:
            text = line["line"].lstrip(" \t\n\r")
            if text.startswith("["):
                try:
                    value = bf.strict_load(line["line"])
                except bf.Invalid:
                    continue
                if all(isinstance(v, dict) for v in value):
                    arrays.append((feed, line["file_path"], line["line_no"], len(value)))
    assert _rows(quality.raw_feed_profile(spark, folder)) == sorted(want, key=repr)
    assert _rows(quality.array_lines(spark, folder)) == sorted(arrays, key=repr)


def test_rating_distribution_and_product_counts(spark, case):
    folder, m = case
    g = defaultdict(Counter)
    for f in m["facts"]:
        g[f["category"]][f["rating"]] += 1
    want = [(cat, rating, n, n / sum(c.values())) for cat, c in g.items() for rating, n in c.items()]
    assert _approx(_rows(analytics.rating_distribution_by_category(spark, folder))) == _approx(want)
    per = defaultdict(list)
    for f in m["facts"]:
        per[f["asin"]].append(f["rating"])
    rows = []
    for asin, rs in per.items():
        rated = [r for r in rs if r is not None]
        rows.append((asin, len(rs), float(sum(rated) / len(rated)) if rated else None))
    rows.sort(key=lambda r: (-r[1], r[0]))
    assert _approx([tuple(r) for r in analytics.product_review_counts(spark, folder).collect()]) == \
        _approx(rows[:20])


def test_decimal_prices_round_trip():
    assert bf.typed_price({"price": Decimal("1.005")}) == (Decimal("1.01"), True)


def _drift_rows(winner_batches):
    """Plain-Python drift: winners per date in order, compared with the asin's previous winner."""
    previous, want = {}, []
    for d in sorted(winner_batches):
        for asin, (brand, category) in winner_batches[d].items():
            before = previous.get(asin)
            if before is not None:
                for field, old, new in (("brand", before[0], brand), ("category", before[1], category)):
                    if (old is not None and new is not None and old != new
                            and old.strip(" ").lower() == new.strip(" ").lower()):
                        want.append((d, asin, field, old, new))
            previous[asin] = (brand, category)
    return sorted(want, key=repr)


def test_dimension_drift(spark, case):
    folder, m = case
    winners = defaultdict(dict)
    for row in sorted(m["stage_products"], key=lambda r: (r["file_path"], r["line_no"], r["item"])):
        if row["asin"] is not None:
            winners[row["load_date"]][row["asin"]] = (row["brand"], bf.primary(row["categories"]))
    assert _rows(catalogue.dimension_drift(spark, folder)) == _drift_rows(winners)

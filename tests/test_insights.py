"""Insight queries against plain-Python versions built on the independent model."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import combinations

import pytest
import regex

from reviewhouse.plans import insights
from tests import brute_force as bf
from tests.test_queries_brute_force import _approx, _rows


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, small_dir, odd_dir):
    folder = small_dir if request.param == "small" else odd_dir
    return folder, bf.build(folder)


def _mean(ratings):
    rated = [r for r in ratings if r is not None]
    return float(sum(rated)) / len(rated) if rated else None


def test_category_tree_rollup(spark, case):
    folder, m = case
    latest, ratings, nodes = {}, defaultdict(list), defaultdict(set)
    for row in sorted(m["stage_products"], key=lambda r: (r["load_date"], r["file_path"], r["line_no"], r["item"])):
        latest[row["asin"]] = row["categories"]
    for f in m["facts"]:
        ratings[f["asin"]].append(f["rating"])
    for asin, paths in latest.items():
        for path in paths or [] if asin is not None else []:
            for depth in range(1, len(path) + 1):
                nodes[tuple(path[:depth])].add(asin)
    want = []
    for path, asins in nodes.items():
        own = [r for asin in asins for r in ratings[asin]]
        want.append((path, len(path), len(asins), len(own), _mean(own)))
    found = [(tuple(r.path), *r[1:]) for r in insights.category_tree_rollup(spark, folder).collect()]
    assert _approx(found) == _approx(want)


def test_price_change_effect(spark, case):
    folder, m = case
    ratings, versions = defaultdict(list), defaultdict(list)
    for f in m["facts"]:
        ratings[f["product_id"]].append(f["rating"])
    for v in m["dim_product"]:
        versions[v["asin"]].append(v)
    want = []
    for asin, own in versions.items():
        periods = []
        for v in sorted(own, key=lambda v: v["record_start_date"]):
            if not periods or bf.differs(periods[-1][1], v["price"]):
                periods.append((v["record_start_date"], v["price"], []))
            periods[-1][2].extend(ratings[v["product_id"]])
        want += [(asin, new[0], old[1], new[1], len(old[2]), len(new[2]), _mean(old[2]), _mean(new[2]))
                 for old, new in zip(periods, periods[1:])]
    assert want and _approx(_rows(insights.price_change_effect(spark, folder))) == _approx(want)


def test_complaint_terms(spark, case):
    folder, m = case
    totals, words = Counter(), defaultdict(Counter)
    for f in m["facts"]:
        if f["rating"] in (1, 5) and f["reviewtext"] is not None:
            totals[f["category"], int(f["rating"])] += 1
            for word in set(regex.findall(r"\p{L}+", f["reviewtext"].lower())):
                words[f["category"]][word, int(f["rating"])] += 1
    want = []
    for category, counts in words.items():
        ones, fives = totals[category, 1], totals[category, 5]
        ranked = []
        for word in {w for w, _ in counts} if ones and fives else ():
            excess = Fraction(counts[word, 1], ones) - Fraction(counts[word, 5], fives)
            rounded = (Decimal(excess.numerator) / excess.denominator).quantize(Decimal("0.000001"), ROUND_HALF_UP)
            if rounded > 0:
                ranked.append((-rounded, word))
        want += [(category, at, word, counts[word, 1], counts[word, 5], float(-excess))
                 for at, (excess, word) in enumerate(sorted(ranked)[:20], 1)]
    assert want and _rows(insights.complaint_terms(spark, folder)) == sorted(want, key=repr)


def test_co_reviewed_products(spark, case):
    folder, m = case
    products, reviewers = defaultdict(set), defaultdict(set)
    for f in m["facts"]:
        if f["reviewerid"] is not None:
            products[f["reviewerid"]].add(f["asin"])
            reviewers[f["asin"]].add(f["reviewerid"])
    others = defaultdict(set)
    for own in products.values():
        for a, b in combinations(own, 2):
            others[a].add(b)
            others[b].add(a)
    want = []
    for asin, found in others.items():
        ranked = []
        for other in found:
            shared = len(reviewers[asin] & reviewers[other])
            ranked.append((-shared / len(reviewers[asin] | reviewers[other]), -shared, other))
        want += [(asin, at, other, -shared, -similarity) for at, (similarity, shared, other) in enumerate(sorted(ranked)[:10], 1)]
    assert want and _rows(insights.co_reviewed_products(spark, folder)) == sorted(want, key=repr)

"""Rival offers, best buys and rating shifts against plain comparisons of every pair or division.

Every record here is made up for the test, but for those of the given tables.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from reviewhouse.operators.dominance import aggregate_below
from reviewhouse.plans import tables
from reviewhouse.plans.offers import competing_offers, count_rivals, product_skyline, unbeaten
from reviewhouse.plans.rating_shifts import CUT_COST, cheapest_runs, rating_shift_points, shift_points

VERSIONS = "asin string, category string, price decimal(6,2), record_start_date date, record_end_date date"
FIRST = dt.date(2024, 1, 1)


def _rivals(versions):
    found = {}
    for v in versions:
        asin, category, price, start, end = v
        if price is None or category is None:
            continue
        rivals = [r for r in versions if r[0] != asin and r[1] == category and r[2] is not None
                  and 10 * abs(r[2] - price) <= abs(price)]
        present = [r for r in rivals if r[3] <= start and (r[4] is None or r[4] > start)]
        over_time = [r for r in rivals if (end is None or r[3] < end) and (r[4] is None or r[4] > start)]
        found[asin, start] = (category, price, len(present), sum(r[2] < price for r in present), len(over_time))
    return found


def _as_found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len({r[:2] for r in rows}) == len(rows)
    return {r[:2]: r[2:] for r in rows}


def test_rivals_equal_all_pairs(spark):
    rng = random.Random(4)
    versions = []
    for i in range(250):
        days = sorted(rng.sample(range(40), rng.randint(1, 4)))
        for start, end in itertools.zip_longest(days, days[1:] + ([50] if rng.random() < 0.3 else [])):
            price = rng.choice([None, Decimal("0.00"), Decimal("-9.95"), *[Decimal(rng.randint(900, 1400)) / 100] * 9])
            versions.append((f"P{i}", rng.choice(["Toys", "Toys", "Toys", "Books ", None]), price,
                             FIRST + dt.timedelta(start), end and FIRST + dt.timedelta(end)))
    assert _as_found(count_rivals(spark.createDataFrame(versions, VERSIONS))) == _rivals(versions)
    assert count_rivals(spark.createDataFrame([], VERSIONS)).count() == 0


def test_rivals_of_the_given_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        versions = [tuple(r) for r in tables.product_dimension(spark, folder).select(
            *[c.split()[0] for c in VERSIONS.split(", ")]).collect()]
        found = competing_offers(spark, folder)
        assert found.columns == ["asin", "record_start_date", "category", "price", "rivals_at_start", "cheaper_at_start",
                                 "rivals_over_time"]
        assert _as_found(found) == _rivals(versions)


def test_a_pass_takes_one_row_for_each_price(spark):
    """A group of many equal rows is merged before the ordered pass, and all of them are counted."""
    points = spark.range(20_000).selectExpr("'a' AS g", "int(id % 4) AS place", "int(id % 5) AS value", "1L AS n")
    asked = spark.createDataFrame([("a", b, v) for b in range(5) for v in range(-1, 6)], "g string, before int, up_to int")
    found = {(r.before, r.up_to): r.n or 0 for r in aggregate_below(points, asked, ["g"], {"n": F.sum}, 4).collect()}
    assert found == {(b, v): 1000 * b * min(v + 1, 5) for b in range(1, 5) for v in range(-1, 6)}


def _best(products):
    beats = lambda a, b: a[0] == b[0] and a[2] <= b[2] and a[3] >= b[3] and a[4] >= b[4] and a[2:] != b[2:]
    return {p[1] for p in products if not any(beats(q, p) for q in products)}


def test_best_buys_equal_all_pairs(spark):
    rng = random.Random(5)
    products = []
    for i in range(600):
        reviews = rng.choice([1, 2, 3, 6, rng.randint(1, 400)])
        products.append((rng.choice("AAAB"), f"P{i}", Decimal(rng.randint(-2, 60)) / 4, Decimal(rng.randint(reviews, 5 * reviews)), reviews))
    # means that differ only far behind the point, and two equal products
    products += [("C", "close", Decimal(1), Decimal(2_000_000_001), 1_000_000_000), ("C", "closer", Decimal(1), Decimal(2_000_000_003), 1_000_000_001),
                 ("C", "same", Decimal(1), Decimal(2_000_000_003), 1_000_000_001)]
    schema = "category string, asin string, price decimal(6,2), rating_sum decimal(16,2), reviews long"
    found = [r.asin for r in unbeaten(spark.createDataFrame(products, schema)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _best([(c, a, p, Fraction(s) / n, n) for c, a, p, s, n in products])
    assert unbeaten(spark.createDataFrame([], schema)).count() == 0


def test_best_buys_of_the_given_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        ratings = {}
        for r in tables.review_fact(spark, folder).where("rating IS NOT NULL").select("asin", "rating").collect():
            ratings.setdefault(r.asin, []).append(r.rating)
        products = [(r.category, r.asin, r.price, Fraction(sum(ratings[r.asin])) / len(ratings[r.asin]), len(ratings[r.asin]))
                    for r in tables.current_products(spark, folder).collect()
                    if r.asin in ratings and r.price is not None and r.category is not None]
        found = {tuple(r) for r in product_skyline(spark, folder).collect()}
        best = _best(products)
        assert {r[:3] + r[4:] for r in found} == {(c, a, p, n) for c, a, p, _, n in products if a in best}


def _cheapest(days):
    """First days of the runs of the cheapest division, by trying all."""
    def cost(cuts):
        total = CUT_COST * len(cuts)
        for a, b in itertools.pairwise([0, *cuts, len(days)]):
            run = [Fraction(x) for day in days[a:b] for x in day]
            total += sum((x - sum(run) / len(run)) ** 2 for x in run)
        return total
    divisions = [c for k in range(len(days)) for c in itertools.combinations(range(1, len(days)), k)]
    return [0, *min(divisions, key=lambda c: (cost(c), len(c), c)), len(days)]


def test_runs_equal_the_best_of_all_divisions():
    rng = random.Random(6)
    cut = 0
    for _ in range(60):
        level = [rng.choice([1, 5]) for _ in range(3)]
        days = [[rng.choice([level[i // 3], rng.randint(1, 5)]) for _ in range(rng.randint(2, 14))] for i in range(rng.randint(1, 9))]
        sums = [np.array([float(sum(x ** p for x in day)) for day in days]) for p in (0, 1, 2)]
        assert cheapest_runs(*sums) == _cheapest(days)
        cut += len(_cheapest(days)) > 2
    assert cut > 20
    # two days could stand on either side at the same cost: the earlier cut wins
    even = [[1] * 20, [3] * 2, [5] * 20]
    assert cheapest_runs(*[np.array([float(sum(x ** p for x in day)) for day in even]) for p in (0, 1, 2)]) == _cheapest(even) == [0, 1, 3]


def test_shifts_of_a_product(spark):
    day = lambda n: FIRST + dt.timedelta(n)
    rows = [("down", day(n), 5.0 if n < 20 else 1.0) for n in range(0, 40, 2)] * 2 + [("level", day(n), 4.0) for n in range(30)]
    rows += [("down", None, 1.0), ("down", day(1), None), (None, day(1), 1.0), ("one day", day(1), 1.0)]
    rows += [("one day", day(1), 5.0)] * 40
    found = shift_points(spark.createDataFrame(rows, "asin string, reviewtime date, rating double"))
    assert [tuple(r) for r in found.collect()] == [("down", day(20), 20, 20, 5.0, 1.0)]


def test_shifts_of_the_given_tables(spark, small_dir, odd_dir):
    """Every product's runs are cheaper than without any one of their cuts, and hold all its ratings."""
    for folder in (small_dir, odd_dir):
        found = rating_shift_points(spark, folder)
        assert found.columns == ["asin", "shift_date", "reviews_before", "reviews_after", "avg_rating_before", "avg_rating_after"]
        for r in found.collect():
            merged = r.reviews_before * r.reviews_after / (r.reviews_before + r.reviews_after)
            assert merged * (r.avg_rating_before - r.avg_rating_after) ** 2 > CUT_COST

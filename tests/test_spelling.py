"""Similar names against the distance of every pair.  Most names are made up for the test."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from reviewhouse.operators.spelling import similar_names
from reviewhouse.plans import tables
from reviewhouse.plans.catalogue import brand_spelling_clusters


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def _pairs(names):
    close = ((a, b, _edits(a, b)) for a, b in itertools.combinations(sorted(names), 2) if abs(len(a) - len(b)) < 3)
    return sorted(p for p in close if p[2] < 3)


def test_all_pairs_within_two_edits_are_found(spark):
    rng = random.Random(7)
    names = {"a", "b", "xy", "\U0001F600", "\U0001F600\u00e9", "\u00e9t\u00e9"}
    for size in [3, 5, 8, 22, 23, 24, 25, 26, 27, 40, 300] * 3:
        base = "".join(rng.choice("ab \u00e9") for _ in range(size))
        for _ in range(8):
            text = list(base)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(text))
                text[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "\U0001F600"])
                text = text or ["a"]
            names.add("".join(text))
    found = [tuple(r) for r in similar_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()]
    expected = _pairs(names)
    assert sorted(found) == expected and len(expected) > 200
    assert similar_names(spark.createDataFrame([], "name string")).count() == 0


def test_brands_of_the_given_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        brands = tables.stage_products(spark, folder).select(F.lower(F.trim("brand")).alias("b")).where("b != ''")
        records = {r.b: r["count"] for r in brands.groupBy("b").count().collect()}
        pairs = _pairs(records)
        first = {name: name for name in records}
        for _ in records:
            for a, b, _ in pairs:
                first[a] = first[b] = min(first[a], first[b])
        found = brand_spelling_clusters(spark, folder)
        assert found.columns == ["brand_a", "brand_b", "edits", "records_a", "records_b", "cluster"]
        assert sorted(map(tuple, found.collect())) == [(a, b, n, records[a], records[b], first[a]) for a, b, n in pairs]

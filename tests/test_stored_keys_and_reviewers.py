"""The key audit on stored tables, and exact reviewer counts against plain distinct counts.

Every record here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F
from reviewhouse.plans.reviewer_counts import ReviewerSummaries, exact_reviewers_rollup, rollup
from reviewhouse.plans.tables import category_dimension, review_fact

DAYS = [dt.date(2024, m, 1) for m in (1, 2, 3, 4)]


def test_reviewers_of_any_categories_and_days(spark, tmp_path):
    rng = random.Random(9)
    rows = [(rng.choice("ABC"), rng.choice([*DAYS, dt.date(2023, 1, 5), None]), rng.choice([f"U{i}" for i in range(60)] + [None]))
            for _ in range(900)]
    facts = spark.createDataFrame(rows, "product_category string, reviewtime date, reviewerid string")
    summaries = ReviewerSummaries(spark, str(tmp_path))
    parts = facts.randomSplit([0.5, 0.5], seed=1)
    for batch, part in [*enumerate(parts), (1, parts[1])]:
        summaries.add(part, batch)
    for categories, days in itertools.product(("A", "AC", "ABC"), (DAYS[:1], DAYS[1:])):
        own = [r for r in rows if r[0] in categories and r[1] in days]
        wanted = F.col("product_category").isin(list(categories)) & F.col("day").isin(days)
        assert tuple(summaries.count(summaries.days().where(wanted)).first()) == (len(own), len({r[2] for r in own} - {None}))
    expected = {}
    for category, day, reviewer in rows:
        periods = [("all", None)] + ([("day", day), ("month", day.replace(day=1)), ("year", day.replace(month=1, day=1))] if day else [])
        for key in itertools.product((category, None), periods):
            expected.setdefault((key[0], *key[1]), []).append(reviewer)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in rollup(summaries.days()).collect()}
    assert found == {key: (len(own), len(set(own) - {None})) for key, own in expected.items()}


def test_rollup_equals_distinct_counts(spark, small_dir, odd_dir, tmp_path):
    for n, folder in enumerate((small_dir, odd_dir)):
        facts = review_fact(spark, folder).join(category_dimension(spark, folder), "category_id")
        months = facts.where("reviewtime IS NOT NULL").groupBy("category", F.trunc("reviewtime", "month").alias("m")).agg(
            F.count("*").alias("n"), F.count_distinct("reviewerid").alias("d"))
        found = exact_reviewers_rollup(spark, folder, str(tmp_path / str(n)))
        assert found.columns == ["product_category", "period", "period_start", "reviews", "reviewers"]
        of_months = found.where("period = 'month' AND product_category IS NOT NULL").drop("period")
        assert sorted(map(tuple, of_months.collect())) == sorted(map(tuple, months.collect()))
        total = found.where("period = 'all' AND product_category IS NULL").first()
        assert (total.reviews, total.reviewers) == tuple(facts.agg(F.count("*"), F.count_distinct("reviewerid")).first())

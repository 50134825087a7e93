"""Queries with expected-result SQL: Spark against DuckDB over the same landing tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from reviewhouse.plans import analytics, tables
TABLES = ["product_feed", "review_feed", "file_ledger", "run_log"]


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def test_reviews_per_reviewer_and_day(spark, small_dir):
    days = analytics.review_fact_by_reviewer_day(spark, small_dir).toPandas()
    assert not days.duplicated(["reviewerid", "review_day"]).any() and (days["products"] <= days["reviews"]).all()
    facts = tables.review_fact(spark, small_dir).where("reviewerid is not null and reviewtime is not null")
    assert days["reviews"].sum() == facts.count()

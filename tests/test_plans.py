"""Physical plans of the reports: the shapes that keep them cheap at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewhouse.plans import analytics, reports
from reviewhouse.plans.model import Warehouse


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_take_ordered(spark, small_dir):
    plan = _plan(reports.top_categories(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_rank_per_group_limits_before_the_window(spark, small_dir):
    plan = _plan(analytics.most_helpful_reviews(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_reports_read_only_the_latest_reviews(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    plan = wh.latest_facts._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.split("\n") if "review_feed" in line)
    latest = wh.latest_load_date.first()[0]
    assert f"GreaterThanOrEqual(file_path,landing/reviews/load_date={latest}" in scan
    dates = {r.created_date for r in wh.latest_facts.select("created_date").distinct().collect()}
    assert dates == {latest}
    columns = ["file_path", "line_no", "item", "asin", "rating"]
    expected = wh.fact_rows.where(F.col("created_date") == latest).select(*columns)
    assert sorted(wh.latest_facts.select(*columns).collect()) == sorted(expected.collect())


def test_brand_report_has_no_cartesian_product(spark, small_dir):
    plan = _plan(reports.brand_preference(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan

"""Costly steps run once: lines are parsed, rows resolved and texts paired no more often than needed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewhouse.functions import strict_json_document
from reviewhouse.operators import graph, ingest, staging
from reviewhouse.plans import insights
from reviewhouse.plans.model import Warehouse


@pytest.fixture
def materialised(monkeypatch):
    """The frames that a module wrote to the checkpoint folder, with their executed plans."""
    frames = []

    def watch(module):
        def cut(df):
            out = df.checkpoint()
            frames.append((out, df._jdf.queryExecution().executedPlan().toString()))
            return out
        monkeypatch.setattr(module, "cut_lineage", cut)
        return frames
    return watch


def test_ranks_are_not_broadcast(spark, materialised):
    plans = materialised(graph)
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "d")], "src string, dst string")
    ranks = graph.pagerank(edges, tol=1e-6, checkpoint_every=1)
    assert abs(ranks.agg(F.sum("rank")).first()[0] - 1) < 1e-6
    rounds = plans[3:]  # after the nodes, the edges and the first ranks
    assert rounds and not any("BroadcastHashJoin" in plan for _, plan in rounds)


def test_staging_does_not_parse_lines_again(spark, small_dir):
    records = Warehouse(spark, small_dir).review_records
    parses = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")
    assert parses(staging.stage_reviews(records)) == parses(records.select("doc"))
    assert staging.stage_reviews(records).count() == records.where("status = 'valid'").count()


def test_shared_reviewers_read_the_feeds_once(spark, small_dir):
    assert not insights.co_reviewed_products(spark, small_dir).inputFiles()


def test_a_line_is_parsed_once_unless_it_could_close_its_array(spark):
    lines = spark.createDataFrame([('{"a": 1}',)], "line string")
    plan = lines.select(strict_json_document(F.col("line")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 2  # the second only for lines with such text

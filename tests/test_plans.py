"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations
from strato.operators.places import enrich_with_place_id
from strato.plans import jobs
from strato.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_place_table_is_broadcast_after_its_check(spark, sf01):
    plan = _plan(enrich_with_place_id(jobs.clean_feed(spark, sf01), tables.places(spark, sf01)))
    assert "BroadcastHashJoin" in plan


def test_no_python_in_batch_hot_paths(spark, sf01):
    for df in (jobs.merged_record(spark, sf01), jobs.hourly_city_summary(spark, sf01), jobs.feed_quality_daily(spark, sf01)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan

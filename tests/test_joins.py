"""When a join broadcasts its small side."""

from __future__ import annotations

import pytest

from strato.plans.joins import sized_join


@pytest.mark.parametrize("limits, broadcast", [({}, True), ({"max_broadcast_rows": 1}, False), ({"max_broadcast_bytes": 2000}, False)])
def test_broadcasts_only_within_both_limits(spark, limits, broadcast):
    small = spark.createDataFrame([(1, "x" * 1000, ["y" * 1000]), (2, None, None)], "id long, text string, parts array<string>")
    joined = sized_join(spark.range(4), small, ["id"], "left", **limits)
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert ("strategy=broadcast" in plan) == broadcast
    assert joined.count() == 4 and joined.filter("text is not null").count() == 1
    assert sized_join(spark.range(4), small.limit(0), ["id"], **limits).count() == 0

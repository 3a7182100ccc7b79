"""Plan checks: skew-safe de-duplication, no single-partition windows, no per-row Python."""

import re

import pytest
from gustline.sources.tables import read_table
from gustline.sources.wind import first_cell_speed, latest_deliveries, usable_wind


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_duplicates_collapse_before_the_shuffle(spark, sf001):
    plan = _plan(latest_deliveries(usable_wind(read_table(spark, sf001, "wind_obs"))))
    lines = plan.splitlines()
    first_exchange = max(i for i, line in enumerate(lines) if "Exchange" in line)
    assert any("WindowGroupLimit" in line for line in lines[first_exchange + 1:]), plan


def test_first_cell_is_picked_before_the_shuffle(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(first_cell_speed(read_table(spark, sf001, "wind_obs")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert len([line for line in plan.splitlines() if "Exchange hashpartitioning" in line]) == 1, plan

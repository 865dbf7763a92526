"""Physical-plan properties: no Python in the row path, pruned scans, pushed filters."""

import re

import pytest

from clickscope.plans import clicks
from sqlcheck import sf_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_not_null_filters_reach_the_scan(spark):
    plan = plan_of(clicks.sessionize(spark, sf_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(ts)]" in plan


def test_dedup_is_a_hash_aggregate(spark):
    plan = plan_of(clicks.event_counts(spark, sf_dir("sf0.01")))
    assert "SortAggregate" not in plan and "HashAggregate" in plan

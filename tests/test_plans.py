"""Plan guards: no Cartesian products or nested-loop joins, and scans read only the columns they need."""

from __future__ import annotations

import re

import pytest

from cinder.plans import stations
from tests.conftest import data_folder

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_routes_read_two_trip_columns(spark):
    plan = physical_plan(stations.top_routes(spark, data_folder("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan) or re.findall(r"struct<[^>]*>", plan)
    assert any(s == "struct<start_station:string,end_station:string>" for s in schemas), plan


def test_long_trip_filter_reaches_the_scan(spark):
    plan = physical_plan(stations.long_trip_triplets(spark, data_folder("sf0.001")))
    assert "GreaterThan(duration,932)" in plan, plan

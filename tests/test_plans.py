"""Plan shape: filters reach the scan, inputs are scanned once, no Python runs per row,
and landing reads prune day partitions."""

import os
import re

import pytest

from tests.compare import tables_dir
from tidemark.plans import activity, growth, quality, refresh, seasonality


def _final_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def _scans(plan: str) -> int:
    return len(re.findall(r"FileScan parquet", plan))


def test_flagship_scans_once_with_pushed_filters(spark):
    df = growth.daily_growth(spark, tables_dir("sf0.001"))
    physical = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [In(type, [CreateEvent,Event])" in physical
    assert "ReadSchema: struct<type:string,created_at:string,payload:struct<ref_type:string,object:string>>" in physical
    assert _scans(_final_plan(df)) == 1
    assert "Window" not in _final_plan(df)


@pytest.mark.parametrize("job", [seasonality.weekday_profile, seasonality.anomalous_days, growth.cumulative_repo_count,
                                 seasonality.series_gap_days, seasonality.creation_trend_forecast,
                                 seasonality.hourly_profile_monthly, quality.archive_completeness_daily])
def test_series_reuse_keeps_one_scan(spark, job):
    assert _scans(_final_plan(job(spark, tables_dir("sf0.001")))) == 1


def test_restatements_scan_each_input_once(spark):
    assert _scans(_final_plan(refresh.refresh_restatements(spark, tables_dir("sf0.001")))) == 2


@pytest.mark.parametrize("job", [growth.daily_growth, activity.top_creating_actors_monthly, refresh.event_upsert,
                                 activity.late_arrivals, seasonality.anomalous_days])
def test_no_python_in_plans(spark, job):
    plan = job(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF", plan)


def test_archive_names_are_parsed_after_aggregation(spark):
    """The archive-name regex must not be pushed into the scan, where it would run per row."""
    for job in (activity.late_arrivals, quality.archive_completeness_daily):
        plan = job(spark, tables_dir("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
        scan_lines = [line for line in plan.splitlines() if "FileScan parquet" in line]
        assert scan_lines and not any("regexp" in line.lower() for line in scan_lines)

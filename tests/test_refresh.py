"""Stored counts, snapshots and published tables: stops in between lose nothing and show nothing half done."""

import os
import uuid

import pytest

from tests.rows import activity_frame, as_json_line, event, write_tables
from tidemark.plans import  refresh
from tidemark.plans.fields import field_catalog

PREFIX = "http://archive.forge.example/"
SCHEMA = "k STRING, n BIGINT"


def stop(*_):
    raise InterruptedError


def series(df):
    return sorted((r.grain, str(r.period_start), r.event_count, round(r.growth_rate, 12)) for r in df.collect())


def days(df):
    return {str(r.period_start): r.event_count for r in df.where("grain = 'day'").collect()}


def repair_tables(spark, folder):
    """Archives of 2024-01-01: hour 1 is reissued with one event less, hour 2 as a blank line, hour 3 appears late."""
    landed = [event(i, "2024-01-01T01:00:00Z") for i in range(4)] + [event(10, "2024-01-01T02:00:00Z"), event(11, "2024-01-08T05:00:00Z")]
    again = {1: [as_json_line(r) for r in landed[:3]], 2: ["  "], 3: [as_json_line(event(20, "2023-12-31T23:00:00Z")), '{"id": "cut']}
    lines = [(h * 100 + i, f"{PREFIX}2024-01-01-{h}.json.gz", line) for h, ls in again.items() for i, line in enumerate(ls)]
    return write_tables(spark, folder, activity=activity_frame(spark, landed),
                        reissued_lines=spark.createDataFrame(lines, "line_id BIGINT, source_url STRING, line STRING"))


def test_fields_are_catalogued_at_every_depth(spark):
    """The lines are made up for the test."""
    deep = '{"x": ' * 40 + "1" + "}" * 40
    lines = ['{"a": 1, "b": {"c": [{"d": null}, [2.5]], "e f": true}}', ' {"a": "text", "a.b": {}} ', '{"a": 2}', deep, "[1]", '{"a": 3} tail', ""]
    rows = spark.createDataFrame([(f"{PREFIX}2019-02-01-{9 + i}.json.gz", x) for i, x in enumerate(lines)], "source_url STRING, line STRING")
    found = {(r.path, r.json_type): (r.lines, r.first_hour.hour, r.last_hour.hour) for r in field_catalog(rows).collect()}
    nested = {k: v for k, v in found.items() if k[0].startswith("x")}
    assert len(nested) == 40 and nested[("x." * 39 + "x", "number")] == (1, 12, 12)
    assert {k: v for k, v in found.items() if k not in nested} == {
        ("a", "number"): (2, 9, 11), ("a", "string"): (1, 10, 10), ("a.b", "object"): (1, 10, 10), ("b", "object"): (1, 9, 9),
        ("b.c", "array"): (1, 9, 9), ("b.c[]", "object"): (1, 9, 9), ("b.c[]", "array"): (1, 9, 9), ("b.c[].d", "null"): (1, 9, 9),
        ("b.c[][]", "number"): (1, 9, 9), ("b.e f", "boolean"): (1, 9, 9)}

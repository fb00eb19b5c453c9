"""Column expressions on hand-made values."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.rows import activity_frame, event
from tidemark.functions.events import creation_filter, creation_kind, is_repository_creation
from tidemark.functions.labels import count_label, percent_label
from tidemark.functions.times import archive_hour, archive_url, iso_instant, landing_name, utc_date, utc_hour_start


def _one(spark, expr, value, ddl="v STRING"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first().r


# (type, ref_type, object, counted?)
PREDICATE_CASES = [
    ("CreateEvent", "repository", None, True), ("CreateEvent", None, "repository", True),
    ("Event", None, "repository", True), ("Event", "repository", None, True),
    ("CreateEvent", "repository", "repository", True), ("CreateEvent", "branch", "repository", True),
    ("CreateEvent", "tag", None, False), ("CreateEvent", "Repository", None, False),
    ("CreateEvent", " repository", None, False), ("CreateEvent ", "repository", None, False),
    ("createevent", "repository", None, False), ("CreateEvent", None, None, False),
    ("DeleteEvent", "repository", None, False), (None, "repository", None, False),
]


def test_creation_predicate(spark):
    rows = [event(i, "2024-01-01T00:00:00Z", t, r, o) for i, (t, r, o, _) in enumerate(PREDICATE_CASES)]
    df = activity_frame(spark, rows).withColumn("flag", is_repository_creation())
    got = {r.id: r.flag for r in df.collect()}
    assert got == {str(i): c[3] for i, c in enumerate(PREDICATE_CASES)}
    kept = {r.id for r in activity_frame(spark, rows).where(creation_filter()).collect()}
    assert kept == {str(i) for i, c in enumerate(PREDICATE_CASES) if c[3]}


def test_single_field_predicate_ignores_the_other_field(spark):
    rows = [event(0, "2024-01-01T00:00:00Z", "CreateEvent", "branch", "repository"),
            event(1, "2024-01-01T00:00:00Z", "CreateEvent", "repository", "branch")]
    df = activity_frame(spark, rows).where(creation_filter(fields=["ref_type"]))
    assert [r.id for r in df.collect()] == ["1"]


def test_null_payload_is_never_a_creation(spark):
    df = activity_frame(spark, [event(0, "2024-01-01T00:00:00Z", "CreateEvent", None, None)])
    assert df.select(is_repository_creation().alias("f")).first().f is False
    assert df.select(creation_kind().alias("k")).first().k is None


@pytest.mark.parametrize("text,day", [
    ("2012-01-01T15:00:07Z", date(2012, 1, 1)),
    ("2012-03-31T23:30:00-08:00", date(2012, 4, 1)),
    ("2018-10-24T01:25:52+05:30", date(2018, 10, 23)),
    ("2018-12-28T04:55:05.176Z", date(2018, 12, 28)),
    ("2018-04-21T10:57:57+00:00", date(2018, 4, 21)),
    ("junk", None), ("", None), ("   ", None), (None, None), ("N/A", None),
    ("2018-13-45T99:00:00Z", None), ("0000-00-00T00:00:00Z", None), ("2018-02-30T01:00:00Z", None),
    ("2018-01-01 00:00:00", None), ("2018-01-01T00:00:00", None),
])
def test_iso_instant_day(spark, text, day):
    assert _one(spark, lambda c: utc_date(iso_instant(c)), text) == day


def test_hour_start_is_utc(spark):
    assert _one(spark, lambda c: utc_hour_start(iso_instant(c)), "2012-03-31T23:30:00-08:00") == datetime(2012, 4, 1, 7)


@pytest.mark.parametrize("name,hour", [
    ("http://archive.forge.example/2019-02-02-1.json.gz", datetime(2019, 2, 2, 1)),
    ("2014-08-19-06.json", datetime(2014, 8, 19, 6)),
    ("2014-08-19-6", datetime(2014, 8, 19, 6)),
    ("2014-08-19-24.json", None), ("2018-02-30-5.json", None), ("junk", None), ("", None),
    ("http://archive.forge.example/latest.json.gz", None),
])
def test_archive_hour(spark, name, hour):
    assert _one(spark, archive_hour, name) == hour


def test_landing_name(spark):
    assert _one(spark, landing_name, "http://archive.forge.example/2019-02-02-1.json.gz") == "2019-02-02-1.json"
    assert _one(spark, landing_name, "2014-08-19-06.json") == "2014-08-19-06.json"
    assert _one(spark, landing_name, "") is None


def test_archive_url_pads_day_not_hour(spark):
    got = _one(spark, lambda c: archive_url(archive_hour(c), "http://h/"), "2019-02-02-09.json")
    assert got == "http://h/2019-02-02-9.json.gz"


@pytest.mark.parametrize("rate,label", [(0.07, "7.0%"), (0.0625, "6.2%"), (-0.75, "-75.0%"), (-0.0001, "0.0%"),
                                        (0.0, "0.0%"), (1.0, "100.0%"), (0.0675, "6.8%")])
def test_percent_label(spark, rate, label):
    assert _one(spark, percent_label, rate, "v DOUBLE") == label


def test_count_label(spark):
    assert _one(spark, count_label, 1234567, "v BIGINT") == "1,234,567"
    assert _one(spark, count_label, 7, "v BIGINT") == "7"


def test_json_string_field_only_takes_strings(spark):
    from tidemark.sources.archives import json_string_field

    # Made-up lines: string id, numeric id, object id, no id, truncated, blank.
    lines = ['{"id": "12"}', '{"id": 12}', '{"id": {"a": 1}}', '{"x": 1}', '{"id": "1', ""]
    df = spark.createDataFrame([(x,) for x in lines], "line STRING").select(json_string_field("line", "$.id").alias("i"))
    assert [r.i for r in df.collect()] == ["12", None, None, None, None, None]


def test_bucketing_ignores_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2012-03-31T23:30:00-08:00", "2019-02-02-1.json")], "t STRING, f STRING")
        row = df.select(utc_date(iso_instant("t")).alias("d"),
                        F.unix_seconds(utc_hour_start(iso_instant("t"))).alias("h"),
                        F.unix_seconds(archive_hour("f")).alias("a"),
                        archive_url(archive_hour("f"), "u/").alias("u")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.d == date(2012, 4, 1)
    assert row.h == int(datetime(2012, 4, 1, 7, tzinfo=timezone.utc).timestamp())
    assert row.a == int(datetime(2019, 2, 2, 1, tzinfo=timezone.utc).timestamp())
    assert row.u == "u/2019-02-02-1.json.gz"

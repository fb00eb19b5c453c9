"""Checking archive lines before they are counted. All lines are made up for the tests, broken ones on purpose."""

from pyspark.sql import functions as F

from tests.compare import tables_dir
from tidemark.operators.events import select_creations
from tidemark.operators.series import count_by
from tidemark.sources import checked
from tidemark.sources.archives import archive_line_events
from tidemark.sources.tables import ARCHIVE_LINES, read_table

TIME = '"created_at": "2024-01-01T05:00:00Z"'
CASES = [
    ('{"type": "CreateEvent", %s}' % TIME, None),
    ('  {"type": "NeverSeen", "more": [1, {"type": 2}], %s}\t' % TIME, None),
    ('{"type": 1, "type": "PushEvent", %s}' % TIME, None),
    ('{"type": "A", "created_at": "2024-01-01T05:00:00.123-08:00"}', None),
    ("", "blank"), (" \t\r", "blank"), (None, "blank"),
    ('{"type": "A", %s} tail' % TIME, "not_json"), ('{"type": "A", %s' % TIME, "not_json"), ("[]", "not_json"),
    ('{"type": "A", %s}{}' % TIME, "not_json"), ("null", "not_json"), ("{'type': 'A'}", "not_json"),
    ("{}", "bad_type"), ('{"type": null, %s}' % TIME, "bad_type"), ('{"type": {"name": "A"}}', "bad_type"),
    ('{"payload": {"type": "A"}, %s}' % TIME, "bad_type"), ('{"type": "A", "type": 1, %s}' % TIME, "bad_type"),
    ('{"type": "A"}', "bad_time"), ('{"type": "A", "created_at": 20240101}', "bad_time"),
    ('{"type": "A", "created_at": "2024-02-30T05:00:00Z"}', "bad_time"),
    ('{"type": "A", "created_at": "2024-01-01T05:00:00"}', "bad_time"), ('{"type": "A", "created_at": "N/A"}', "bad_time"),
]


def _lines(spark, lines, url="https://archive.test/2024-01-01-5.json.gz", first=0):
    return spark.createDataFrame([(first + i, url, x) for i, x in enumerate(lines)], "line_id long, source_url string, line string")


def test_the_first_reason_that_applies(spark):
    found = checked.check_lines(_lines(spark, [c for c, _ in CASES])).orderBy("line_id").collect()
    assert [(r.line, r.reason) for r in found] == CASES


def test_every_line_is_accepted_or_quarantined_once(spark, scratch_dir):
    lines = _lines(spark, [c for c, _ in CASES])
    other = _lines(spark, [CASES[0][0], "x"], "https://archive.test/2024-01-01-6.json.gz", first=100)
    unnamed = _lines(spark, [CASES[0][0], "x"], "somewhere", first=200)
    for batch in (lines, other, unnamed, lines, other.unionByName(unnamed)):
        checked.store_checked(batch, scratch_dir)
    accepted = [r.line_id for r in checked.accepted_events(spark, scratch_dir).collect()]
    quarantined = {r.line_id: (r.line, r.reason) for r in checked.quarantined_lines(spark, scratch_dir).collect()}
    assert sorted(accepted) == [i for i, c in enumerate(CASES) if c[1] is None] + [100, 200]
    assert quarantined == {i: c for i, c in enumerate(CASES) if c[1]} | {101: ("x", "not_json"), 201: ("x", "not_json")}


def test_an_archive_that_arrives_again_replaces_its_lines(spark, scratch_dir):
    checked.store_checked(_lines(spark, [CASES[0][0], "x"]), scratch_dir)
    checked.store_checked(_lines(spark, [CASES[0][0]]), scratch_dir)
    assert checked.accepted_events(spark, scratch_dir).count() == 1
    assert checked.quarantined_lines(spark, scratch_dir).count() == 0


def test_accepted_lines_hold_all_creations(spark, scratch_dir):
    lines = read_table(spark, tables_dir("sf0.001"), ARCHIVE_LINES)
    checked.store_checked(lines, scratch_dir)

    def daily(events):
        return sorted(tuple(r) for r in count_by(select_creations(events), F.col("event_day")).collect())

    assert daily(checked.accepted_events(spark, scratch_dir)) == daily(archive_line_events(lines))

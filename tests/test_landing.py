"""Landing archive files: every line kept, re-landing replaces, restart lands once; plus
line counts, resharding and compaction."""

import gzip
import os

import pytest

from tests.rows import event, write_archives
from tidemark.sources.lines import count_lines, reshard, reshard_report

PREFIX = "http://archive.forge.example/"


def _archives(folder):
    rows = [event(i, f"2019-02-01T0{i % 3}:10:00Z") for i in range(9)]
    # Deliberately broken lines, made up for the test: blank, white space, truncated JSON,
    # a type that is an object, and an object with an unknown field.
    extra = {"2019-02-01-1.json": ["", "   \t", '{"id": "77", "type": "CreateEvent", "payl',
                                   '{"id": "78", "type": {"name": "CreateEvent"}}', '{"id": "79", "zzz": 1}']}
    return write_archives(folder, rows, extra)


def test_count_lines_counts_blank_and_bad_lines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "2019-02-01-0.json.gz")
    with gzip.open(path, "wt") as fh:
        fh.write('{"a": 1}\n\n  \n{"broken\n{"b": 2}\n')
    rows = count_lines(spark, [path], url_prefix=PREFIX).collect()
    assert [(r.source_url, r.line_count) for r in rows] == [(PREFIX + "2019-02-01-0.json.gz", 5)]


def test_reshard_keeps_every_line(spark, scratch_dir):
    src = os.path.join(scratch_dir, "all.txt")
    lines = [f"line {i}" for i in range(9)] + [""]
    with open(src, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    out = os.path.join(scratch_dir, "n3")
    reshard(spark, src, 3, out)
    r = reshard_report(spark, 3, out).first()
    assert (r.files, r.total_lines, r.min_lines, r.max_lines) == (3, 10, 3, 4)
    written = sorted(x.value for x in spark.read.text(out).collect())
    assert written == sorted(lines)


def _file_names(folder):
    return sorted(f for f in os.listdir(folder.removeprefix("file:")) if f.endswith(".parquet"))


def test_fewer_lines_than_files_still_gives_every_file(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "few.txt"), os.path.join(scratch_dir, "n5")
    with open(src, "w") as fh:
        fh.write("a\nb\n")
    reshard(spark, src, 5, out)
    assert tuple(reshard_report(spark, 5, out).first()) == (5, 5, 2, 0, 1)
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 5


def test_reshard_each_reports_every_count(spark, scratch_dir):
    from tidemark.sources.lines import reshard_each

    src = os.path.join(scratch_dir, "all.txt")
    with open(src, "w") as fh:
        fh.write("\n".join(f"l{i}" for i in range(25)) + "\n")
    rows = sorted(tuple(r) for r in reshard_each(spark, src, [2, 6], os.path.join(scratch_dir, "out")).collect())
    assert rows == [(2, 2, 25, 12, 13), (6, 6, 25, 4, 5)]


def test_manifest_resolution_tolerates_odd_entries(spark, scratch_dir):
    from tidemark.sources.archives import manifest_files, scan_manifest

    rows = [event(i, f"2018-06-0{4 + i % 2}T0{i % 3}:00:00Z") for i in range(12)]
    paths = write_archives(os.path.join(scratch_dir, "zone"), rows, gz=False)
    root = os.path.dirname(paths[0])
    # Made-up manifest: a day glob, the same day again, a day without archives, a blank entry,
    # a padded entry and one exact file name.
    entries = ["s3a://lz/2018-06-04*", "s3a://lz/2018-06-04*", "s3a://lz/2016-12-31*", "   ",
               "  s3a://lz/2018-06-05-1.json  "]
    manifest = spark.createDataFrame([(i, p) for i, p in enumerate(entries)], "entry_id BIGINT, path STRING")
    files = manifest_files(spark, manifest, rebase=("s3a://lz/", "file://" + root + "/"))
    assert [os.path.basename(f) for f in files] == ["2018-06-04-0.json", "2018-06-04-1.json", "2018-06-04-2.json",
                                                    "2018-06-05-1.json"]
    got = {r.source_file: (r.rows, r.creations)
           for r in scan_manifest(spark, manifest, rebase=("s3a://lz/", "file://" + root + "/")).collect()}
    assert sum(n for n, _ in got.values()) == sum(1 for r in rows if r[-1] in got)
    assert all(n == c for n, c in got.values())


def test_only_one_complete_object_is_an_event_line(spark):
    """The broken lines are made up for this test."""
    from tidemark.sources.archives import is_json_object, parse_events

    good = ['{"type": "CreateEvent"}', ' {"type": {"a": 1}} ', "{}", '{"type": "PushEvent", "type": "CreateEvent"}']
    bad = ['{"type": "CreateEvent"} tail', '{"type": "a"}{"type": "b"}', '{"type": "a"},{"type": "b"}', "{'type': 'CreateEvent'}",
           '{"type": "Create', '["type"]', "", "  ", "{}],[{}"]
    lines = spark.createDataFrame([(x,) for x in good + bad], "line string")
    found = {r.line: r.ok for r in lines.select("line", is_json_object("line").alias("ok")).collect()}
    assert found == {x: True for x in good} | {x: False for x in bad}
    assert parse_events(lines).where("type is not null").count() == 3

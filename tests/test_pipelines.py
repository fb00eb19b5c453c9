"""Pipeline invariants: refresh equals backfill, late events restate the right days, reruns
change nothing, a chunked backfill equals a single pass, JDBC modes."""

import os
import uuid

PREFIX = "http://archive.forge.example/"


def _series(df):
    return sorted((r.grain, str(r.period_start), r.event_count, round(r.growth_rate, 12)) for r in df.collect())


def test_keyed_merge_is_idempotent_and_keeps_earliest(spark, scratch_dir):
    from tidemark.sources.keyed import keyed_summary, merge_deliveries

    root = os.path.join(scratch_dir, "keyed")
    ddl = "id STRING, source_file STRING, is_new BOOLEAN"
    merge_deliveries(spark, root, spark.createDataFrame(
        [("a", "2024-01-01-5.json", False), ("a", "2024-01-01-5.json", False), ("b", "2024-01-01-9.json", False)], ddl),
    )
    new = spark.createDataFrame([("a", "2024-01-01-10.json", True), ("c", "2024-01-02-0.json", True),
                                 (None, "2024-01-02-0.json", True)], ddl)
    merge_deliveries(spark, root, new)
    once = sorted(tuple(r) for r in keyed_summary(spark, root).collect())
    merge_deliveries(spark, root, new)
    assert sorted(tuple(r) for r in keyed_summary(spark, root).collect()) == once
    from datetime import datetime

    assert once == [("a", datetime(2024, 1, 1, 5), 2, True), ("b", datetime(2024, 1, 1, 9), 1, False),
                    ("c", datetime(2024, 1, 2, 0), 1, True)]


def test_keyed_merge_replaces_a_remerged_archive(spark, scratch_dir):
    from tidemark.sources.keyed import keyed_summary, merge_deliveries

    root = os.path.join(scratch_dir, "keyed")
    ddl = "id STRING, source_file STRING, is_new BOOLEAN"
    merge_deliveries(spark, root, spark.createDataFrame([("a", "2024-01-01-5.json", False),
                                                         ("b", "2024-01-01-5.json", False)], ddl))
    # The same archive delivered again, now carrying only "a": "b" no longer has a delivery.
    merge_deliveries(spark, root, spark.createDataFrame([("a", "2024-01-01-5.json", True)], ddl))
    got = sorted((r.id, r.archives, r.in_new) for r in keyed_summary(spark, root).collect())
    assert got == [("a", 1, True)]

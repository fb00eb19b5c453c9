"""Merging newly arrived archives into stored history.

New archives arrive as raw lines (``archive_lines``: ``source_url``, ``line``); history is
the landed ``activity`` table. Stored counts are keyed by day and summed on read, so late
events in new archives add to days already stored, and the growth of the days 7 days (or a
month) later is re-derived from the summed counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.labels import count_label
from tidemark.functions.times import landing_name
from tidemark.operators.events import select_creations
from tidemark.operators.series import count_by, growth_rate, next_week, with_baseline
from tidemark.plans.sql import EVENT_TIME_SQL, IS_CREATION_SQL
from tidemark.sources.archives import archive_line_events, json_string_field
from tidemark.sources.tables import ACTIVITY, ARCHIVE_LINES, REISSUED_LINES, read_table


def new_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events parsed from the raw lines of newly arrived archives."""
    return archive_line_events(read_table(spark, tables_dir, ARCHIVE_LINES))


def _daily(df: DataFrame) -> DataFrame:
    return count_by(select_creations(df), F.col("event_day"))


def history_and_new_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: ``stored`` (creations in history), ``fresh`` (in new archives) and their sum
    ``event_count``, one row per day with a creation in either."""
    stored = _daily(read_table(spark, tables_dir, ACTIVITY)).select(
        "period_start", F.col("event_count").alias("stored"), F.lit(0).cast("long").alias("fresh"))
    fresh = _daily(new_events(spark, tables_dir)).select(
        "period_start", F.lit(0).cast("long").alias("stored"), F.col("event_count").alias("fresh"))
    both = stored.unionByName(fresh).groupBy("period_start").agg(
        F.sum("stored").alias("stored"), F.sum("fresh").alias("fresh"))
    return both.withColumn("event_count", (F.col("stored") + F.col("fresh")).cast("long"))


def growth_from_stored_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth for freshly counted days, with baselines from stored history and the fresh batch."""
    combined = history_and_new_daily(spark, tables_dir)
    based = with_baseline(combined, next_week, baseline="_b", carry=["fresh"])
    return based.where(F.col("fresh") > 0).select(
        "period_start", "event_count", growth_rate("event_count", "_b").alias("growth_rate"))


def refresh_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose count or growth changes once the new archives are merged into history.

    The old series (history only) and the new one (history plus new archives) are stacked as
    one series keyed by version, so both get their baselines from a single shift-and-merge
    and each input is scanned once.
    """
    combined = history_and_new_daily(spark, tables_dir)
    versions = F.array(
        F.struct(F.lit("old").alias("version"), F.when(F.col("stored") > 0, F.col("stored")).alias("n")),
        F.struct(F.lit("new").alias("version"), F.col("event_count").alias("n")))
    stacked = (combined.select("period_start", F.explode(versions).alias("_v"))
               .select("period_start", "_v.version", F.col("_v.n").cast("long").alias("n"))
               .where(F.col("n").isNotNull()))
    based = with_baseline(stacked, next_week, value="n", keys=["version"], baseline="_b")
    rated = based.withColumn("g", growth_rate("n", "_b"))
    old, new = F.col("version") == "old", F.col("version") == "new"
    wide = rated.groupBy("period_start").agg(
        F.max(F.when(old, F.col("n"))).alias("old_count"), F.max(F.when(new, F.col("n"))).alias("new_count"),
        F.max(F.when(old, F.col("g"))).alias("old_growth"), F.max(F.when(new, F.col("g"))).alias("new_growth"))
    changed = (~F.col("old_count").eqNullSafe(F.col("new_count"))) | (~F.col("old_growth").eqNullSafe(F.col("new_growth")))
    return wide.where(changed).select("period_start", "old_count", "new_count", "old_growth", "new_growth")


def latest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard headline: the latest day with creations (history and new archives), its count
    and its count label. Planned as a top-1 (``TakeOrderedAndProject``), not a full sort."""
    combined = history_and_new_daily(spark, tables_dir)
    top = combined.orderBy(F.desc("period_start")).limit(1)
    return top.select("period_start", "event_count", count_label("event_count").alias("count_label"))


def event_upsert(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """The event table keyed by id after merging new archives into history.

    History's deliveries are merged into a keyed table (below ``work_root``, by default a new
    folder below the checkpoint folder), then the new archives' lines (a line counts only
    when its ``id`` is a JSON string). Per id the result has the earliest archive hour
    carrying it, the number of distinct archives carrying it, and whether the new archives
    carry it. Deliveries are collapsed to one row per (id, archive) before any shuffle by
    id, so an id repeated millions of times is reduced map-side; merging the same archives
    again changes nothing.
    """
    from tidemark.plans import pipelines
    from tidemark.sources.keyed import keyed_summary, merge_deliveries

    root = f"{(work_root or pipelines.fresh_work_root(spark, 'upsert')).rstrip('/')}/events_by_id"
    history = read_table(spark, tables_dir, ACTIVITY).select("id", "source_file", F.lit(False).alias("is_new"))
    merge_deliveries(spark, root, history)
    lines = read_table(spark, tables_dir, ARCHIVE_LINES)
    incoming = lines.select(json_string_field("line", "$.id").alias("id"),
                            landing_name("source_url").alias("source_file"), F.lit(True).alias("is_new"))
    merge_deliveries(spark, root, incoming)
    return keyed_summary(spark, root)


# Creation days of history and of the new archives' lines, for the reference SQL.
_NEW_EVENTS = """SELECT json_extract_string(line, '$.created_at') AS created_at,
       CASE WHEN json_type(line::JSON -> 'type') = 'VARCHAR' THEN json_extract_string(line, '$.type') END AS type,
       {'ref_type': json_extract_string(line, '$.payload.ref_type'),
        'object': json_extract_string(line, '$.payload.object')} AS payload
FROM archive_lines WHERE json_valid(line) AND trim(line) <> ''"""

_COMBINED = f"""hist AS (SELECT CAST({EVENT_TIME_SQL} AS DATE) AS d FROM activity WHERE {IS_CREATION_SQL}),
new AS (SELECT CAST({EVENT_TIME_SQL} AS DATE) AS d FROM ({_NEW_EVENTS}) WHERE {IS_CREATION_SQL}),
old_daily AS (SELECT d, count(*)::BIGINT AS n FROM hist WHERE d IS NOT NULL GROUP BY d),
fresh_daily AS (SELECT d, count(*)::BIGINT AS n FROM new WHERE d IS NOT NULL GROUP BY d),
all_daily AS (SELECT d, sum(n)::BIGINT AS n FROM (SELECT * FROM old_daily UNION ALL SELECT * FROM fresh_daily) GROUP BY d)"""

GROWTH_FROM_STORED_HISTORY_SQL = f"""WITH {_COMBINED}
SELECT a.d AS period_start, a.n AS event_count,
       (a.n - coalesce(b.n, a.n)) / CAST(coalesce(b.n, a.n) AS DOUBLE) AS growth_rate
FROM all_daily a LEFT JOIN all_daily b ON b.d = a.d - INTERVAL 7 DAY
WHERE a.d IN (SELECT d FROM fresh_daily)"""

REFRESH_RESTATEMENTS_SQL = f"""WITH {_COMBINED},
o AS (SELECT a.d, a.n, (a.n - coalesce(b.n, a.n)) / CAST(coalesce(b.n, a.n) AS DOUBLE) AS g
      FROM old_daily a LEFT JOIN old_daily b ON b.d = a.d - INTERVAL 7 DAY),
n AS (SELECT a.d, a.n, (a.n - coalesce(b.n, a.n)) / CAST(coalesce(b.n, a.n) AS DOUBLE) AS g
      FROM all_daily a LEFT JOIN all_daily b ON b.d = a.d - INTERVAL 7 DAY)
SELECT n.d AS period_start, o.n AS old_count, n.n AS new_count, o.g AS old_growth, n.g AS new_growth
FROM n LEFT JOIN o ON o.d = n.d
WHERE o.n IS DISTINCT FROM n.n OR o.g IS DISTINCT FROM n.g"""

LATEST_DAY_SQL = f"""WITH {_COMBINED}
SELECT d AS period_start, n AS event_count, format('{{:,}}', n) AS count_label
FROM all_daily ORDER BY d DESC LIMIT 1"""

EVENT_UPSERT_SQL = """WITH d AS (
    SELECT id, source_file AS a, false AS is_new FROM activity
    UNION ALL
    SELECT json_extract_string(line, '$.id'),
           regexp_replace(regexp_replace(source_url, '^.*/', ''), '\\.gz$', ''), true
    FROM archive_lines
    WHERE json_valid(line) AND trim(line) <> '' AND json_type(line::JSON -> 'id') = 'VARCHAR'
), p AS (SELECT id, a, bool_or(is_new) AS is_new FROM d WHERE id IS NOT NULL GROUP BY id, a)
SELECT id,
       min(CAST(regexp_extract(a, '^(\\d{4}-\\d{2}-\\d{2})-', 1) AS DATE)
           + to_hours(CAST(regexp_extract(a, '-(\\d{1,2})[.]json$', 1) AS INTEGER))) AS first_hour,
       count(*)::BIGINT AS archives, bool_or(is_new) AS in_new
FROM p GROUP BY id"""


def _with_landed_lines(spark: SparkSession, tables_dir: str, lines: str, work_root: str) -> DataFrame:
    """The series after history's creation counts are stored and a table of raw lines is landed and merged."""
    from tidemark.plans import pipelines

    pipelines.store_history(spark, read_table(spark, tables_dir, ACTIVITY), work_root)
    pipelines.land_lines(spark, read_table(spark, tables_dir, lines), work_root)
    return pipelines.refresh(spark, work_root)


def incremental_refresh(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """Daily refresh: store history's creation counts, land the new archives' lines, count
    those archives, merge them into the stored counts and re-derive every grain.

    The result equals a backfill over history plus the new events. ``work_root`` (by default
    a new folder below the checkpoint folder) receives the landing table, the counts store
    and the series; rerunning with the same inputs and folder rewrites the same rows.
    """
    from tidemark.plans import pipelines

    return _with_landed_lines(spark, tables_dir, ARCHIVE_LINES, work_root or pipelines.fresh_work_root(spark, "refresh"))


def history_repair(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """Correct history when archives appear late or are published again, and restate every series.

    Each reissued archive replaces all that was counted for it, also when it holds no event any
    more; archives that were never landed are added, however old their hour. All other archives
    keep their counts. Applying the same archives again changes nothing, and since counts name
    the landing they were made from, a run that stopped after landing is completed by the next.
    """
    from tidemark.plans import pipelines

    return _with_landed_lines(spark, tables_dir, REISSUED_LINES, work_root or pipelines.fresh_work_root(spark, "repair"))


COMBINED_SERIES_SQL = f"""WITH {_COMBINED}, s AS (
    SELECT 'day' AS grain, d AS p, n FROM all_daily
    UNION ALL SELECT 'week', CAST(date_trunc('week', d) AS DATE), n FROM all_daily
    UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE), n FROM all_daily
), g AS (SELECT grain, p, sum(n)::BIGINT AS n FROM s GROUP BY 1, 2)
SELECT a.grain, a.p AS period_start, a.n AS event_count,
       (a.n - coalesce(b.n, a.n)) / CAST(coalesce(b.n, a.n) AS DOUBLE) AS growth_rate
FROM g a LEFT JOIN g b ON b.grain = a.grain AND b.p = CASE WHEN a.grain = 'month'
    THEN CAST(a.p - INTERVAL 1 MONTH AS DATE) ELSE CAST(a.p - INTERVAL 7 DAY AS DATE) END"""

COMBINED_DAILY_GROWTH_SQL = f"""WITH {_COMBINED}
SELECT a.d AS period_start, a.n AS event_count,
       (a.n - coalesce(b.n, a.n)) / CAST(coalesce(b.n, a.n) AS DOUBLE) AS growth_rate
FROM all_daily a LEFT JOIN all_daily b ON b.d = a.d - INTERVAL 7 DAY"""

_REPAIRED_EVENTS = _NEW_EVENTS.replace("archive_lines", "reissued_lines")
HISTORY_REPAIR_SQL = f"""WITH e AS (
    SELECT created_at, type, payload.ref_type AS ref_type, payload.object AS object FROM activity
    WHERE source_file NOT IN (SELECT regexp_replace(regexp_replace(source_url, '^.*/', ''), '\\.gz$', '') FROM reissued_lines)
    UNION ALL SELECT created_at, type, payload.ref_type, payload.object FROM ({_REPAIRED_EVENTS})
), d AS (SELECT CAST({EVENT_TIME_SQL} AS DATE) AS d FROM e
         WHERE type IN ('CreateEvent', 'Event') AND (ref_type = 'repository' OR object = 'repository')
), s AS (SELECT 'day' AS grain, d AS p FROM d WHERE d IS NOT NULL
    UNION ALL SELECT 'week', CAST(date_trunc('week', d) AS DATE) FROM d WHERE d IS NOT NULL
    UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE) FROM d WHERE d IS NOT NULL
), g AS (SELECT grain, p, count(*)::BIGINT AS n FROM s GROUP BY 1, 2)
SELECT a.grain, a.p AS period_start, a.n AS event_count,
       (a.n - coalesce(b.n, a.n)) / CAST(coalesce(b.n, a.n) AS DOUBLE) AS growth_rate
FROM g a LEFT JOIN g b ON b.grain = a.grain AND b.p = CASE WHEN a.grain = 'month'
    THEN CAST(a.p - INTERVAL 1 MONTH AS DATE) ELSE CAST(a.p - INTERVAL 7 DAY AS DATE) END"""

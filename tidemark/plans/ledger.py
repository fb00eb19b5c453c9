"""Ledger jobs: parse recorded archives, find the resume point, list what is still to fetch,
and reconcile the ledger with the landed data."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import archive_hour
from tidemark.operators.series import after_aggregation
from tidemark.sources import ledger as L
from tidemark.sources.tables import ACTIVITY, INGEST_LEDGER, read_table
from tidemark.plans.growth import daily_counts
from tidemark.plans.sql import DAILY_CTE

# The run the daily schedule makes at 00:15 UTC on 2019-02-04, used as the default run time.
DEFAULT_AS_OF = datetime(2019, 2, 4, 0, 15, tzinfo=timezone.utc)
# Refresh defaults: the run date and the first day of landed history.
DEFAULT_AS_OF_DAY = date(2019, 2, 3)
HISTORY_START = date(2017, 1, 1)
# Root of the landing zone the day globs point into.
LANDING_ROOT = "s3a://landing-zone/"


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, INGEST_LEDGER)


def ledger_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger line with its archive hour and landing file name."""
    return L.with_hours(_ledger(spark, tables_dir)).select("entry_id", "source_hour", "landing_name")


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest archive hour recorded as ingested: where fetching resumes."""
    return L.high_water_mark(_ledger(spark, tables_dir))


def pending_hours(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Archive hours still to fetch for a run at ``as_of``, with their download URLs."""
    return L.pending_hours(_ledger(spark, tables_dir), as_of)


def interior_gap_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours inside the ingested range that were never fetched."""
    return L.interior_gap_hours(_ledger(spark, tables_dir))


def ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours recorded in the ledger but never landed, and hours landed but never recorded.

    Both hour sets are tagged and unioned, and one aggregation per hour tells which side holds
    it: no join, and the activity table is reduced to one row per archive before any name is
    parsed.
    """
    recorded = L.recorded_hours(_ledger(spark, tables_dir)).select(
        "source_hour", F.lit(1).alias("rec"), F.lit(0).alias("land"))
    files = read_table(spark, tables_dir, ACTIVITY).groupBy("source_file").agg(F.count(F.lit(1)).alias("_n"))
    named = files.where(after_aggregation(archive_hour("source_file").isNotNull(), "_n"))
    landed = named.select(archive_hour("source_file").alias("source_hour"), F.lit(0).alias("rec"),
                          F.lit(1).alias("land"))
    both = recorded.unionByName(landed).groupBy("source_hour").agg(
        F.max("rec").alias("rec"), F.max("land").alias("land"))
    status = (F.when((F.col("rec") == 1) & (F.col("land") == 0), F.lit("recorded_not_landed"))
              .when((F.col("land") == 1) & (F.col("rec") == 0), F.lit("landed_not_recorded")))
    return both.select("source_hour", status.alias("status")).where(F.col("status").isNotNull())


def pending_days(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF_DAY,
                 start: date = HISTORY_START) -> DataFrame:
    """Days the refresh must (re)count for a run on ``as_of``, with their landing-zone globs."""
    return L.pending_days(daily_counts(spark, tables_dir), as_of, start, LANDING_ROOT)


# Hour of a ledger line: last path segment minus .json.gz / .json, read as yyyy-MM-dd-H.
_STEM = "regexp_replace(regexp_replace(url, '^.*/', ''), '\\.json(\\.gz)?$', '')"
LEDGER_HOUR_SQL = (f"CASE WHEN regexp_full_match({_STEM}, '\\d{{4}}-\\d{{2}}-\\d{{2}}-\\d{{1,2}}') "
                   f"AND CAST(regexp_extract({_STEM}, '-(\\d{{1,2}})$', 1) AS INTEGER) BETWEEN 0 AND 23 "
                   f"THEN try_cast(regexp_extract({_STEM}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) "
                   f"+ to_hours(CAST(regexp_extract({_STEM}, '-(\\d{{1,2}})$', 1) AS INTEGER)) END")

LEDGER_HOURS_SQL = f"""SELECT entry_id, {LEDGER_HOUR_SQL} AS source_hour,
       CASE WHEN url <> '' THEN regexp_replace(regexp_replace(url, '^.*/', ''), '\\.gz$', '') END AS landing_name
FROM ingest_ledger"""

HIGH_WATER_MARK_SQL = f"""SELECT coalesce(max({LEDGER_HOUR_SQL}), TIMESTAMP '2011-02-11 23:00:00') AS last_hour
FROM ingest_ledger"""

_URL = ("'http://archive.forge.example/' || strftime(h, '%Y-%m-%d') || '-' || CAST(hour(h) AS VARCHAR) "
        "|| '.json.gz'")

PENDING_HOURS_SQL = f"""WITH m AS (SELECT coalesce(max({LEDGER_HOUR_SQL}), TIMESTAMP '2011-02-11 23:00:00') AS mark
    FROM ingest_ledger),
hrs AS (SELECT unnest(generate_series(mark + INTERVAL 1 HOUR, TIMESTAMP '2019-02-03 23:00:00', INTERVAL 1 HOUR)) AS h
    FROM m)
SELECT h AS source_hour, {_URL} AS url FROM hrs"""

INTERIOR_GAP_HOURS_SQL = f"""WITH r AS (SELECT DISTINCT {LEDGER_HOUR_SQL} AS h FROM ingest_ledger),
g AS (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM r)
SELECT h AS source_hour, {_URL} AS url FROM g WHERE h NOT IN (SELECT h FROM r WHERE h IS NOT NULL)"""

LEDGER_RECONCILIATION_SQL = f"""WITH r AS (SELECT DISTINCT {LEDGER_HOUR_SQL} AS h FROM ingest_ledger),
l AS (SELECT DISTINCT CAST(regexp_extract(source_file, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})-', 1) AS DATE)
        + to_hours(CAST(regexp_extract(source_file, '-(\\d{{1,2}})[.]json$', 1) AS INTEGER)) AS h FROM activity)
SELECT h AS source_hour, 'recorded_not_landed' AS status FROM r WHERE h IS NOT NULL AND h NOT IN (SELECT h FROM l)
UNION ALL
SELECT h, 'landed_not_recorded' FROM l WHERE h NOT IN (SELECT h FROM r WHERE h IS NOT NULL)"""

PENDING_DAYS_SQL = f"""WITH {DAILY_CTE}, m AS (
    SELECT coalesce(max(d), DATE '2017-01-01') AS lo FROM daily WHERE d <= DATE '2019-02-03'),
days AS (SELECT CAST(unnest(generate_series(lo, DATE '2019-02-03', INTERVAL 1 DAY)) AS DATE) AS d FROM m)
SELECT d AS period_start, 's3a://landing-zone/' || strftime(d, '%Y-%m-%d') || '*' AS path FROM days"""

"""Repository-creation series with period-over-period growth.

All jobs read ``activity``, keep repository creations (type exactly ``CreateEvent`` or
``Event`` and ``payload.ref_type`` or ``payload.object`` exactly ``repository``), bucket
them by the UTC time of ``created_at`` and compare each period with its baseline period.
Rows with an unreadable time are left out; repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import month_start, quarter_start, utc_hour_start, week_start
from tidemark.operators.events import select_creations
from tidemark.operators.series import (
    count_by,
    count_with_growth,
    grains_with_growth,
    next_day_same_hour,
    next_month,
    next_quarter,
    next_week,
    next_year,
    running_total,
)
from tidemark.plans.sql import DAILY_CTE, EVENT_TIME_SQL, IS_CREATION_SQL
from tidemark.sources.tables import ACTIVITY, read_table


def creations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repository creations of the activity table with their UTC time and day (null when unreadable)."""
    return select_creations(read_table(spark, tables_dir, ACTIVITY))


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_by(creations(spark, tables_dir), F.col("event_day"))


def daily_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creations per UTC day, with growth against the same weekday one week earlier."""
    return count_with_growth(creations(spark, tables_dir), F.col("event_day"), next_week)


def weekly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creations per Monday-start week, with growth against the previous week."""
    return count_with_growth(creations(spark, tables_dir), week_start("event_day"), next_week)


def monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creations per calendar month (UTC), with growth against the previous month."""
    return count_with_growth(creations(spark, tables_dir), month_start("event_day"), next_month)


def quarterly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creations per calendar quarter, with growth against the previous quarter."""
    return count_with_growth(creations(spark, tables_dir), quarter_start("event_day"), next_quarter)


def yearly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creations per month, with growth against the same month one year earlier."""
    return count_with_growth(creations(spark, tables_dir), month_start("event_day"), next_year)


def hourly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creations per UTC hour, with growth against the same hour one day earlier."""
    return count_with_growth(creations(spark, tables_dir), utc_hour_start("event_time"), next_day_same_hour)


def creation_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day, Monday-week and month series with growth, as (grain, period_start, ...) rows,
    all rolled up from one daily aggregation."""
    return grains_with_growth(creations(spark, tables_dir), F.col("event_day"))


DAILY_GROWTH_SQL = f"""WITH {DAILY_CTE}
SELECT a.d AS period_start, a.n AS event_count,
       (a.n - coalesce(b.n, a.n)) / CAST(coalesce(b.n, a.n) AS DOUBLE) AS growth_rate
FROM daily a LEFT JOIN daily b ON b.d = a.d - INTERVAL 7 DAY"""


def _period_growth_sql(period_expr: str, baseline_join: str) -> str:
    return f"""WITH {DAILY_CTE}, s AS (
    SELECT CAST({period_expr} AS DATE) AS p, sum(n)::BIGINT AS n FROM daily GROUP BY 1
)
SELECT a.p AS period_start, a.n AS event_count,
       (a.n - coalesce(b.n, a.n)) / CAST(coalesce(b.n, a.n) AS DOUBLE) AS growth_rate
FROM s a LEFT JOIN s b ON {baseline_join}"""


WEEKLY_GROWTH_SQL = _period_growth_sql("date_trunc('week', d)", "b.p = a.p - INTERVAL 7 DAY")
MONTHLY_GROWTH_SQL = _period_growth_sql("date_trunc('month', d)", "b.p = a.p - INTERVAL 1 MONTH")
QUARTERLY_GROWTH_SQL = _period_growth_sql("date_trunc('quarter', d)", "b.p = a.p - INTERVAL 3 MONTH")
YEARLY_GROWTH_SQL = _period_growth_sql("date_trunc('month', d)", "b.p = a.p - INTERVAL 1 YEAR")

HOURLY_GROWTH_SQL = f"""WITH creations AS (
    SELECT date_trunc('hour', {EVENT_TIME_SQL}) AS h
    FROM activity WHERE {IS_CREATION_SQL}
), s AS (SELECT h, count(*)::BIGINT AS n FROM creations WHERE h IS NOT NULL GROUP BY h)
SELECT a.h AS period_start, a.n AS event_count,
       (a.n - coalesce(b.n, a.n)) / CAST(coalesce(b.n, a.n) AS DOUBLE) AS growth_rate
FROM s a LEFT JOIN s b ON b.h = a.h - INTERVAL 24 HOUR"""

CREATION_SERIES_SQL = f"""WITH {DAILY_CTE}, s AS (
    SELECT 'day' AS grain, d AS p, n FROM daily
    UNION ALL SELECT 'week', CAST(date_trunc('week', d) AS DATE), n FROM daily
    UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE), n FROM daily
), g AS (SELECT grain, p, sum(n)::BIGINT AS n FROM s GROUP BY 1, 2)
SELECT a.grain, a.p AS period_start, a.n AS event_count,
       (a.n - coalesce(b.n, a.n)) / CAST(coalesce(b.n, a.n) AS DOUBLE) AS growth_rate
FROM g a LEFT JOIN g b ON b.grain = a.grain AND b.p = CASE WHEN a.grain = 'month'
    THEN CAST(a.p - INTERVAL 1 MONTH AS DATE) ELSE CAST(a.p - INTERVAL 7 DAY AS DATE) END"""


def daily_growth_distinct_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creations per UTC day counted once per event id, so re-deliveries do not inflate counts,
    with week-over-week growth."""
    ids = creations(spark, tables_dir).select("event_day", "id").where(F.col("id").isNotNull()).distinct()
    return count_with_growth(ids, F.col("event_day"), next_week)


def rolling_7day_creations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each day with creations: the total over that day and the 6 before it, the total over
    the 7 days before those, and the growth between them (0.0 when the earlier total is 0).

    Each daily count is sent to the 14 days whose windows contain it, and one aggregation
    sums them, so both windows come from one distributed pass over the daily series.
    """
    daily = daily_counts(spark, tables_dir)
    fanned = daily.select(F.col("period_start").alias("_d"), "event_count",
                          F.explode(F.sequence(F.lit(0), F.lit(13))).alias("_k"))
    sums = fanned.groupBy(F.date_add("_d", F.col("_k")).alias("period_start")).agg(
        F.sum(F.when(F.col("_k") <= 6, F.col("event_count")).otherwise(F.lit(0))).alias("window_count"),
        F.sum(F.when(F.col("_k") >= 7, F.col("event_count")).otherwise(F.lit(0))).alias("prior_count"),
        F.max(F.col("_k") == 0).alias("_has"),
    )
    w, p = F.col("window_count"), F.col("prior_count")
    return sums.where("_has").select(
        "period_start", w.cast("long").alias("window_count"), p.cast("long").alias("prior_count"),
        F.when(p > 0, (w - p) / p).otherwise(F.lit(0.0)).alias("growth_rate"))


def cumulative_repo_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creations per day and the running total up to and including each day."""
    return running_total(daily_counts(spark, tables_dir), total="cumulative_count")


DAILY_GROWTH_DISTINCT_EVENTS_SQL = f"""WITH creations AS (
    SELECT id, CAST({EVENT_TIME_SQL} AS DATE) AS d FROM activity WHERE {IS_CREATION_SQL}
), daily AS (SELECT d, count(DISTINCT id)::BIGINT AS n FROM creations WHERE d IS NOT NULL GROUP BY d)
SELECT a.d AS period_start, a.n AS event_count,
       (a.n - coalesce(b.n, a.n)) / CAST(coalesce(b.n, a.n) AS DOUBLE) AS growth_rate
FROM daily a LEFT JOIN daily b ON b.d = a.d - INTERVAL 7 DAY"""

ROLLING_7DAY_CREATIONS_SQL = f"""WITH {DAILY_CTE}, w AS (
    SELECT a.d,
           coalesce(sum(b.n) FILTER (WHERE b.d BETWEEN a.d - 6 AND a.d), 0)::BIGINT AS window_count,
           coalesce(sum(b.n) FILTER (WHERE b.d BETWEEN a.d - 13 AND a.d - 7), 0)::BIGINT AS prior_count
    FROM daily a LEFT JOIN daily b ON b.d BETWEEN a.d - 13 AND a.d GROUP BY a.d)
SELECT d AS period_start, window_count, prior_count,
       CASE WHEN prior_count > 0 THEN (window_count - prior_count) / CAST(prior_count AS DOUBLE) ELSE 0.0 END
           AS growth_rate
FROM w"""

CUMULATIVE_REPO_COUNT_SQL = f"""WITH {DAILY_CTE}
SELECT d AS period_start, n AS event_count, (sum(n) OVER (ORDER BY d))::BIGINT AS cumulative_count FROM daily"""

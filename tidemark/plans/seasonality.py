"""Calendar analyses of daily repository creations: gaps, weekday seasonality, a before/after
comparison around a policy change, anomaly flags, a trend forecast and a sampled estimate.

Where a day without creations matters, the daily series is made dense over its span of
calendar days. That span is bounded by the calendar (a few thousand days), not by the
number of events.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import hour_of_day, month_start
from tidemark.operators.series import after_aggregation, count_by, dense_daily, growth_rate, next_week, with_baseline
from tidemark.operators.stats import fit_trend_with_weekdays, iso_weekday, trailing_median
from tidemark.plans.growth import creations, daily_counts
from tidemark.plans.sql import DAILY_CTE, EVENT_TIME_SQL, IS_CREATION_SQL

# The day the platform's policy change took effect, and the window compared on each side.
POLICY_CHANGE_DAY = date(2019, 1, 7)
POLICY_WINDOW_DAYS = 21
# Anomaly detection: the trailing window of the median and the relative departure that flags a day.
ANOMALY_WINDOW_DAYS = 28
ANOMALY_THRESHOLD = 0.5
# The forecast is fitted before the change day and compared with the days through this one.
FORECAST_END_DAY = date(2019, 1, 31)


def series_gap_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days strictly inside the daily creation series without creations, and the day
    7 days later whose growth baseline they leave missing (null if that day has no creations)."""
    dense = dense_daily(daily_counts(spark, tables_dir))
    # Shift backwards: each day's count becomes the "next week" value of the day 7 days earlier.
    ahead = with_baseline(dense, lambda p: F.date_sub(p, 7), value="event_count", baseline="_ahead")
    return ahead.where(F.col("event_count") == 0).select(
        "period_start",
        F.when(F.col("_ahead") > 0, F.date_add("period_start", 7)).alias("next_day_affected"))


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily creations per ISO weekday in each month, days without creations counted as 0."""
    dense = dense_daily(daily_counts(spark, tables_dir))
    return dense.groupBy(month_start("period_start").alias("period_start"),
                         iso_weekday("period_start").alias("weekday")).agg(
        F.count(F.lit(1)).cast("int").alias("days"), F.avg("event_count").alias("mean_count"))


def policy_change_effect(spark: SparkSession, tables_dir: str, change_day: date = POLICY_CHANGE_DAY,
                         window: int = POLICY_WINDOW_DAYS) -> DataFrame:
    """Mean daily creations in the ``window`` days before and from ``change_day``, and their ratio."""
    daily = daily_counts(spark, tables_dir)
    start, d, n = F.lit(change_day), F.col("period_start"), F.col("event_count")
    in_before = (d >= F.date_sub(start, window)) & (d < start)
    in_after = (d >= start) & (d < F.date_add(start, window))
    totals = daily.agg(F.coalesce(F.sum(F.when(in_before, n)), F.lit(0)).alias("_b"),
                       F.coalesce(F.sum(F.when(in_after, n)), F.lit(0)).alias("_a"))
    before, after = F.col("_b") / F.lit(float(window)), F.col("_a") / F.lit(float(window))
    return totals.select(
        F.lit(window).cast("int").alias("window_days"), before.alias("before_mean"), after.alias("after_mean"),
        F.when(before > 0, after / before - F.lit(1.0)).alias("change_ratio"))


def anomalous_days(spark: SparkSession, tables_dir: str, window: int = ANOMALY_WINDOW_DAYS,
                   threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Days whose creations depart from the median of the preceding ``window`` days by more than
    ``threshold`` times that median (days without creations count as 0 and can be flagged)."""
    dense = dense_daily(daily_counts(spark, tables_dir))
    med = trailing_median(dense, window)
    m, c = F.col("baseline_median"), F.col("event_count")
    return (med.where((m > 0) & (F.abs(c - m) > F.lit(threshold) * m))
            .select("period_start", "event_count", "baseline_median", ((c - m) / m).alias("deviation")))


def creation_trend_forecast(spark: SparkSession, tables_dir: str, change_day: date = POLICY_CHANGE_DAY,
                            end_day: date = FORECAST_END_DAY) -> DataFrame:
    """Fit trend and weekday seasonality to daily creations before ``change_day`` and compare the
    forecast with the actual counts from ``change_day`` through ``end_day``."""
    daily = daily_counts(spark, tables_dir).where(F.col("period_start") <= F.lit(end_day))
    first = daily.agg(F.min(F.when(F.col("event_count") > 0, F.col("period_start"))).alias("_lo"))
    days = first.select(F.explode(F.sequence("_lo", F.lit(end_day))).alias("period_start"))
    dense = days.join(daily, "period_start", "left").select(
        "period_start", F.coalesce("event_count", F.lit(0)).cast("long").alias("event_count"))
    frame, model = fit_trend_with_weekdays(dense, change_day)
    scored = model.transform(frame.where(F.col("period_start") >= F.lit(change_day)))
    return scored.select("period_start", F.col("event_count").alias("actual"), F.col("prediction").alias("predicted"),
                         (F.col("event_count") - F.col("prediction")).alias("residual"))


def estimate_from_sample(sampled_creations: DataFrame, fraction: float) -> DataFrame:
    """Daily creations estimated from the creations of a ``fraction`` sample of archives:
    the sampled count, the count scaled by ``1 / fraction``, and week-over-week growth of
    the estimate."""
    sampled = count_by(sampled_creations, F.col("event_day"), value="sampled_count")
    est = sampled.withColumn("estimated_count", F.col("sampled_count") / F.lit(fraction))
    based = with_baseline(est, next_week, value="estimated_count", baseline="_b", carry=["sampled_count"])
    return based.select("period_start", "sampled_count", "estimated_count",
                        growth_rate("estimated_count", "_b").alias("growth_rate"))


def sampled_daily_creations(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Estimate daily creations and growth from a random sample of hourly archives, scaled up.

    Whole archives are sampled by a seeded hash of their name, so the same archives are picked
    on every run and each sampled archive is counted in full. The estimate is the sampled
    count divided by ``fraction``. Over archive files, ``pipelines.sampled_archive_creations``
    reads only the sampled files.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    buckets = 1_000_000
    picked = F.pmod(F.xxhash64(F.col("source_file"), F.lit(seed)), F.lit(buckets)) < F.lit(int(fraction * buckets))
    return estimate_from_sample(creations(spark, tables_dir).where(picked), fraction)


_DENSE = f"""{DAILY_CTE}, cal AS (
    SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM daily
), dense AS (SELECT cal.d, coalesce(daily.n, 0)::BIGINT AS n FROM cal LEFT JOIN daily USING (d))"""

SERIES_GAP_DAYS_SQL = f"""WITH {_DENSE}
SELECT a.d AS period_start, CASE WHEN b.n > 0 THEN b.d END AS next_day_affected
FROM dense a LEFT JOIN dense b ON b.d = a.d + 7 WHERE a.n = 0"""

WEEKDAY_PROFILE_SQL = f"""WITH {_DENSE}
SELECT CAST(date_trunc('month', d) AS DATE) AS period_start, CAST(isodow(d) AS INTEGER) AS weekday,
       CAST(count(*) AS INTEGER) AS days, avg(n) AS mean_count
FROM dense GROUP BY 1, 2"""

POLICY_CHANGE_EFFECT_SQL = f"""WITH {DAILY_CTE}
SELECT 21 AS window_days,
       coalesce(sum(n) FILTER (WHERE d BETWEEN DATE '2019-01-07' - 21 AND DATE '2019-01-07' - 1), 0) / 21.0
           AS before_mean,
       coalesce(sum(n) FILTER (WHERE d BETWEEN DATE '2019-01-07' AND DATE '2019-01-07' + 20), 0) / 21.0
           AS after_mean,
       CASE WHEN before_mean > 0 THEN after_mean / before_mean - 1 END AS change_ratio
FROM daily"""

ANOMALOUS_DAYS_SQL = f"""WITH {_DENSE}, w AS (
    SELECT d, n, median(n) OVER (ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS m,
           min(d) OVER () AS first_day FROM dense)
SELECT d AS period_start, n AS event_count, CAST(m AS DOUBLE) AS baseline_median, (n - m) / m AS deviation
FROM w WHERE d >= first_day + 28 AND m > 0 AND abs(n - m) > 0.5 * m"""


def hourly_profile_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean repository creations per UTC hour of day in each month.

    The days considered are every calendar day from the first through the last creation day
    (days without creations count as zero); each month's mean divides its creations at that
    hour by its considered days.
    """
    c = creations(spark, tables_dir)
    day_hours = c.groupBy("event_day", hour_of_day("event_time").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    day_hours = day_hours.where(after_aggregation(F.col("event_day").isNotNull(), "n"))
    per_hour = day_hours.groupBy(month_start("event_day").alias("period_start"), "hour").agg(F.sum("n").alias("n"))
    daily = day_hours.groupBy(F.col("event_day").alias("period_start")).agg(F.sum("n").alias("event_count"))
    days = dense_daily(daily).groupBy(month_start("period_start").alias("period_start")).agg(
        F.count(F.lit(1)).cast("int").alias("days"))
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    grid = days.select("period_start", hours, "days", F.lit(0).cast("long").alias("n"))
    counts = per_hour.select("period_start", "hour", F.lit(None).cast("int").alias("days"),
                             F.col("n").cast("long").alias("n"))
    # A union and one aggregation (not a join) keeps every branch on one scan of the events.
    both = grid.unionByName(counts).groupBy("period_start", "hour").agg(
        F.max("days").alias("days"), F.sum("n").alias("n"))
    return both.select("period_start", F.col("hour").cast("int").alias("hour"), "days",
                       (F.col("n") / F.col("days")).alias("mean_count"))


HOURLY_PROFILE_MONTHLY_SQL = f"""WITH {_DENSE}, days AS (
    SELECT CAST(date_trunc('month', d) AS DATE) AS m, CAST(count(*) AS INTEGER) AS days FROM dense GROUP BY 1),
hrs AS (SELECT CAST(date_trunc('month', d) AS DATE) AS m, hour(date_trunc('hour', {EVENT_TIME_SQL})) AS h,
               count(*) AS n
        FROM (SELECT *, CAST({EVENT_TIME_SQL} AS DATE) AS d FROM activity WHERE {IS_CREATION_SQL})
        WHERE d IS NOT NULL GROUP BY 1, 2)
SELECT days.m AS period_start, CAST(g.h AS INTEGER) AS hour, days.days,
       coalesce(hrs.n, 0) / CAST(days.days AS DOUBLE) AS mean_count
FROM days CROSS JOIN (SELECT unnest(range(0, 24)) AS h) g
LEFT JOIN hrs ON hrs.m = days.m AND hrs.h = g.h"""

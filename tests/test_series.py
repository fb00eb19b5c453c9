"""Growth semantics on hand-made series: missing baselines, no fallback, calendar months."""

import numpy as np
from pyspark.sql import functions as F

from tests.rows import GROWTH_DAYS, GROWTH_MONTHS, activity_frame, growth_rows, write_tables
from tidemark.operators.series import dense_daily, running_total
from tidemark.operators.stats import trailing_median
from tidemark.plans import growth, seasonality


def _as_str(rows):
    return [(str(r[0]), r[1], r[2]) for r in rows]


def test_daily_growth_fixture(spark, scratch_dir):
    tables = write_tables(spark, scratch_dir, activity=activity_frame(spark, growth_rows()))
    got = _as_str(growth.daily_growth(spark, tables).orderBy("period_start").collect())
    assert got == [(d, n, g) for d, n, g in GROWTH_DAYS]


def test_monthly_growth_fixture(spark, scratch_dir):
    tables = write_tables(spark, scratch_dir, activity=activity_frame(spark, growth_rows()))
    got = _as_str(growth.monthly_growth(spark, tables).orderBy("period_start").collect())
    assert [(d, n) for d, n, _ in got] == [(d, n) for d, n, _ in GROWTH_MONTHS]
    assert np.allclose([g for *_, g in got], [g for *_, g in GROWTH_MONTHS])


def test_weekly_counts_sum_days(spark, scratch_dir):
    tables = write_tables(spark, scratch_dir, activity=activity_frame(spark, growth_rows()))
    weeks = {str(r.period_start): r.event_count for r in growth.weekly_growth(spark, tables).collect()}
    # 2023-12-31 is a Sunday, so it belongs to the week of Monday 2023-12-25.
    assert weeks["2023-12-25"] == 27 and weeks["2024-01-01"] == 14 and weeks["2024-01-08"] == 22


def test_running_total_matches_cumulative_sum(spark):
    rows = [(f"20{y:02d}-0{m}-1{d}", n) for y, m, d, n in [(17, 1, 1, 3), (17, 5, 2, 4), (18, 1, 3, 1),
                                                              (18, 2, 4, 9), (19, 3, 5, 2)]]
    df = spark.createDataFrame(rows, "d STRING, event_count BIGINT").select(
        F.to_date("d").alias("period_start"), "event_count")
    got = [r.cumulative for r in running_total(df).orderBy("period_start").collect()]
    assert got == list(np.cumsum([n for _, n in rows]))


def test_trailing_median_matches_numpy(spark):
    values = [int(v) for v in np.random.default_rng(3).integers(0, 50, size=60)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, event_count BIGINT").select(
        F.date_add(F.lit("2024-01-01").cast("date"), F.col("i")).alias("period_start"), "event_count")
    got = {r.period_start.toordinal(): r.baseline_median for r in trailing_median(df, 28).collect()}
    first = min(got)
    assert len(got) == 60 - 28
    for k, m in got.items():
        i = k - first + 28
        assert m == float(np.median(values[i - 28:i]))


def test_dense_daily_fills_zeros_inside_span_only(spark):
    df = spark.createDataFrame([("2024-01-01", 2), ("2024-01-04", 5)], "d STRING, event_count BIGINT").select(
        F.to_date("d").alias("period_start"), "event_count")
    got = [(str(r.period_start), r.event_count) for r in dense_daily(df).orderBy("period_start").collect()]
    assert got == [("2024-01-01", 2), ("2024-01-02", 0), ("2024-01-03", 0), ("2024-01-04", 5)]


def test_series_gap_days_points_to_the_affected_day(spark, scratch_dir):
    tables = write_tables(spark, scratch_dir, activity=activity_frame(spark, growth_rows()))
    gaps = {str(r.period_start): r.next_day_affected for r in seasonality.series_gap_days(spark, tables).collect()}
    assert str(gaps["2024-01-03"]) == "2024-01-10"
    assert gaps["2024-01-04"] is None
    assert "2024-01-01" not in gaps and "2023-12-30" not in gaps

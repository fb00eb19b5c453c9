"""Estimates checked against exact or brute-force answers."""

import numpy as np
from pyspark.sql import functions as F

from tests.compare import tables_dir
from tidemark.functions.events import is_repository_creation
from tidemark.functions.times import iso_instant, month_start, utc_date
from tidemark.plans import activity, seasonality
from tidemark.plans.growth import daily_counts
from tidemark.sources.tables import ACTIVITY, read_table


def test_approx_daily_creators_within_five_percent(spark):
    tables = tables_dir("sf0.01")
    act = read_table(spark, tables, ACTIVITY).where(is_repository_creation())
    exact = {r.d: r.n for r in act.groupBy(utc_date(iso_instant("created_at")).alias("d")).agg(
        F.countDistinct("actor.id").alias("n")).collect() if r.d is not None}
    got = {r.period_start: r.creators for r in activity.approx_daily_creators(spark, tables).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_monthly_active_repos_within_five_percent(spark):
    tables = tables_dir("sf0.01")
    act = read_table(spark, tables, ACTIVITY)
    exact = {r.m: r.n for r in act.groupBy(month_start(utc_date(iso_instant("created_at"))).alias("m")).agg(
        F.countDistinct("repo.id").alias("n")).collect() if r.m is not None}
    got = {r.period_start: r.active_repos for r in activity.approx_monthly_active_repos(spark, tables).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_forecast_matches_least_squares(spark):
    tables = tables_dir("sf0.01")
    daily = {r.period_start: r.event_count for r in daily_counts(spark, tables).collect()}
    first = min(daily)
    end, change = seasonality.FORECAST_END_DAY, seasonality.POLICY_CHANGE_DAY
    days = [first.fromordinal(o) for o in range(first.toordinal(), end.toordinal() + 1)]
    y = np.array([daily.get(d, 0) for d in days], dtype=float)
    t = np.array([(d - first).days for d in days], dtype=float)
    wd = np.array([d.isoweekday() for d in days])
    x = np.column_stack([np.ones_like(t), t] + [(wd == w).astype(float) for w in range(2, 8)])
    train = np.array([d < change for d in days])
    coef, *_ = np.linalg.lstsq(x[train], y[train], rcond=None)
    want = {d: float(v) for d, v, tr in zip(days, x @ coef, train) if not tr}
    got = {r.period_start: r.predicted for r in seasonality.creation_trend_forecast(spark, tables).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[d] - want[d]) <= 1e-6 * max(1.0, abs(want[d])) for d in want)


def test_sampled_estimate_equals_brute_force_selection(spark):
    tables = tables_dir("sf0.01")
    got = {r.period_start: (r.sampled_count, r.estimated_count)
           for r in seasonality.sampled_daily_creations(spark, tables, fraction=0.25, seed=11).collect()}
    act = read_table(spark, tables, ACTIVITY).where(is_repository_creation())
    picked = act.where(F.pmod(F.xxhash64("source_file", F.lit(11)), F.lit(1_000_000)) < 250_000)
    want = {r.d: r.n for r in picked.groupBy(utc_date(iso_instant("created_at")).alias("d")).count()
            .withColumnRenamed("count", "n").collect() if r.d is not None}
    assert {d: s for d, (s, _) in got.items()} == want
    assert all(e == s / 0.25 for s, e in got.values())

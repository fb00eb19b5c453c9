"""Property tests against brute-force Python versions on random small inputs."""

from datetime import date, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.labels import percent_label
from tidemark.operators.series import count_with_growth, grains_with_growth, next_month, next_week

START = date(2023, 12, 20)


def _brute(days, period_of, baseline_of):
    counts = {}
    for d in days:
        p = period_of(d)
        counts[p] = counts.get(p, 0) + 1
    out = {}
    for p, n in counts.items():
        b = counts.get(baseline_of(p), n)
        out[p] = (n, (n - b) / b)
    return out


def _week(d):
    return d - timedelta(days=d.weekday())


def _month(d):
    return d.replace(day=1)


def _prev_month(m):
    return (m - timedelta(days=1)).replace(day=1)


def _frame(spark, offsets):
    return spark.createDataFrame([(o,) for o in offsets], "o INT").select(
        F.date_add(F.lit(START), F.col("o")).alias("d"))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=90), min_size=1, max_size=60))
def test_growth_matches_brute_force(spark, offsets):
    days = [START + timedelta(days=o) for o in offsets]
    df = _frame(spark, offsets)
    got = {r.period_start: (r.event_count, r.growth_rate)
           for r in count_with_growth(df, F.col("d"), next_week).collect()}
    assert got == _brute(days, lambda d: d, lambda d: d - timedelta(days=7))
    got_m = {r.period_start: (r.event_count, r.growth_rate)
             for r in count_with_growth(df, F.trunc("d", "month"), next_month).collect()}
    assert got_m == _brute(days, _month, _prev_month)
    grains = {}
    for r in grains_with_growth(df, F.col("d")).collect():
        grains.setdefault(r.grain, {})[r.period_start] = (r.event_count, r.growth_rate)
    assert grains["week"] == _brute(days, _week, lambda w: w - timedelta(days=7))
    assert grains["month"] == got_m and grains["day"] == got


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-5, max_value=5, allow_nan=False), min_size=1, max_size=30))
def test_percent_label_matches_python_rounding(spark, rates):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rates)], "i INT, r DOUBLE")
    got = {row.i: row.label for row in df.select("i", percent_label("r").alias("label")).collect()}
    want = {i: f"{round(r * 1000) / 10 + 0.0:.1f}%" for i, r in enumerate(rates)}
    assert got == want


@settings(max_examples=6, deadline=None)
@given(st.dictionaries(st.integers(min_value=0, max_value=1500), st.integers(min_value=1, max_value=50),
                       min_size=1, max_size=40))
def test_running_total_matches_cumulative_sum(spark, counts):
    from tidemark.operators.series import running_total

    df = spark.createDataFrame(list(counts.items()), "o INT, event_count BIGINT").select(
        F.date_add(F.lit(START), F.col("o")).alias("period_start"), "event_count")
    got = [(r.period_start, r.cumulative) for r in running_total(df).orderBy("period_start").collect()]
    total, want = 0, []
    for o in sorted(counts):
        total += counts[o]
        want.append((START + timedelta(days=o), total))
    assert got == want

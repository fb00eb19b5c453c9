"""Period series: counts per period and period-over-period growth.

A series is a DataFrame with one row per (keys..., period). Periods with nothing in them
are absent; they are never filled with zero, because that would add rows and change rates.

Growth compares each period with its baseline period (7 days earlier, one calendar month
earlier, ...). A missing baseline makes the row its own baseline, so growth is 0.0, and it
never falls back to an older period. The baseline is attached by *shift-and-merge*: every
row is emitted twice, once as itself and once as the baseline of the period it serves, and
one aggregation on (keys..., period) pairs them up. This is a single hash-partitioned pass
over the (already aggregated) series: no self-join that would scan the input twice, and no
un-partitioned window that would pull the series into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import MICROS_PER_DAY, month_start, week_start

NextPeriod = Callable[[Column], Column]


def next_week(p: Column) -> Column:
    """The day or week that ``p`` is the week-earlier baseline of."""
    return F.date_add(p, 7)


def next_month(p: Column) -> Column:
    return F.add_months(p, 1)


def next_quarter(p: Column) -> Column:
    return F.add_months(p, 3)


def next_year(p: Column) -> Column:
    return F.add_months(p, 12)


def next_day_same_hour(p: Column) -> Column:
    """The hour exactly 24 hours later (instants, so no daylight-saving ambiguity)."""
    return F.timestamp_micros(F.unix_micros(p) + F.lit(MICROS_PER_DAY))


# Grains of the published creation series: how a day maps to its period, and which later
# period a period is the baseline of. Days and weeks compare with 7 days earlier, months
# with the previous calendar month.
GRAINS: dict[str, tuple[Callable[[Column], Column], NextPeriod]] = {
    "day": (lambda d: d, next_week),
    "week": (week_start, next_week),
    "month": (month_start, next_month),
}


def after_aggregation(cond: Column, count: Column | str) -> Column:
    """``cond`` for use right after an aggregation, tied to the aggregated ``count`` (> 0).

    Catalyst pushes a filter that references only grouping keys below the aggregation, where
    it re-evaluates the key expression (a regex over an archive name, a time parse) once per
    input row. Referencing the count keeps the filter after the aggregation, once per group.
    """
    c = F.col(count) if isinstance(count, str) else count
    return F.when(cond, c > F.lit(0))


def count_by(df: DataFrame, period: Column, *, keys: Sequence[str] = (), name: str = "period_start",
             value: str = "event_count") -> DataFrame:
    """Count rows per (keys..., period); rows whose period is null are left out.

    Spark aggregates partially on the map side, so a hot key (one bot, one busy day) is
    pre-combined in every task before the shuffle. Null periods (unreadable times) are
    dropped after the aggregation, so the time is parsed once per row.
    """
    counted = df.groupBy(*keys, period.alias(name)).agg(F.count(F.lit(1)).alias(value))
    return counted.where(after_aggregation(F.col(name).isNotNull(), value))


def with_baseline(series: DataFrame, next_period: NextPeriod, *, period: str = "period_start",
                  value: str = "event_count", keys: Sequence[str] = (),
                  baseline: str = "baseline", carry: Sequence[str] = ()) -> DataFrame:
    """Attach to each row the value of its baseline period (null when that period has no row).

    ``series`` must have at most one row per (keys..., period). ``next_period`` maps a period
    to the period it is the baseline of (for week-over-week: ``p + 7 days``). Columns named in
    ``carry`` are kept from the row itself.
    """
    types = {f.name: f.dataType for f in series.schema.fields}
    p, v = F.col(period), F.col(value)

    def none(name: str):
        return F.lit(None).cast(types[name])

    both = F.array(
        F.struct(p.alias("p"), v.alias("v"), none(value).alias("b"), *[F.col(c).alias(c) for c in carry]),
        F.struct(next_period(p).alias("p"), none(value).alias("v"), v.alias("b"), *[none(c).alias(c) for c in carry]),
    )
    shifted = series.select(*keys, F.explode(both).alias("_x"))
    merged = shifted.groupBy(*keys, F.col("_x.p").alias(period)).agg(
        F.max("_x.v").alias(value), F.max("_x.b").alias(baseline), *[F.max(f"_x.{c}").alias(c) for c in carry]
    )
    return merged.where(F.col(value).isNotNull())


def count_with_growth(df: DataFrame, period: Column, next_period: NextPeriod, *, keys: Sequence[str] = (),
                      name: str = "period_start", value: str = "event_count",
                      rate: str = "growth_rate", weight: Column | None = None) -> DataFrame:
    """Count rows (or sum a positive ``weight``) per (keys..., period) and add
    period-over-period growth in one aggregation.

    Each row counts once for its own period and once as baseline for the period it serves,
    so the count and the baseline come out of the same (partially map-side) aggregation:
    one shuffle for the whole series. A baseline of 0 means the baseline period has no row.
    Rows whose period is null are left out.
    """
    w = F.lit(1) if weight is None else weight
    zero = F.lit(0)
    both = F.array(F.struct(period.alias("p"), w.alias("c"), zero.alias("b")),
                   F.struct(next_period(period).alias("p"), zero.alias("c"), w.alias("b")))
    counted = (df.select(*keys, F.explode(both).alias("_x"))
               .groupBy(*keys, F.col("_x.p").alias(name))
               .agg(F.sum("_x.c").cast("long").alias(value), F.sum("_x.b").cast("long").alias("_b")))
    kept = counted.where(after_aggregation(F.col(name).isNotNull(), value))
    return kept.select(*keys, name, value,
                       growth_rate(value, F.when(F.col("_b") > 0, F.col("_b"))).alias(rate))


def grains_with_growth(df: DataFrame, day: Column, grains: Sequence[str] = ("day", "week", "month"), *,
                       value: str = "event_count", weight: Column | None = None) -> DataFrame:
    """Every grain's series with growth, as (grain, period_start, value, growth_rate) rows, from
    one aggregation: each row (or weighted row) is counted for its day, week and month and as
    baseline for the periods those serve. Coarser periods are therefore exact sums of days."""
    w = F.lit(1) if weight is None else weight
    zero = F.lit(0)
    items = []
    for g in grains:
        to_period, nxt = GRAINS[g]
        p = to_period(day)
        items.append(F.struct(F.lit(g).alias("g"), p.alias("p"), w.alias("c"), zero.alias("b")))
        items.append(F.struct(F.lit(g).alias("g"), nxt(p).alias("p"), zero.alias("c"), w.alias("b")))
    counted = (df.select(F.explode(F.array(*items)).alias("_x"))
               .groupBy(F.col("_x.g").alias("grain"), F.col("_x.p").alias("period_start"))
               .agg(F.sum("_x.c").cast("long").alias(value), F.sum("_x.b").cast("long").alias("_b")))
    kept = counted.where(after_aggregation(F.col("period_start").isNotNull(), value))
    return kept.select("grain", "period_start", value,
                       growth_rate(value, F.when(F.col("_b") > 0, F.col("_b"))).alias("growth_rate"))


def growth_rate(value: Column | str, baseline: Column | str) -> Column:
    """``(value - b) / b`` with ``b`` the baseline, or the value itself when there is none."""
    v = F.col(value) if isinstance(value, str) else value
    b = F.coalesce(F.col(baseline) if isinstance(baseline, str) else baseline, v)
    return F.try_divide((v - b).cast("double"), b.cast("double"))


def with_growth(series: DataFrame, next_period: NextPeriod, *, period: str = "period_start",
                value: str = "event_count", keys: Sequence[str] = (),
                rate: str = "growth_rate") -> DataFrame:
    """Add period-over-period growth to a series; see the module docstring for the rules."""
    based = with_baseline(series, next_period, period=period, value=value, keys=keys, baseline="_baseline")
    return based.select(*keys, period, value, growth_rate(value, "_baseline").alias(rate))


def grain_growth(daily: DataFrame, grains: Sequence[str] = ("day", "week", "month"), *,
                 value: str = "event_count") -> DataFrame:
    """Every grain's series with its growth, from one daily series (positive counts)."""
    return grains_with_growth(daily, F.col("period_start"), grains, value=value, weight=F.col(value))


def calendar(series: DataFrame, *, period: str = "period_start", value: str = "event_count",
             keys: Sequence[str] = ()) -> DataFrame:
    """Every calendar day from the first through the last day with a positive value (per key).

    The calendar is bounded by the span of days, not by the data volume. Its bounds are read
    from the series itself (not re-derived from the raw rows), so a plan that also joins the
    series shares one aggregation and one scan of the input.
    """
    has = F.col(value) > 0
    bounds = series.groupBy(*keys).agg(F.min(F.when(has, F.col(period))).alias("_lo"),
                                       F.max(F.when(has, F.col(period))).alias("_hi"))
    return bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias(period))


def dense_daily(series: DataFrame, *, period: str = "period_start", value: str = "event_count",
                keys: Sequence[str] = (), also: Sequence[str] = ()) -> DataFrame:
    """A daily series with the days between its first and last day (with a positive ``value``)
    filled with zero; columns in ``also`` are zero-filled alongside ``value``.

    The zero-valued calendar is unioned with the series and summed per day (no join), so the
    plan reads the series' aggregation once and shares it with the calendar bounds.
    """
    cols = [value, *also]
    days = calendar(series, period=period, value=value, keys=keys).select(
        *keys, period, *[F.lit(0).cast("long").alias(c) for c in cols])
    both = series.select(*keys, period, *[F.col(c).cast("long").alias(c) for c in cols]).unionByName(days)
    return both.groupBy(*keys, period).agg(*[F.sum(c).cast("long").alias(c) for c in cols])


def running_total(series: DataFrame, *, period: str = "period_start", value: str = "event_count",
                  total: str = "cumulative", keys: Sequence[str] = ()) -> DataFrame:
    """Running sum of ``value`` in period order, computed per calendar year and then offset.

    Rows are summed within (keys..., year) partitions in parallel; the yearly totals (one row
    per key and year) are prefix-summed and joined back. No step pulls the whole series into
    a single task.
    """
    blk = F.year(F.col(period)).alias("_blk")
    s = series.select(*keys, period, value, blk)
    inside = Window.partitionBy(*keys, "_blk").orderBy(period).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (s.groupBy(*keys, "_blk").agg(F.sum(value).alias("_t"))
               .select(*keys, "_blk", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off")))
    # A left join keeps the two branches' aggregations identical (an inner join would push an
    # inferred not-null filter into one of them only), so they share one scan and shuffle.
    return (s.withColumn("_in", F.sum(value).over(inside))
            .join(offsets, [*keys, "_blk"], "left")
            .select(*keys, period, value, (F.col("_in") + F.coalesce(F.col("_off"), F.lit(0))).cast("long").alias(total)))

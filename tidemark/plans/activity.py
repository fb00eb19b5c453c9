"""Activity analytics beyond creation counts: distinct accounts and repositories,
concentration, rankings, re-deliveries and late data.

Distinct counts are computed in two stages (deduplicate on (period, id), then count per
period), so the first shuffle spreads by (period, id) and a bot that makes a tenth of all
rows collapses to one row per period before anything is grouped by period alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.times import archive_hour, month_start, utc_date, utc_hour_start, utc_hours_between, week_start
from tidemark.operators.events import normalize_events, select_creations, with_event_time
from tidemark.operators.series import after_aggregation, count_with_growth, next_week
from tidemark.plans.sql import CREATIONS_CTE, EVENT_TIME_SQL, IS_CREATION_SQL
from tidemark.sources.tables import ACTIVITY, read_table

# Spread of the first ranking stage in top-k reports: each month's accounts are ranked in
# this many independent slices before the slice winners are merged.
RANK_SLICES = 64


def _activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ACTIVITY)


def daily_active_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accounts active per UTC day, any event type, with week-over-week growth."""
    events = with_event_time(_activity(spark, tables_dir))
    pairs = events.select(F.col("event_day").alias("d"), F.col("actor.id").alias("_k")).where(
        F.col("_k").isNotNull()).distinct()
    return count_with_growth(pairs, F.col("d"), next_week, value="active_actors")


def weekly_active_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct repositories with any activity per Monday-start week, with week-over-week growth."""
    events = with_event_time(_activity(spark, tables_dir))
    pairs = events.select(week_start("event_day").alias("w"), F.col("repo.id").alias("_k")).where(
        F.col("_k").isNotNull()).distinct()
    return count_with_growth(pairs, F.col("w"), next_week, value="active_repos")


def approx_daily_creators(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Creations per day and an HyperLogLog++ estimate of the distinct accounts creating them.

    The sketch merges map-side, so the cost is one small state per (task, day) whatever the
    number of accounts; ``rsd`` is the sketch's relative standard deviation.
    """
    c = select_creations(_activity(spark, tables_dir))
    out = c.groupBy(F.col("event_day").alias("period_start")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.approx_count_distinct("actor.id", rsd).alias("creators"),
    )
    return out.where(after_aggregation(F.col("period_start").isNotNull(), "event_count"))


def approx_monthly_active_repos(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows per UTC month and an HyperLogLog++ estimate of the distinct repositories active in it."""
    events = with_event_time(_activity(spark, tables_dir))
    out = events.groupBy(month_start("event_day").alias("period_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("repo.id", rsd).alias("active_repos"),
    )
    return out.where(after_aggregation(F.col("period_start").isNotNull(), "rows"))


def actor_concentration_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the busiest account's share of all activity (ties go to the smaller id)."""
    events = with_event_time(_activity(spark, tables_dir))
    per_actor = (events.groupBy(month_start("event_day").alias("period_start"), F.col("actor.id").alias("actor_id"))
                 .agg(F.count(F.lit(1)).alias("n")))
    per_actor = per_actor.where(after_aggregation(F.col("period_start").isNotNull(), "n"))
    # The largest (n, -id) is the busiest account, smaller id first on ties.
    best = F.max(F.struct(F.col("n"), (-F.col("actor_id")).alias("neg_id"), F.col("actor_id")))
    per_month = per_actor.groupBy("period_start").agg(F.sum("n").alias("events"), best.alias("_top"))
    return per_month.select(
        "period_start",
        F.col("events").cast("long").alias("events"),
        F.col("_top.actor_id").alias("top_actor_id"),
        F.col("_top.n").alias("top_events"),
        (F.col("_top.n") / F.col("events")).alias("top_share"),
    )


def top_k_per_group(df: DataFrame, group: str, order: list, k: int, slices: int = RANK_SLICES,
                    slice_key=None, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group, in two stages so no group is ranked in a single task.

    Each group is first cut into ``slices`` by a hash of ``slice_key``; the top ``k`` of every
    slice are kept, and only those (at most ``k * slices`` rows per group) are ranked again.
    ``order`` must be a total order so that ranks are deterministic.
    """
    sk = slice_key if slice_key is not None else F.lit(0)
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(sk), F.lit(slices)))
    first = Window.partitionBy(group, "_slice").orderBy(*order)
    kept = sliced.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(group).orderBy(*order)
    return kept.withColumn(rank, F.row_number().over(final)).where(F.col(rank) <= k).drop("_slice", "_r")


def top_creating_actors_monthly(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per month, the ``k`` accounts that created the most repositories, ties by smaller id."""
    c = select_creations(_activity(spark, tables_dir))
    per_actor = c.groupBy(month_start("event_day").alias("period_start"), F.col("actor.id").alias("actor_id")).agg(
        F.min("actor.login").alias("login"), F.count(F.lit(1)).alias("creations"))
    per_actor = per_actor.where(after_aggregation(F.col("period_start").isNotNull(), "creations"))
    ranked = top_k_per_group(per_actor, "period_start", [F.desc("creations"), F.asc("actor_id")], k,
                             slice_key=F.col("actor_id"))
    return ranked.select("period_start", F.col("rank").cast("int").alias("rank"), "actor_id", "login", "creations")


def first_seen_repos_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories first observed per UTC day, and how many of them have a creation event anywhere."""
    events = normalize_events(_activity(spark, tables_dir))
    repos = events.groupBy(F.col("repo.id").alias("repo_id")).agg(
        F.min("event_time").alias("first_time"), F.max("is_creation").alias("has_creation"))
    firsts = repos.where(F.col("first_time").isNotNull()).withColumn("period_start", utc_date("first_time"))
    return firsts.groupBy("period_start").agg(
        F.count(F.lit(1)).alias("new_repos"),
        F.count(F.when(F.col("has_creation"), F.lit(1))).alias("new_with_creation"),
    )


def type_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct event type as exact text (null included): row count and first and last UTC day."""
    events = with_event_time(_activity(spark, tables_dir))
    return events.groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"), F.min("event_day").alias("first_day"), F.max("event_day").alias("last_day"))


def repeated_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids delivered more than once, with how many rows and archives carry them and the
    first and last archive hour (hours compared as times, not as names)."""
    per_file = (_activity(spark, tables_dir).groupBy("id", "source_file").agg(F.count(F.lit(1)).alias("n"))
                .withColumn("hour", archive_hour("source_file")))
    per_id = per_file.groupBy("id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files"),
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"))
    return per_id.where(F.col("rows") > 1).select(
        "id", F.col("rows").cast("long").alias("rows"), "files", "first_hour", "last_hour")


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive day, events landed in an archive hour later than their own hour, and the
    largest lateness in whole hours.

    Rows are first counted per (archive, event hour), so archive names are parsed once per
    aggregated row instead of once per event.
    """
    events = with_event_time(_activity(spark, tables_dir))
    per_hour = (events.groupBy("source_file", utc_hour_start("event_time").alias("event_hour"))
                .agg(F.count(F.lit(1)).alias("n")).withColumn("ah", archive_hour("source_file")))
    late = (per_hour.where(after_aggregation(F.col("event_hour") < F.col("ah"), "n"))
            .withColumn("late", utc_hours_between("event_hour", "ah")))
    return late.groupBy(utc_date("ah").alias("source_day")).agg(
        F.sum("n").cast("long").alias("late_rows"), F.max("late").alias("max_late_hours"))


def creation_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creations as a share of all events per UTC day, with the change against 7 days earlier."""
    events = normalize_events(_activity(spark, tables_dir))
    # Each event counts for its day and, as baseline, for the day a week later: one aggregation.
    e, c = F.lit(1), F.when(F.col("is_creation"), F.lit(1)).otherwise(F.lit(0))
    zero = F.lit(0)
    both = F.array(F.struct(F.col("event_day").alias("p"), e.alias("e"), c.alias("c"), zero.alias("be"), zero.alias("bc")),
                   F.struct(F.date_add("event_day", 7).alias("p"), zero.alias("e"), zero.alias("c"), e.alias("be"),
                            c.alias("bc")))
    daily = (events.select(F.explode(both).alias("_x")).groupBy(F.col("_x.p").alias("period_start"))
             .agg(*[F.sum(f"_x.{k}").cast("long").alias(k) for k in ("e", "c", "be", "bc")]))
    daily = daily.where(after_aggregation(F.col("period_start").isNotNull(), "e"))
    share = F.col("c") / F.col("e")
    base = F.when(F.col("be") > 0, F.col("bc") / F.col("be")).otherwise(share)
    return daily.select("period_start", F.col("e").alias("events"), F.col("c").alias("creations"),
                        share.alias("share"), (share - base).alias("share_change"))


DAILY_ACTIVE_ACTORS_SQL = f"""WITH e AS (SELECT CAST({EVENT_TIME_SQL} AS DATE) AS d, actor.id AS a FROM activity),
s AS (SELECT d, count(DISTINCT a)::BIGINT AS n FROM e WHERE d IS NOT NULL AND a IS NOT NULL GROUP BY d)
SELECT x.d AS period_start, x.n AS active_actors,
       (x.n - coalesce(y.n, x.n)) / CAST(coalesce(y.n, x.n) AS DOUBLE) AS growth_rate
FROM s x LEFT JOIN s y ON y.d = x.d - INTERVAL 7 DAY"""

WEEKLY_ACTIVE_REPOS_SQL = f"""WITH e AS (SELECT CAST(date_trunc('week', CAST({EVENT_TIME_SQL} AS DATE)) AS DATE) AS w,
    repo.id AS r FROM activity),
s AS (SELECT w, count(DISTINCT r)::BIGINT AS n FROM e WHERE w IS NOT NULL AND r IS NOT NULL GROUP BY w)
SELECT x.w AS period_start, x.n AS active_repos,
       (x.n - coalesce(y.n, x.n)) / CAST(coalesce(y.n, x.n) AS DOUBLE) AS growth_rate
FROM s x LEFT JOIN s y ON y.w = x.w - INTERVAL 7 DAY"""

ACTOR_CONCENTRATION_MONTHLY_SQL = f"""WITH e AS (
    SELECT CAST(date_trunc('month', {EVENT_TIME_SQL}) AS DATE) AS m, actor.id AS a FROM activity
), c AS (SELECT m, a, count(*) AS n FROM e WHERE m IS NOT NULL GROUP BY m, a),
r AS (SELECT m, a, n, sum(n) OVER (PARTITION BY m) AS total,
             row_number() OVER (PARTITION BY m ORDER BY n DESC, a ASC) AS k FROM c)
SELECT m AS period_start, total::BIGINT AS events, a AS top_actor_id, n::BIGINT AS top_events,
       n / CAST(total AS DOUBLE) AS top_share
FROM r WHERE k = 1"""

TOP_CREATING_ACTORS_MONTHLY_SQL = f"""WITH {CREATIONS_CTE}, c AS (
    SELECT CAST(date_trunc('month', d) AS DATE) AS m, actor.id AS a, min(actor.login) AS login, count(*)::BIGINT AS n
    FROM dated GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY m ORDER BY n DESC, a ASC) AS k FROM c)
SELECT m AS period_start, CAST(k AS INTEGER) AS rank, a AS actor_id, login, n AS creations FROM r WHERE k <= 10"""

FIRST_SEEN_REPOS_DAILY_SQL = f"""WITH e AS (SELECT repo.id AS r, {EVENT_TIME_SQL} AS t, {IS_CREATION_SQL} AS c FROM activity),
repos AS (SELECT r, min(t) AS first_time, bool_or(c) AS has_creation FROM e GROUP BY r)
SELECT CAST(first_time AS DATE) AS period_start, count(*)::BIGINT AS new_repos,
       count(*) FILTER (WHERE has_creation)::BIGINT AS new_with_creation
FROM repos WHERE first_time IS NOT NULL GROUP BY 1"""

TYPE_CATALOG_SQL = f"""SELECT type, count(*)::BIGINT AS rows, min(d) AS first_day, max(d) AS last_day
FROM (SELECT type, CAST({EVENT_TIME_SQL} AS DATE) AS d FROM activity) GROUP BY type"""

# The archive hour named by a yyyy-MM-dd-H.json file name.
SOURCE_HOUR_SQL = ("CAST(regexp_extract(source_file, '^(\\d{4}-\\d{2}-\\d{2})-', 1) AS DATE) + "
                   "to_hours(CAST(regexp_extract(source_file, '^\\d{4}-\\d{2}-\\d{2}-(\\d{1,2})[.]', 1) AS INTEGER))")

REPEATED_EVENT_IDS_SQL = f"""SELECT id, count(*)::BIGINT AS rows, count(DISTINCT source_file)::BIGINT AS files,
       min({SOURCE_HOUR_SQL}) AS first_hour, max({SOURCE_HOUR_SQL}) AS last_hour
FROM activity GROUP BY id HAVING count(*) > 1"""

LATE_ARRIVALS_SQL = f"""WITH e AS (SELECT date_trunc('hour', {EVENT_TIME_SQL}) AS eh, {SOURCE_HOUR_SQL} AS ah FROM activity)
SELECT CAST(ah AS DATE) AS source_day, count(*)::BIGINT AS late_rows,
       max(CAST(date_diff('hour', eh, ah) AS BIGINT)) AS max_late_hours
FROM e WHERE eh IS NOT NULL AND eh < ah GROUP BY 1"""

CREATION_SHARE_DAILY_SQL = f"""WITH e AS (SELECT CAST({EVENT_TIME_SQL} AS DATE) AS d, {IS_CREATION_SQL} AS c FROM activity),
s AS (SELECT d, count(*)::BIGINT AS events, count(*) FILTER (WHERE c)::BIGINT AS creations,
             count(*) FILTER (WHERE c) / CAST(count(*) AS DOUBLE) AS share
      FROM e WHERE d IS NOT NULL GROUP BY d)
SELECT x.d AS period_start, x.events, x.creations, x.share, x.share - coalesce(y.share, x.share) AS share_change
FROM s x LEFT JOIN s y ON y.d = x.d - INTERVAL 7 DAY"""

"""Keyed daily and monthly series: one series per event type, creation kind or owner kind,
each with its own period-over-period growth. Baselines never cross keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.events import CREATION_TYPES, REPOSITORY, creation_kind, is_creation_type
from tidemark.functions.times import month_start
from tidemark.operators.events import select_creations, with_event_time
from tidemark.operators.series import after_aggregation, count_with_growth, next_month, next_week
from tidemark.plans.sql import EVENT_TIME_SQL
from tidemark.sources.tables import ACTIVITY, read_table


def daily_growth_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily event counts for every event type (exact text, null type left out), each with
    week-over-week growth."""
    events = with_event_time(read_table(spark, tables_dir, ACTIVITY).where(F.col("type").isNotNull()))
    return count_with_growth(events, F.col("event_day"), next_week, keys=["type"])


def creation_kind_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily creations split by what was created (repository, branch or tag), each with
    week-over-week growth."""
    df = read_table(spark, tables_dir, ACTIVITY)
    rows = with_event_time(df.where(F.col("type").isin(list(CREATION_TYPES)) & F.col("payload").isNotNull())
                           .withColumn("kind", creation_kind()).where(F.col("kind").isNotNull()))
    return count_with_growth(rows, F.col("event_day"), next_week, keys=["kind"])


def creations_by_owner_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly repository creations by owner kind ('organisation' when ``org`` is set, else
    'user'), each with month-over-month growth."""
    c = select_creations(read_table(spark, tables_dir, ACTIVITY)).withColumn(
        "owner_kind", F.when(F.col("org").isNotNull(), F.lit("organisation")).otherwise(F.lit("user")))
    return count_with_growth(c, month_start("event_day"), next_month, keys=["owner_kind"])


def payload_version_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, repository creations recognised by ``ref_type`` only, by ``object`` only, and by both."""
    df = read_table(spark, tables_dir, ACTIVITY).where(is_creation_type())
    r = F.coalesce(F.col("payload.ref_type") == REPOSITORY, F.lit(False))
    o = F.coalesce(F.col("payload.object") == REPOSITORY, F.lit(False))
    rows = with_event_time(df.withColumn("_r", r).withColumn("_o", o).where(F.col("_r") | F.col("_o")))
    out = rows.groupBy(month_start("event_day").alias("period_start")).agg(
        F.count(F.when(F.col("_r") & ~F.col("_o"), F.lit(1))).alias("by_ref_type"),
        F.count(F.when(F.col("_o") & ~F.col("_r"), F.lit(1))).alias("by_object"),
        F.count(F.when(F.col("_r") & F.col("_o"), F.lit(1))).alias("by_both"),
    )
    return out.where(after_aggregation(F.col("period_start").isNotNull(), F.col("by_ref_type") + F.col("by_object")
                                       + F.col("by_both")))


def _keyed_growth_sql(key_expr: str, key_name: str, period_expr: str, where: str, shift: str) -> str:
    return f"""WITH e AS (SELECT {key_expr} AS k, CAST({period_expr} AS DATE) AS p FROM activity WHERE {where}),
s AS (SELECT k, p, count(*)::BIGINT AS n FROM e WHERE p IS NOT NULL AND k IS NOT NULL GROUP BY k, p)
SELECT a.k AS {key_name}, a.p AS period_start, a.n AS event_count,
       (a.n - coalesce(b.n, a.n)) / CAST(coalesce(b.n, a.n) AS DOUBLE) AS growth_rate
FROM s a LEFT JOIN s b ON b.k = a.k AND b.p = a.p - {shift}"""


_DAY = f"CAST({EVENT_TIME_SQL} AS DATE)"
_MONTH = f"date_trunc('month', {EVENT_TIME_SQL})"

DAILY_GROWTH_BY_TYPE_SQL = _keyed_growth_sql("type", "type", _DAY, "type IS NOT NULL", "INTERVAL 7 DAY")

CREATION_KIND_DAILY_SQL = _keyed_growth_sql(
    """CASE WHEN payload.ref_type = 'repository' OR payload.object = 'repository' THEN 'repository'
            WHEN payload.ref_type IN ('branch', 'tag') THEN payload.ref_type
            WHEN payload.object IN ('branch', 'tag') THEN payload.object END""",
    "kind", _DAY, "type IN ('CreateEvent', 'Event') AND payload IS NOT NULL", "INTERVAL 7 DAY")

CREATIONS_BY_OWNER_KIND_SQL = _keyed_growth_sql(
    "CASE WHEN org IS NOT NULL THEN 'organisation' ELSE 'user' END", "owner_kind", _MONTH,
    "type IN ('CreateEvent', 'Event') AND (payload.ref_type = 'repository' OR payload.object = 'repository')",
    "INTERVAL 1 MONTH")

PAYLOAD_VERSION_MIX_SQL = f"""WITH e AS (
    SELECT CAST({_MONTH} AS DATE) AS m,
           coalesce(payload.ref_type = 'repository', false) AS r, coalesce(payload.object = 'repository', false) AS o
    FROM activity WHERE type IN ('CreateEvent', 'Event'))
SELECT m AS period_start, count(*) FILTER (WHERE r AND NOT o)::BIGINT AS by_ref_type,
       count(*) FILTER (WHERE o AND NOT r)::BIGINT AS by_object, count(*) FILTER (WHERE r AND o)::BIGINT AS by_both
FROM e WHERE (r OR o) AND m IS NOT NULL GROUP BY m"""

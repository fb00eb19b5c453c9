"""Where growth comes from: the accounts that create repositories, and the ways repositories become public."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.events import creation_filter
from tidemark.functions.times import month_start, utc_date
from tidemark.operators.events import select_creations, with_event_time
from tidemark.plans.sql import EVENT_TIME_SQL, IS_CREATION_SQL
from tidemark.sources.tables import ACTIVITY, read_table

# The event that opens a private repository.
OPENING = "PublicEvent"


def creator_flow_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, how many accounts create repositories, and how many of them are new, stayed on from
    the month before or came back; ``lapsed`` counts those of the month before that stopped.

    Events are reduced to one row per account and month first, so an account's window never
    holds more rows than there are months.
    """
    months = (select_creations(read_table(spark, tables_dir, ACTIVITY))
              .select(F.col("actor.id").alias("actor"), month_start("event_day").alias("month")).distinct()
              .where("actor IS NOT NULL AND month IS NOT NULL"))
    own = Window.partitionBy("actor").orderBy("month")
    month, before, after = F.col("month"), F.lag("month").over(own), F.lead("month").over(own)
    one = lambda condition: F.coalesce(condition, F.lit(False)).cast("long")
    flows = months.select(
        month, F.add_months(month, 1).alias("next"), one(before.isNull()).alias("new_creators"),
        one(before == F.add_months(month, -1)).alias("retained"), one(before < F.add_months(month, -1)).alias("returned"),
        (1 - one(after == F.add_months(month, 1))).alias("lapsed"))
    zero = F.lit(0).cast("long")
    counts = ("active", "new_creators", "retained", "returned", "lapsed")
    both = F.array(
        F.struct(month.alias("period_start"), F.lit(1).cast("long").alias("active"), "new_creators", "retained", "returned", zero.alias("lapsed")),
        F.struct(F.col("next").alias("period_start"), zero.alias("active"), zero.alias("new_creators"), zero.alias("retained"),
                 zero.alias("returned"), "lapsed"))
    return (flows.select(F.inline(both)).groupBy("period_start").agg(*[F.sum(c).cast("long").alias(c) for c in counts])
            .where("active > 0"))


def public_inflow_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories entering public view per month: created as public, or opened after being private.

    A repository enters once, at its earliest such event; at the same instant, a creation counts.
    """
    entries = with_event_time(read_table(spark, tables_dir, ACTIVITY).where(creation_filter() | (F.col("type") == OPENING)))
    first = (entries.where("repo.id IS NOT NULL AND event_time IS NOT NULL").groupBy("repo.id")
             .agg(F.min(F.struct("event_time", (F.col("type") == OPENING).alias("opened"))).alias("entry")))
    opened = F.count_if(F.col("entry.opened"))
    return first.groupBy(month_start(utc_date("entry.event_time")).alias("period_start")).agg(
        F.count_if(~F.col("entry.opened")).alias("created"), opened.alias("opened"), (opened / F.count("*")).alias("opened_share"))


CREATOR_FLOW_MONTHLY_SQL = f"""WITH m AS (
    SELECT DISTINCT actor.id AS a, CAST(date_trunc('month', {EVENT_TIME_SQL}) AS DATE) AS p
    FROM activity WHERE {IS_CREATION_SQL} AND actor.id IS NOT NULL AND {EVENT_TIME_SQL} IS NOT NULL
), f AS (SELECT p, a, EXISTS (SELECT 1 FROM m b WHERE b.a = m.a AND b.p < m.p) AS earlier,
                EXISTS (SELECT 1 FROM m b WHERE b.a = m.a AND b.p = m.p - INTERVAL 1 MONTH) AS just_before FROM m)
SELECT p AS period_start, count(*)::BIGINT AS active, count(*) FILTER (WHERE NOT earlier)::BIGINT AS new_creators,
       count(*) FILTER (WHERE just_before)::BIGINT AS retained, count(*) FILTER (WHERE earlier AND NOT just_before)::BIGINT AS returned,
       (SELECT count(*) FROM m b WHERE b.p = f.p - INTERVAL 1 MONTH
        AND NOT EXISTS (SELECT 1 FROM m c WHERE c.a = b.a AND c.p = f.p))::BIGINT AS lapsed
FROM f GROUP BY p"""

PUBLIC_INFLOW_MONTHLY_SQL = f"""WITH e AS (
    SELECT repo.id AS r, {EVENT_TIME_SQL} AS t, type = 'PublicEvent' AS opened FROM activity
    WHERE ({IS_CREATION_SQL} OR type = 'PublicEvent') AND repo.id IS NOT NULL AND {EVENT_TIME_SQL} IS NOT NULL
), f AS (SELECT r, min(t) AS first FROM e GROUP BY r),
g AS (SELECT f.r, f.first, bool_and(e.opened) AS opened FROM f JOIN e ON e.r = f.r AND e.t = f.first GROUP BY 1, 2)
SELECT CAST(date_trunc('month', first) AS DATE) AS period_start, count(*) FILTER (WHERE NOT opened)::BIGINT AS created,
       count(*) FILTER (WHERE opened)::BIGINT AS opened, count(*) FILTER (WHERE opened) / count(*)::DOUBLE AS opened_share
FROM g GROUP BY 1"""

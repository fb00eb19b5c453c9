"""Every published version of the daily creation series.

The series is published after each archive day, and late events correct days that were
published before. A revision is one row per day and version in which that day's count or
growth differs from the version before, so what was reported on any date can be read back
and its later corrections traced.

``published_revisions`` derives all versions from the landed events at once. A running
publication keeps them with ``record_version``, which adds a version and changes no earlier one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.times import archive_hour, utc_date
from tidemark.operators.events import select_creations
from tidemark.operators.series import count_by, growth_rate, next_week
from tidemark.plans.sql import EVENT_TIME_SQL, IS_CREATION_SQL
from tidemark.sources.snapshots import parts, read_parts, write_parts
from tidemark.sources.tables import ACTIVITY, read_table

REVISION = "period_start date, known_on date, event_count bigint, growth_rate double"


def revisions(arrivals: DataFrame) -> DataFrame:
    """All revisions of a daily series, from how many events of each day (``period_start``)
    arrived on each archive day (``known_on``): positive ``event_count``, one row per pair.

    A day's rate can change only when it or the day a week earlier gains events, so each arrival
    is listed for both and running sums over those few rows give every version. A window holds
    one day's arrivals, at most one row per archive day.
    """
    zero = F.lit(0).cast("long")
    both = F.array(F.struct(F.col("period_start").alias("p"), F.col("event_count").alias("own"), zero.alias("base")),
                   F.struct(next_week(F.col("period_start")).alias("p"), zero.alias("own"), F.col("event_count").alias("base")))
    changes = (arrivals.select("known_on", F.explode(both).alias("_x"))
               .groupBy(F.col("_x.p").alias("period_start"), "known_on")
               .agg(F.sum("_x.own").alias("own"), F.sum("_x.base").alias("base")))
    in_order = Window.partitionBy("period_start").orderBy("known_on")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = (changes.select("period_start", "known_on", F.sum("own").over(so_far).alias("event_count"),
                             F.sum("base").over(so_far).alias("_b"))
              .where(F.col("event_count") > 0)
              .withColumn("growth_rate", growth_rate("event_count", F.when(F.col("_b") > 0, F.col("_b")))))
    before = F.lag(F.struct("event_count", "growth_rate")).over(in_order)
    return (series.withColumn("_changed", ~F.struct("event_count", "growth_rate").eqNullSafe(before))
            .where("_changed").select("period_start", "known_on", "event_count", "growth_rate"))


def published_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of the daily creation series published so far, one version per archive day.

    Creations are counted per day and archive day first, so only these counts are shuffled again.
    Rows whose archive name or time can't be read belong to no version.
    """
    created = select_creations(read_table(spark, tables_dir, ACTIVITY))
    by_archive = count_by(created, F.col("event_day"), keys=["source_file"])
    arrivals = (by_archive.groupBy("period_start", utc_date(archive_hour("source_file")).alias("known_on"))
                .agg(F.sum("event_count").alias("event_count")).where("known_on IS NOT NULL"))
    return revisions(arrivals)


def as_published(found: DataFrame, on: date | None = None) -> DataFrame:
    """The series as it stood after the archive day ``on`` (by default, the latest), from its revisions."""
    known = found if on is None else found.where(F.col("known_on") <= F.lit(on))
    latest = F.max_by(F.struct("event_count", "growth_rate"), "known_on")
    return known.groupBy("period_start").agg(latest.alias("_v")).select("period_start", "_v.event_count", "_v.growth_rate")


def read_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The revisions kept in the table at ``root``; empty before the first version."""
    return read_parts(spark, root, REVISION)


def record_version(series: DataFrame, root: str, known_on: date) -> None:
    """Keep what the daily ``series`` published after archive day ``known_on`` changes.

    Recording the newest version again replaces it. Earlier versions are final: later ones
    are differences from them, so a version older than the newest is refused.
    """
    spark = series.sparkSession
    newest = max(parts(spark, root), default="")
    if known_on.isoformat() < newest:
        raise ValueError(f"{root} already holds the later version of {newest}")
    before = as_published(read_revisions(spark, root).where(F.col("known_on") < F.lit(known_on)))
    old, new = before.alias("old"), series.select("period_start", "event_count", "growth_rate").alias("new")
    same = (F.col("old.event_count").eqNullSafe(F.col("new.event_count"))
            & F.col("old.growth_rate").eqNullSafe(F.col("new.growth_rate")))
    changed = (new.join(old, F.col("old.period_start") == F.col("new.period_start"), "left").where(~same)
               .select("new.period_start", F.lit(known_on).alias("known_on"), "new.event_count", "new.growth_rate"))
    write_parts(changed, root, "known_on", replaced=[known_on.isoformat()])


PUBLISHED_REVISIONS_SQL = f"""WITH c AS (
    SELECT CAST({EVENT_TIME_SQL} AS DATE) AS d, CAST(regexp_extract(source_file, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AS DATE) AS k
    FROM activity WHERE {IS_CREATION_SQL}
), n AS (SELECT d, k, count(*) AS n FROM c WHERE d IS NOT NULL GROUP BY d, k
), version AS (
    SELECT v.k, n.d, sum(n.n)::BIGINT AS n FROM (SELECT DISTINCT k FROM n) v JOIN n ON n.k <= v.k GROUP BY v.k, n.d
), rated AS (
    SELECT a.k, a.d, a.n, (a.n - coalesce(b.n, a.n)) / CAST(coalesce(b.n, a.n) AS DOUBLE) AS g
    FROM version a LEFT JOIN version b ON b.k = a.k AND b.d = a.d - INTERVAL 7 DAY
), beside AS (SELECT *, lag(n) OVER w AS old_n, lag(g) OVER w AS old_g FROM rated WINDOW w AS (PARTITION BY d ORDER BY k))
SELECT d AS period_start, k AS known_on, n AS event_count, g AS growth_rate
FROM beside WHERE old_n IS NULL OR n <> old_n OR g <> old_g"""

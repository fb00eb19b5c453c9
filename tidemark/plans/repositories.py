"""Repositories seen in the feed: a registry of all of them, and how many new ones come alive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import month_start, utc_date
from tidemark.operators.events import normalize_events
from tidemark.plans.sql import EVENT_TIME_SQL, IS_CREATION_SQL
from tidemark.sources.tables import ACTIVITY, read_table

PUSH = "PushEvent"


def repository_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per repository: its latest name, owner, creation time, first and last event, and
    how many distinct events and accounts it has. Events without a readable time are left out."""
    events = normalize_events(read_table(spark, tables_dir, ACTIVITY)).where("repo.id is not null and event_time is not null")
    named = F.when(F.col("repo.name").isNotNull(), F.struct(-F.unix_micros("event_time"), F.col("repo.name").alias("name")))
    repos = events.groupBy(F.col("repo.id").alias("repo_id")).agg(
        F.min(named)["name"].alias("name"),
        F.min(F.when(F.col("is_creation"), F.col("event_time"))).alias("created"),
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.count_distinct("id").alias("events"), F.count_distinct("actor.id").alias("actors"))
    return repos.select("repo_id", "name", F.substring_index("name", "/", 1).alias("owner"), "created", "first_seen",
                        "last_seen", "events", "actors")


def repo_activation_monthly(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Per month, the repositories created, those followed for ``days`` days, and how many of these
    received a push in that time.

    Pushes are first reduced to the earliest and latest of each repository and day, so a very
    busy repository brings no more rows to the join than it has days. As a day is shorter than
    the time followed, one of the two lies in that time if any push of the day does.
    """
    events = normalize_events(read_table(spark, tables_dir, ACTIVITY)).where("event_time is not null")
    events = events.select(F.col("repo.id").alias("repo_id"), "type", "is_creation", "event_time", "event_day")
    until = F.col("created_at") + F.make_dt_interval(F.lit(0), F.lit(24 * days))
    created = (events.where("is_creation and repo_id is not null").groupBy("repo_id")
               .agg(F.min("event_time").alias("created_at")).withColumn("until", until))
    pushes = (events.where(F.col("type") == PUSH).groupBy("repo_id", "event_day")
              .agg(F.min("event_time").alias("earliest"), F.max("event_time").alias("latest")))
    active = (pushes.join(created, "repo_id").where("latest >= created_at and earliest <= until")
              .select("repo_id", F.lit(True).alias("pushed")).distinct())
    followed = F.col("until") <= events.agg(F.max("event_time")).scalar()
    repos = created.withColumn("followed", followed).join(active, "repo_id", "left")
    months = repos.groupBy(month_start(utc_date("created_at")).alias("period_start")).agg(
        F.count("*").alias("created"), F.count_if("followed").alias("followed"),
        F.count_if(F.col("followed") & F.coalesce("pushed", F.lit(False))).alias("activated"))
    return months.withColumn("activation_rate", F.try_divide("activated", "followed"))


REPOSITORY_REGISTRY_SQL = f"""WITH e AS (SELECT repo.id AS r, repo.name AS n, id, actor.id AS a, {EVENT_TIME_SQL} AS t, {IS_CREATION_SQL} AS c FROM activity),
seen AS (SELECT * FROM e WHERE r IS NOT NULL AND t IS NOT NULL),
names AS (SELECT r, n FROM seen WHERE n IS NOT NULL QUALIFY row_number() OVER (PARTITION BY r ORDER BY t DESC, n) = 1)
SELECT r AS repo_id, any_value(names.n) AS name, split_part(any_value(names.n), '/', 1) AS owner,
       min(t) FILTER (WHERE c) AS created, min(t) AS first_seen, max(t) AS last_seen,
       count(DISTINCT id)::BIGINT AS events, count(DISTINCT a)::BIGINT AS actors
FROM seen LEFT JOIN names USING (r) GROUP BY r"""

REPO_ACTIVATION_MONTHLY_SQL = f"""WITH e AS (SELECT repo.id AS r, type, {EVENT_TIME_SQL} AS t, {IS_CREATION_SQL} AS c FROM activity),
created AS (SELECT r, min(t) AS c FROM e WHERE c AND r IS NOT NULL AND t IS NOT NULL GROUP BY r),
repos AS (SELECT c, c + INTERVAL 720 HOUR <= (SELECT max(t) FROM e) AS f,
                 EXISTS (SELECT 1 FROM e WHERE e.r = created.r AND e.type = 'PushEvent'
                         AND e.t >= created.c AND e.t <= created.c + INTERVAL 720 HOUR) AS p FROM created)
SELECT CAST(date_trunc('month', c) AS DATE) AS period_start, count(*)::BIGINT AS created,
       (count(*) FILTER (WHERE f))::BIGINT AS followed, (count(*) FILTER (WHERE f AND p))::BIGINT AS activated,
       (count(*) FILTER (WHERE f AND p)) / nullif(count(*) FILTER (WHERE f), 0) AS activation_rate
FROM repos GROUP BY 1"""

"""Event-level views of the activity table: creation selection and time normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.events import normalize_events, select_creations
from tidemark.plans.sql import EVENT_TIME_SQL, IS_CREATION_SQL
from tidemark.sources.tables import ACTIVITY, read_table

CREATION_COLUMNS = ["id", "type", "created_at", "ref_type", "object", "source_file", "event_day"]


def _creation_rows(df: DataFrame) -> DataFrame:
    return df.select(
        "id", "type", "created_at",
        F.col("payload.ref_type").alias("ref_type"), F.col("payload.object").alias("object"),
        "source_file", "event_day",
    )


def creation_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repository-creation events recognised by either payload version, with their UTC day.

    Rows with an unreadable time are kept with a null ``event_day``; repeated rows stay repeated.
    """
    return _creation_rows(select_creations(read_table(spark, tables_dir, ACTIVITY)))


def creation_events_single_version(spark: SparkSession, tables_dir: str, field: str = "ref_type") -> DataFrame:
    """Repository creations recognised by one chosen payload field only (``ref_type`` or ``object``).

    For feeds known to use a single payload version. The field is a parameter; it is never
    guessed from the data.
    """
    return _creation_rows(select_creations(read_table(spark, tables_dir, ACTIVITY), fields=[field]))


def normalized_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with its time parsed once in UTC, its UTC day and month, and a creation flag."""
    events = normalize_events(read_table(spark, tables_dir, ACTIVITY))
    return events.select("id", "type", "source_file", "event_time", "event_day", "event_month", "is_creation")


CREATION_EVENTS_SQL = f"""SELECT id, type, created_at, payload.ref_type AS ref_type, payload.object AS object,
       source_file, CAST({EVENT_TIME_SQL} AS DATE) AS event_day
FROM activity WHERE {IS_CREATION_SQL}"""

CREATION_EVENTS_REF_TYPE_SQL = f"""SELECT id, type, created_at, payload.ref_type AS ref_type, payload.object AS object,
       source_file, CAST({EVENT_TIME_SQL} AS DATE) AS event_day
FROM activity WHERE type IN ('CreateEvent', 'Event') AND payload.ref_type = 'repository'"""

NORMALIZED_EVENTS_SQL = f"""SELECT id, type, source_file, t AS event_time, CAST(t AS DATE) AS event_day,
       CAST(date_trunc('month', t) AS DATE) AS event_month, {IS_CREATION_SQL} AS is_creation
FROM (SELECT *, {EVENT_TIME_SQL} AS t FROM activity)"""

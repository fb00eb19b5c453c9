"""Event-level transformations: time normalisation and creation selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.events import (
    CREATION_TYPES,
    PAYLOAD_FIELDS,
    REPOSITORY,
    creation_filter,
    is_repository_creation,
)
from tidemark.functions.times import iso_instant, month_start, utc_date


def with_event_time(df: DataFrame, text_col: str = "created_at") -> DataFrame:
    """Add ``event_time`` (UTC instant) and ``event_day`` (UTC date), both null when the text is unreadable."""
    return df.withColumn("event_time", iso_instant(text_col)).withColumn("event_day", utc_date("event_time"))


def normalize_events(df: DataFrame) -> DataFrame:
    """Parse each event's time once and flag repository creations.

    Adds ``event_time``, ``event_day``, ``event_month`` and ``is_creation`` (never null).
    Every input row is kept, including rows whose time cannot be read.
    """
    return (
        with_event_time(df)
        .withColumn("event_month", month_start("event_day"))
        .withColumn("is_creation", is_repository_creation())
    )


def select_creations(
    df: DataFrame,
    types: Sequence[str] = CREATION_TYPES,
    fields: Sequence[str] = PAYLOAD_FIELDS,
    value: str = REPOSITORY,
) -> DataFrame:
    """Keep repository-creation events and add their ``event_time`` and ``event_day``.

    The predicate is a plain column expression, so Catalyst pushes the ``type`` membership
    test (and the payload tests) into the Parquet or JSON scan.
    """
    return with_event_time(df.where(creation_filter(types, fields, value)))


def dated_creations(df: DataFrame) -> DataFrame:
    """Repository creations with a readable time: the input of every creation series.

    Series builders should prefer ``select_creations`` and drop the null period after
    aggregating (``count_by`` does), which parses each time once instead of twice.
    """
    return select_creations(df).where(F.col("event_day").isNotNull())

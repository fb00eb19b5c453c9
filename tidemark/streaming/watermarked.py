"""Event-time daily creation counts with a lateness watermark.

Each day is emitted once, when the watermark (the latest event time seen minus the allowed
lateness) has passed the end of the day. A closed day's count never changes. Events that arrive
later are in the running totals of ``tidemark.streaming.daily_counts``, which drop nothing;
``corrections`` tells by how many events each closed day falls short of them. Output goes to a
Parquet file sink, which is exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.times import utc_date
from tidemark.operators.events import select_creations
from tidemark.sources.archives import EVENT_SCHEMA, parse_events
from tidemark.streaming.state import start_with_few_partitions


def closed_day_counts(lines: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Per closed UTC day: ``period_start`` and ``event_count`` of repository creations."""
    events = select_creations(parse_events(lines, schema=EVENT_SCHEMA)).where(F.col("event_time").isNotNull())
    counted = (events.withWatermark("event_time", lateness)
               .groupBy(F.window("event_time", "1 day")).agg(F.count(F.lit(1)).alias("event_count")))
    return counted.select(utc_date(F.col("window.start")).alias("period_start"), "event_count")


def start_closed_day_counts(spark: SparkSession, lines: DataFrame, sink: str, checkpoint: str,
                            lateness: str = "1 day", available_now: bool = True) -> StreamingQuery:
    writer = (closed_day_counts(lines, lateness).writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_few_partitions(spark, writer)


def corrections(closed: DataFrame, totals: DataFrame) -> DataFrame:
    """Events that reached a day after it was closed: ``period_start`` and ``event_count``.

    ``closed`` is this stream's output and ``totals`` the running totals over the same lines. Per
    closed day, its count and its correction add up to the total. Days that are still open have no
    correction, except those that only late events fall on: they lie before the last closed day
    and were never emitted.
    """
    last = closed.agg(F.max("period_start").alias("last"))
    emitted = closed.select("period_start", (-F.col("event_count")).alias("event_count"))
    missing = (totals.select("period_start", "event_count").unionByName(emitted)
               .groupBy("period_start").agg(F.sum("event_count").cast("long").alias("event_count")))
    return missing.where("event_count <> 0").join(last, F.col("period_start") <= F.col("last")).drop("last")

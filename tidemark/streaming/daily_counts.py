"""Keep daily repository-creation counts and the dashboard headline current as archive lines
stream in.

The stream's running count per day lives in Spark's state store (a day is a key, so the
state is bounded by the calendar). Each micro-batch emits the days it changed with their
*total* stream count (update mode), and ``foreachBatch`` upserts those totals into a small
table, which readers see change in one step. Because totals, not increments, are written,
replaying a batch after a failure rewrites the same values. Late events simply update their earlier day; no
event is dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.labels import count_label
from tidemark.operators.events import select_creations
from tidemark.operators.series import count_by, next_week, with_growth
from tidemark.sources.archives import EVENT_SCHEMA, parse_events
from tidemark.sources.snapshots import read_parts, write_parts
from tidemark.streaming.state import start_with_few_partitions

TOTALS_SCHEMA = "period_start DATE, event_count BIGINT"
HEADLINE_SCHEMA = "period_start DATE, event_count BIGINT, count_label STRING"


def stream_lines(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Raw lines of text files arriving in ``folder`` (column ``line``), oldest files first.

    A batch has a fixed cost, so many small files want a higher ``files_per_batch``.
    """
    return (spark.readStream.format("text").option("maxFilesPerTrigger", files_per_batch).load(folder)
            .select(F.col("value").alias("line")))


def creation_day_counts(lines: DataFrame) -> DataFrame:
    """Running creation count per UTC day over a stream of raw event lines."""
    events = parse_events(lines, schema=EVENT_SCHEMA)
    return (select_creations(events).where(F.col("event_day").isNotNull())
            .groupBy(F.col("event_day").alias("period_start")).agg(F.count(F.lit(1)).alias("event_count")))


def write_history_daily(events: DataFrame, path: str) -> None:
    """Write the daily creation counts of already-stored history (``period_start,
    event_count``) as the history table the stream adds to; ``path`` must be new."""
    count_by(select_creations(events), F.col("event_day")).write.mode("errorifexists").parquet(path)


def upsert_day_totals(spark: SparkSession, totals: DataFrame, table: str) -> None:
    """Replace the rows of the days in ``totals`` in the day-total table at ``table``, in one step."""
    fresh = totals.select("period_start", F.col("event_count").cast("long").alias("event_count"))
    month = F.date_format("period_start", "yyyy-MM")
    months = sorted(r.m for r in totals.select(month.alias("m")).distinct().collect())
    if months:
        kept = read_parts(spark, table, TOTALS_SCHEMA, months).join(fresh.select("period_start"), "period_start", "left_anti")
        write_parts(kept.unionByName(fresh), table, month, months)


def read_day_totals(spark: SparkSession, table: str) -> DataFrame:
    return read_parts(spark, table, TOTALS_SCHEMA)


def read_headline(spark: SparkSession, table: str) -> DataFrame:
    return read_parts(spark, table, HEADLINE_SCHEMA)


def combined_daily(spark: SparkSession, history: DataFrame, table: str) -> DataFrame:
    """History's daily counts plus the stream's totals, one row per day."""
    both = history.select("period_start", "event_count").unionByName(read_day_totals(spark, table))
    return both.groupBy("period_start").agg(F.sum("event_count").cast("long").alias("event_count"))


def headline(daily: DataFrame) -> DataFrame:
    """The latest day with creations, its count and its count label (a top-1, not a sort)."""
    top = daily.where(F.col("event_count") > 0).orderBy(F.desc("period_start")).limit(1)
    return top.select("period_start", "event_count", count_label("event_count").alias("count_label"))


def start_daily_counts(spark: SparkSession, lines: DataFrame, totals_table: str, checkpoint: str,
                       history_table: str | None = None, headline_table: str | None = None,
                       available_now: bool = True,
                       after_batch: Callable[[int], None] | None = None) -> StreamingQuery:
    """Start the stream that keeps per-day creation totals (and optionally the headline) current.

    ``history_table`` holds the daily counts of already-stored history (``period_start,
    event_count``); with ``headline_table`` the headline over history and stream is rewritten
    after every batch. ``after_batch`` is called with each batch id once its writes are done.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            upsert_day_totals(spark, batch, totals_table)
        finally:
            batch.unpersist()
        if headline_table is not None:
            history = spark.read.parquet(history_table) if history_table else \
                spark.createDataFrame([], "period_start DATE, event_count BIGINT")
            write_parts(headline(combined_daily(spark, history, totals_table)), headline_table, F.lit("latest"))
        if after_batch is not None:
            after_batch(batch_id)

    writer = (creation_day_counts(lines).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_few_partitions(spark, writer)


def daily_growth_with_stream(spark: SparkSession, history: DataFrame, totals_table: str) -> DataFrame:
    """Daily creations over history and stream with week-over-week growth."""
    return with_growth(combined_daily(spark, history, totals_table), next_week)

"""Report tables for a dashboard: ordered, labelled series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.labels import count_label, percent_label
from tidemark.plans.growth import CREATION_SERIES_SQL, creation_series


def label_series(series: DataFrame) -> DataFrame:
    """Add ``growth_label`` (one-decimal percentage) and ``count_label`` (thousands separators),
    each row labelled from its own values, ordered by grain and then time."""
    return (series.withColumn("growth_label", percent_label("growth_rate"))
            .withColumn("count_label", count_label("event_count"))
            .orderBy("grain", "period_start"))


def labelled_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and monthly creation series in time order, with display labels."""
    return label_series(creation_series(spark, tables_dir))


LABELLED_SERIES_SQL = f"""SELECT grain, period_start, event_count, growth_rate,
       printf('%.1f%%', round_even(growth_rate * 1000, 0) / 10 + 0.0) AS growth_label,
       format('{{:,}}', event_count) AS count_label
FROM ({CREATION_SERIES_SQL}) ORDER BY grain, period_start"""

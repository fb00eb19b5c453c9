"""Starting streams whose state has one row per day."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

PARTITIONS = 8
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start_with_few_partitions(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start ``writer`` with its state in at most PARTITIONS partitions.

    Every batch reads and commits every partition of the state, also those without rows. Days
    counted before the shuffle fill few of them. The stream keeps its number across restarts.
    """
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(PARTITIONS, int(before))))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)

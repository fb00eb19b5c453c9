"""Event deliveries keyed by event id, merged idempotently.

Rows are distinct ``(id, source_file)`` deliveries with the archive hour and whether they
came from newly arrived archives, partitioned by the archive's month (``source_month``).
Merging archives the table has never seen is a plain append (new files, nothing
rewritten), which is the daily case; merging archives it already holds replaces their rows,
rewriting only the month partitions they belong to with the other archives' rows carried
over (dynamic partition overwrite). Merging the same archives again therefore changes
nothing. The per-id view (earliest archive hour, archive count) is aggregated on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import archive_hour
from tidemark.sources.files import path_exists

KEYED_COLUMNS = ("id", "source_file", "hour", "is_new", "source_month")


def merge_deliveries(spark: SparkSession, table_root: str, deliveries: DataFrame) -> None:
    """Merge deliveries ``(id, source_file, is_new)`` into the keyed table at ``table_root``.

    Deliveries without an id are ignored. Each (id, archive) pair is kept once (``is_new``
    true if any delivery of it was new); the archives in ``deliveries`` replace whatever the
    table held for them. Archive names are collected (one per hourly archive) to decide
    between appending and replacing, and to select the month partitions to rewrite.
    """
    pairs = (deliveries.where(F.col("id").isNotNull())
             .groupBy("id", "source_file").agg(F.max("is_new").alias("is_new"))
             .withColumn("hour", archive_hour("source_file"))
             .withColumn("source_month", F.trunc(F.to_date(F.substring("source_file", 1, 10)), "month"))
             .select(*KEYED_COLUMNS))
    archives = sorted(r.source_file for r in deliveries.select("source_file").distinct().collect()
                      if r.source_file is not None)
    if not archives:
        return
    months = sorted({a[:7] + "-01" for a in archives})
    held: list[str] = []
    if path_exists(spark, table_root):
        current = spark.read.parquet(table_root).where(F.col("source_month").isin(months))
        held = [r.source_file for r in current.where(F.col("source_file").isin(archives))
                .select("source_file").distinct().collect()]
    if not held:
        pairs.hint("rebalance", "source_month").write.mode("append").partitionBy("source_month").parquet(table_root)
        return
    kept = current.where(~F.col("source_file").isin(archives)).select(*KEYED_COLUMNS)
    (kept.unionByName(pairs).hint("rebalance", "source_month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_month").parquet(table_root))


def keyed_summary(spark: SparkSession, table_root: str) -> DataFrame:
    """One row per id: the earliest archive hour carrying it, how many distinct archives
    carry it, and whether any of them is a newly arrived archive."""
    t = spark.read.parquet(table_root)
    return t.groupBy("id").agg(F.min("hour").alias("first_hour"), F.count(F.lit(1)).alias("archives"),
                               F.max("is_new").alias("in_new"))

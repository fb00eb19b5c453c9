"""Line-level file utilities: count the lines of archive files, and split a line file into N
near-equal files for read-throughput experiments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.files import file_sizes, write_small_file


def count_lines(spark: SparkSession, paths: Sequence[str], url_prefix: str = "") -> DataFrame:
    """Lines per file, counting empty, all-space and malformed lines like any other.

    Returns ``(source_url, line_count)`` with ``source_url`` = ``url_prefix`` + file name. A
    file without lines has no row. Files are read in parallel (one task per gzip file).
    """
    lines = spark.read.text(list(paths))
    return lines.groupBy(F.concat(F.lit(url_prefix), F.col("_metadata.file_name")).alias("source_url")).agg(
        F.count(F.lit(1)).alias("line_count"))


def with_line_index(lines: DataFrame, index: str = "line_index") -> DataFrame:
    """Number the rows 0..n-1 in partition order, without moving them to one task.

    Each row's position inside its partition comes from ``monotonically_increasing_id``; the
    partition offsets are a prefix sum over per-partition counts (one row per partition).
    """
    tagged = lines.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(index, (F.col("_off") + pos).cast("long")).drop("_pid", "_mid", "_off"))


def reshard(spark: SparkSession, path: str, n_files: int, out_dir: str) -> None:
    """Split the line file(s) at ``path`` into exactly ``n_files`` files in the new folder ``out_dir``.

    Line ``i`` goes to file ``i mod n_files``, so file sizes differ by at most one line and
    every line (blank ones and the ``total mod n`` remainder included) is written once. Each
    file is written by a task of its own; line order is not kept. With fewer lines than files,
    the last files are empty.
    """
    _write_shards(with_line_index(spark.read.text(path)), n_files, out_dir)


def _write_shards(indexed: DataFrame, n_files: int, out_dir: str) -> None:
    if n_files < 1:
        raise ValueError("n_files must be at least 1")
    part = F.pmod(F.col("line_index"), F.lit(n_files)).cast("int")
    # The output folder must be new: an existing folder is never emptied.
    indexed.repartitionById(n_files, part).select("value").write.mode("errorifexists").text(out_dir)
    spark = indexed.sparkSession
    for i in range(len(_shards(spark, out_dir)), n_files):  # Spark writes no file for a task without rows
        write_small_file(spark, f"{out_dir.rstrip('/')}/part-empty-{i:05d}.txt", "")


def _shards(spark: SparkSession, out_dir: str) -> list[str]:
    return [n for n in file_sizes(spark, out_dir) if n[0] not in "._"]


def reshard_report(spark: SparkSession, n_files: int, out_dir: str) -> DataFrame:
    """One row describing a reshard output: files written, total lines, smallest and largest file."""
    sizes = spark.read.text(out_dir).groupBy(F.col("_metadata.file_name")).agg(F.count(F.lit(1)).alias("lines"))
    files = len(_shards(spark, out_dir))
    return sizes.agg(
        F.lit(n_files).cast("int").alias("n_files"), F.lit(files).cast("int").alias("files"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("total_lines"),
        F.when(F.count("*") < files, 0).otherwise(F.min("lines")).cast("long").alias("min_lines"),
        F.coalesce(F.max("lines"), F.lit(0)).cast("long").alias("max_lines"))


def reshard_each(spark: SparkSession, path: str, counts: Sequence[int], out_root: str) -> DataFrame:
    """Reshard the line file at ``path`` once for every file count in ``counts``, each into
    its own new folder ``out_root/n=<N>``, and report every output (see ``reshard_report``).
    The lines are read and numbered once."""
    indexed, reports = with_line_index(spark.read.text(path)).persist(), []
    try:
        for n in counts:
            folder = f"{out_root.rstrip('/')}/n={n}"
            _write_shards(indexed, n, folder)
            reports.append(reshard_report(spark, n, folder))
    finally:
        indexed.unpersist()
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out

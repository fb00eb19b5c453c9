"""Access to the feed's Parquet tables and the session settings every job relies on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the feed, one Parquet file or folder each under a tables directory.
ACTIVITY = "activity"
ARCHIVE_LINES = "archive_lines"
REISSUED_LINES = "reissued_lines"
INGEST_LEDGER = "ingest_ledger"
SCAN_MANIFEST = "scan_manifest"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one feed table. Columns are pruned and filters pushed down by Catalyst at plan time."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def use_utc(spark: SparkSession) -> None:
    """Report times in UTC.

    Every computation in the library is already zone-independent; this only makes
    ``TIMESTAMP`` results display (and collect) as UTC wall time, which is how the feed
    names its hours.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch data.

    This is the folder the cluster names in ``spark.checkpoint.dir`` (or one already set on
    the SparkContext). Only when neither is set does the library set its own, below the
    session's warehouse folder, which is also storage the cluster configures for all
    executors. It is never a machine-local temporary folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = f"{warehouse.rstrip('/')}/_tidemark_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return sc.getCheckpointDir()

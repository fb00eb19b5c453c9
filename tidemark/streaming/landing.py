"""Land archive files continuously into the day-partitioned landing table.

Each micro-batch holds whole files (the file source never splits a file across batches).
``foreachBatch`` replaces those archives in the landing table (so replaying a batch after a
failure lands nothing twice) and then records them in the ledger, which skips archives it
already holds. Files may arrive in any order; the checkpoint remembers which were seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.times import landing_name
from tidemark.sources.files import file_sizes
from tidemark.sources.landing import landing_rows, write_archives
from tidemark.sources.ledger import append_ledger, read_ledger


# A gzip file of this size or less may hold nothing but its own name.
MOST_EMPTY_BYTES = 512


def land_empty_archives(spark: SparkSession, folder: str, landing_root: str, ledger_path: str, url_prefix: str) -> list[str]:
    """Land and record the archives in ``folder`` that hold no line at all, which no batch contains.

    One listing names the files small enough to be empty; those that the ledger lacks are read.
    """
    small = {n for n, size in file_sizes(spark, folder).items() if size <= MOST_EMPTY_BYTES and n[0] not in "._"}
    if small:
        recorded = read_ledger(spark, ledger_path).where(F.col("url").isin([url_prefix + n for n in small]))
        small -= {r.url[len(url_prefix):] for r in recorded.collect()}
    if small:
        lines = spark.read.text([f"{folder.rstrip('/')}/{n}" for n in sorted(small)]).select(F.col("_metadata.file_name").alias("name"))
        small -= {r.name for r in lines.distinct().collect()}
    if small:
        none = spark.createDataFrame([], "source_file STRING, line STRING")
        write_archives(spark, landing_rows(none), landing_root, [n.removesuffix(".gz") for n in small])
        append_ledger(spark, ledger_path, spark.createDataFrame([(url_prefix + n,) for n in sorted(small)], "url STRING"))
    return sorted(small)


def start_landing(spark: SparkSession, folder: str, landing_root: str, ledger_path: str, url_prefix: str,
                  checkpoint: str, files_per_batch: int = 8, available_now: bool = True,
                  after_batch: Callable[[int], None] | None = None) -> StreamingQuery:
    """Start landing archive files (``yyyy-MM-dd-H.json[.gz]``) arriving in ``folder``."""
    raw = (spark.readStream.format("text").option("maxFilesPerTrigger", files_per_batch).load(folder)
           .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            names = [r.file_name for r in batch.select("file_name").distinct().collect()]
            if names:
                rows = landing_rows(batch.select(landing_name("file_name").alias("source_file"), "line"))
                write_archives(spark, rows, landing_root, [n[:-3] if n.endswith(".gz") else n for n in names])
                urls = spark.createDataFrame([(url_prefix + n,) for n in sorted(names)], "url STRING")
                append_ledger(spark, ledger_path, urls)
        finally:
            batch.unpersist()
        land_empty_archives(spark, folder, landing_root, ledger_path, url_prefix)
        if after_batch is not None:
            after_batch(batch_id)

    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

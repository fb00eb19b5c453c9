"""Sharding documents into parts of near-equal bytes by longest-processing-time scheduling.

Equal texts form a group that stays together. Groups go to the shards by size, largest first,
each to the shard with the least load so far. Groups too small to matter one by one are first
bundled by hash, so that the schedule has a bounded number of items however many documents
there are; bundles come in halving sizes, and the small ones level the shards at the end.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.staging import stage

ROW_BYTES = 8
LEVELS = 12


def least_loaded(items: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of every (item, size), the largest item first, ties by item."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(items, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        placed[item] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def shard(docs: DataFrame, shards: int = 24, bundles: int = 2048) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 bytes plus 8; a null text has none and counts as equal to an
    empty one. ``slot`` numbers a shard's documents from 0 without gaps. At most
    ``(LEVELS + 1) * bundles`` bundles and ``shards * bundles`` large groups are scheduled on the driver.
    Repeated rows keep their count; other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stage(docs.select("doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
                             F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("same_text")),
                 "documents-to-shard")
    groups = rows.groupBy("same_text").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") > F.lit(total / (shards * bundles))
    # Half of all small groups fall into level 0, a quarter into level 1 and so on.
    spread = F.xxhash64(F.lit("bundle"), "same_text")
    level = F.least(F.lit(LEVELS), F.length(F.regexp_extract(F.lpad(F.bin(F.pmod(spread, F.lit(1 << LEVELS))),
                                                                    LEVELS, "0"), "^0*", 0)))
    bundle = level * F.lit(bundles) + F.pmod(F.shiftrightunsigned(spread, 20), F.lit(bundles))
    # Bundles have ids from 0; a large group is scheduled under its own number, below 0.
    item = F.when(large, -F.shiftrightunsigned("same_text", 1) - 1).otherwise(bundle).cast("long")
    items = stage(groups.select("same_text", "size", item.alias("item")), "groups-to-shard")
    sizes = items.groupBy("item").agg(F.sum("size").alias("size")).collect()
    placed = docs.sparkSession.createDataFrame(
        list(least_loaded([(r["item"], r["size"]) for r in sizes], shards).items()),
        T.StructType([T.StructField("item", T.LongType()), T.StructField("shard", T.IntegerType())]))
    homes = items.join(F.broadcast(placed), "item").select("same_text", "shard")
    return numbered(rows.join(homes, "same_text").drop("same_text"), "shard", "slot")


def numbered(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Add a gapless number from 0 within each group, without bringing a group into one task.

    Each group is cut into slices by hash of ``doc_id``; rows are numbered within their slice,
    after all rows of the slices before it.
    """
    spark = rows.sparkSession
    slices = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = stage(rows.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(slices))), "rows-to-number")
    before = (Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    starts = (rows.groupBy(group, "slice").count()
              .select(group, "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy(group, "slice").orderBy("doc_id", *[c for c in rows.columns if c not in
                                                                   (group, "slice", "doc_id")])
    return (rows.withColumn(name, F.row_number().over(within) - 1).join(starts, [group, "slice"])
            .withColumn(name, F.col("first") + F.col(name)).drop("slice", "first"))

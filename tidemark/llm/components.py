"""Connected components of a link table, as a distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import discard, stage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for each node that isn't a root.

    ``links`` has two columns of nodes, in any order and with repeats. Every round hangs each
    node's larger neighbours, then its smaller ones, on the smallest it knows, which joins
    even long chains in few rounds. Minima are pre-aggregated, so a node with very many links
    is no single task's work.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        larger = both.join(low, "u").where("v > u and v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        hung = stage(larger.distinct(), "larger-neighbours")
        discard(edges)
        low = hung.groupBy("u").agg(F.min("v").alias("m"))
        smaller = hung.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stage(smaller.unionByName(low.withColumnRenamed("m", "v")).distinct(), "smaller-neighbours")
        discard(hung)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.withColumnsRenamed({"u": "node", "v": "root"})
        before = now

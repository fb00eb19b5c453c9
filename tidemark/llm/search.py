"""Exact top-k search by inner product, by distributed histogram selection.

Vectors are compared as integers. Every vector is scored against a block of queries; global
histograms of the scores, each finer than the last, close in on every query's kth highest
score; then only scores at or above it are kept, and ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import stage

BINS = 1024
EXACT_DOUBLE = float(1 << 53)


def quantized(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and the vector's components as integers, floor(scale * x).

    Vectors that are null, empty or hold a null or non-finite component are left out.
    """
    x = F.col("embedding").cast("array<double>")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return (vectors.where(F.size(x) > 0).where(whole)
            .select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("v")))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1) if len(column) else np.empty((0, 0), np.int64)


def _scores(queries: np.ndarray, vectors: np.ndarray, fits: bool) -> np.ndarray:
    """Inner products; doubles are exact and faster while all partial sums stay below 2^53."""
    if fits:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


def top_k(vectors: DataFrame, is_query, k: int = 5, block: int = 4096) -> DataFrame:
    """The ``k`` highest-scoring other vectors of each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and v (integers, all of one length); ``is_query`` is a condition on
    it. Queries are taken in blocks of ``block``, by id, and one block at a time is sent to
    every task, so that what is sent is bounded at any number of queries. Rows with a query's
    own id are no candidates for it. Queries with fewer than ``k`` candidates get them all.
    Repeated rows with one id take a place each.
    """
    vectors = stage(vectors, "vectors")
    ids = vectors.where(is_query).select("vec_id").distinct()
    count = ids.count()
    blocks = -(-count // block)
    edges = ids.approxQuantile("vec_id", [i / blocks for i in range(1, blocks)], 0.1 / blocks) if blocks > 1 else []
    found = None
    for low, high in zip([None, *edges], [*edges, None]):
        within = F.lit(True)
        within = within & (F.col("vec_id") > F.lit(low)) if low is not None else within
        within = within & (F.col("vec_id") <= F.lit(high)) if high is not None else within
        part = _top_k_of_block(vectors, vectors.where(is_query).where(within), k)
        found = part if found is None else found.unionByName(part)
    return found


def _top_k_of_block(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    spark = vectors.sparkSession
    rows = queries.dropDuplicates(["vec_id"]).orderBy("vec_id").toArrow()
    ids, matrix = rows["vec_id"].to_numpy(), _matrix(rows["v"].combine_chunks())
    norm = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    longest = float(vectors.agg(F.max(norm)).first()[0] or 0.0)
    bound = int(np.ceil(longest)) + 1  # no inner product is larger than the longest vector's with itself
    sent = spark.sparkContext.broadcast((ids, matrix, longest < EXACT_DOUBLE))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Query ids, candidate ids and their scores, without a query's own rows."""
        own, queries, fits = sent.value
        for batch in batches:
            if batch.num_rows and len(own):
                others = batch.column(0).to_numpy()
                yield own, others, _scores(queries, _matrix(batch.column(1)), fits)

    # The kth highest score of a query lies from low[q] up to low[q] + width - 1.
    low, width = np.full(len(ids), -bound, np.int64), 2 * bound + 1
    needed = np.full(len(ids), k, np.int64)
    while width > 1 and len(ids):
        step = -(-width // BINS)
        state = spark.sparkContext.broadcast((low, width, step))

        def histogram(batches: Iterator[pa.RecordBatch], state=state) -> Iterator[pa.RecordBatch]:
            """Scores per query and bin. A task's bins below its own kth highest can't hold the global one."""
            low, width, step = state.value
            counts = np.zeros((len(low), BINS), np.int64)
            for own, others, scores in scored(batches):
                bins = (scores - low[:, None]) // step
                inside = (scores >= low[:, None]) & (scores < low[:, None] + width) & (own[:, None] != others)
                q, _ = np.nonzero(inside)
                counts += np.bincount(q * BINS + bins[inside], minlength=counts.size).reshape(counts.shape)
            above = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
            q, b = np.nonzero((counts > 0) & (above < k))
            yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(b), pa.array(counts[q, b])], ["q", "bin", "n"])

        seen = (vectors.mapInArrow(histogram, "q long, bin long, n long").groupBy("q", "bin").agg(F.sum("n").alias("n")))
        above = F.sum("n").over(Window.partitionBy("q").orderBy(F.desc("bin")))
        want = spark.createDataFrame(list(enumerate(needed.tolist())), "q long, want long")
        hit = (seen.withColumn("above", above).join(F.broadcast(want), "q").where("above >= want")
               .groupBy("q").agg(F.max_by(F.struct("bin", F.expr("above - n").alias("higher")), "bin").alias("at")))
        for r in hit.collect():
            low[r["q"]] += r["at"]["bin"] * step
            needed[r["q"]] -= r["at"]["higher"]
        width = step
        # A query with fewer than k candidates finds no bin: it stays at its lowest score and takes all.
    least = spark.sparkContext.broadcast(low)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores from the kth highest on; of one task's ties, no more than could be taken."""
        for own, others, scores in scored(batches):
            q, c = np.nonzero((scores >= least.value[:, None]) & (own[:, None] != others))
            order = np.lexsort((others[c], -scores[q, c], q))
            q, c = q[order], c[order]
            starts = np.flatnonzero(np.r_[True, q[1:] != q[:-1]]) if len(q) else np.empty(0, np.int64)
            place = np.arange(len(q)) - np.repeat(starts, np.diff(np.r_[starts, len(q)]))
            q, c = q[place < k], c[place < k]
            yield pa.RecordBatch.from_arrays([pa.array(own[q]), pa.array(others[c]), pa.array(scores[q, c])],
                                             ["query_id", "vec_id", "score"])

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (vectors.mapInArrow(best, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

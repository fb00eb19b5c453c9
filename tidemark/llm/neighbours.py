"""Approximate nearest neighbours of many vectors, by cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times) turns unit vectors;
the signed axis that a turned vector lies nearest to is its bucket. Several rotations give
several tables. A query looks into the buckets of the axes nearest to it, over all tables, and the
vectors found there are compared by their exact distance.

How many buckets a query must visit depends on the data. It is learned from a bounded sample of
queries whose true neighbours are found by comparing them with every vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import discard, stage

TABLES = 8
SAMPLE = 256
LEARNED_RECALL = 0.95
BLOCK = 4096
SLICE = 256
ROUNDING = 1e-9
MATCH = "query_row long, query_id long, row long, vec_id long, score double"


def _turned(unit: np.ndarray, table: int) -> np.ndarray:
    """Vectors after one table's pseudo-rotation, padded to a power of two."""
    size = 1 << max(0, (unit.shape[1] - 1).bit_length())
    x = np.zeros((len(unit), size))
    x[:, :unit.shape[1]] = unit
    for signs in np.random.RandomState(7919 * table + size).choice([-1.0, 1.0], (3, size)):
        x *= signs
        half = 1
        while half < size:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), size)
            half *= 2
        x /= np.sqrt(size)
    return x


def _nearness(vectors: np.ndarray, tables: int) -> np.ndarray:
    """For every vector its nearness to each signed axis of each table: vectors x tables x buckets."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = [_turned(unit, t) for t in range(tables)]
    return np.stack([np.concatenate([x, -x], 1) for x in turned], 1)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """The batch in slices of bounded size and one vector length: length, rows and vectors."""
    lengths = np.array([len(v) for v in batch.column("v")])
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for low in range(0, len(rows), SLICE):
            part = batch.take(pa.array(rows[low:low + SLICE]))
            yield int(length), part, _matrix(part.column("v"))


def _in_buckets(tables: int, probes: int | None, one_table: bool = False):
    """Rows repeated for each of their buckets: the nearest per table, or the ``probes`` nearest of all.

    ``one_table`` visits every bucket of the first table, which together hold every vector.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows, vectors in _slices(batch):
                near = _nearness(vectors, 1 if one_table else tables)
                per_table = near.shape[2]
                if one_table:
                    chosen = np.tile(np.arange(per_table), (len(vectors), 1))
                elif probes is None:
                    chosen = near.argmax(2) + per_table * np.arange(tables)
                else:
                    flat = near.reshape(len(near), -1)
                    chosen = np.argpartition(-flat, min(probes, flat.shape[1]) - 1, axis=1)[:, :probes]
                taken = rows.take(pa.array(np.repeat(np.arange(len(vectors)), chosen.shape[1])))
                bucket = pa.array((length << 32) + chosen.ravel())
                yield pa.RecordBatch.from_arrays([bucket, *taken.columns], ["bucket", *taken.schema.names])

    return run


def _closest(k: int, query: list[np.ndarray], other: list[np.ndarray]) -> pa.Table:
    """The k nearest others of each query, by exact distance, then id: both are row, id and vectors."""
    found = []
    of_others = (other[2] ** 2).sum(1)
    for low in range(0, len(query[0]), SLICE):
        row, _, vectors = (c[low:low + SLICE] for c in query)
        squares = (vectors**2).sum(1)[:, None] + of_others - 2 * vectors @ other[2].T
        squares[row[:, None] == other[0]] = np.inf
        kth = np.partition(squares, min(k, squares.shape[1]) - 1, axis=1)[:, min(k, squares.shape[1]) - 1]
        scale = ROUNDING * (1 + squares[np.isfinite(squares)].max(initial=0))
        q, c = np.nonzero((squares <= kth[:, None] + scale) & np.isfinite(squares))
        score = np.sqrt(((vectors[q] - other[2][c]) ** 2).sum(1))
        order = np.lexsort((other[0][c], other[1][c], score, q))
        q, c, score = q[order], c[order], score[order]
        first = np.searchsorted(q, np.arange(len(row)))
        best = np.arange(len(q)) - first[q] < k
        found.append([row[q[best]], query[1][low:low + SLICE][q[best]], other[0][c[best]], other[1][c[best]], score[best]])
    return pa.table([np.concatenate(c) for c in zip(*found)], names=["query_row", "query_id", "row", "vec_id", "score"])


def _columns(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [rows.column("row").to_numpy(), rows.column("vec_id").to_numpy(), _matrix(rows.column("v"))]


def _ranked(matches: DataFrame, k: int) -> DataFrame:
    """The k best matches of each query; the same match from several buckets counts once."""
    best = Window.partitionBy("query_row").orderBy("score", "vec_id", "row")
    return (matches.withColumn("rank", F.dense_rank().over(best)).where(F.col("rank") <= k)
            .dropDuplicates(["query_row", "rank"]))


def _probes_for(sample: DataFrame, vectors: DataFrame, tables: int, k: int) -> int:
    """How many buckets find LEARNED_RECALL of the sample's true neighbours."""
    asked = sample.toArrow()
    most = 1
    for length in {len(v) for v in asked["v"]}:
        queries = _columns(asked.filter(pa.array([len(v) == length for v in asked["v"]])))
        sent = vectors.sparkSession.sparkContext.broadcast(queries)

        def matches(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    yield from _closest(k, sent.value, _columns(batch)).to_batches()

        same = vectors.where(F.size("v") == length)
        true = _ranked(same.mapInArrow(matches, MATCH), k).select("query_row", "row").join(vectors.select("row", "v"), "row").toArrow()
        if not true.num_rows:
            continue
        near = _nearness(queries[2], tables)
        place = np.argsort(np.argsort(-near.reshape(len(near), -1), axis=1), axis=1).reshape(near.shape)
        of = {row: i for i, row in enumerate(queries[0].tolist())}
        query = np.array([of[r] for r in true["query_row"].to_pylist()])
        bucket = _nearness(_matrix(true["v"]), tables).argmax(2)
        needed = place[query[:, None], np.arange(tables), bucket].min(1)
        most = max(most, 1 + int(np.quantile(needed, LEARNED_RECALL, method="higher")))
    return most


def _search(queries: DataFrame, listed: DataFrame, k: int) -> DataFrame:
    """Matches of each query among the vectors in its buckets.

    Both sides are dealt into blocks of bounded size; each block of queries meets each block
    of a bucket's vectors once, so that a bucket of any size is many small tasks.
    """
    blocks = lambda rows, name: rows.groupBy("bucket").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias(name))
    sizes = blocks(queries, "query_blocks").join(blocks(listed, "vector_blocks"), "bucket")
    own = lambda n: F.pmod(F.xxhash64("row"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asked = queries.join(sizes, "bucket").select("bucket", own("query_blocks").alias("a"), every("vector_blocks").alias("b"), "row", "vec_id", "v")
    others = listed.join(sizes, "bucket").select("bucket", every("query_blocks").alias("a"), own("vector_blocks").alias("b"), "row", "vec_id", "v")
    key = ["bucket", "a", "b"]

    def match(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows and right.num_rows:
            return _closest(k, _columns(left), _columns(right))
        return pa.table([pa.array([], t) for t in (pa.int64(),) * 4 + (pa.float64(),)], names=["query_row", "query_id", "row", "vec_id", "score"])

    return asked.groupBy(key).cogroup(others.groupBy(key)).applyInArrow(match, MATCH)


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10, tables: int = TABLES) -> DataFrame:
    """The nearest vectors of each query by Euclidean distance: query_id, rank, vec_id and score.

    ``vectors`` has vec_id and embedding, and ``is_query`` is a condition on it. A query's own row
    is no candidate; ties go to the smaller vec_id. Vectors that are null, empty, zero or hold a
    null or non-finite component take no part, and vectors only meet those of their own length.
    Rows that repeat a vec_id are vectors of their own. Every query gets ``k`` rows, or all
    candidates if there are fewer. Scores are exact; which neighbours are found is not: on the
    learned sample of SAMPLE queries, LEARNED_RECALL of the true ones are.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    used = stage(vectors.where(F.size(v) > 0).where(finite).where(F.exists(v, lambda x: x != 0))
                 .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.col("embedding").alias("v"),
                         F.coalesce(is_query, F.lit(False)).alias("is_query")), "vectors")
    # Of equal vectors no more than k and the query itself can be among the nearest.
    copies = Window.partitionBy("v").orderBy("vec_id", "row")
    candidates = stage(used.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("row", "vec_id", "v"), "candidates")
    queries = used.where("is_query").select("row", "vec_id", "v")
    probes = _probes_for(queries.orderBy(F.xxhash64("row")).limit(SAMPLE), candidates, tables, k)
    kind = candidates.schema["v"].dataType.simpleString()
    in_buckets = f"bucket long, row long, vec_id long, v {kind}"
    listed = stage(candidates.mapInArrow(_in_buckets(tables, None), in_buckets), "vector-buckets")
    asked = stage(queries.mapInArrow(_in_buckets(tables, probes), in_buckets), "query-buckets")
    found = stage(_ranked(_search(asked, listed, k), k).select("query_row", "query_id", "rank", "vec_id", "score"), "neighbours")
    discard(asked)
    # Queries whose buckets held too few vectors are compared with all of them.
    enough = found.where(F.col("rank") == k).select(F.col("query_row").alias("row"))
    short = stage(queries.join(enough, "row", "left_anti"), "unanswered-queries")
    if not short.isEmpty():
        first_table = candidates.mapInArrow(_in_buckets(1, None), in_buckets)
        again = short.mapInArrow(_in_buckets(tables, None, one_table=True), in_buckets)
        rest = _ranked(_search(again, first_table, k), k).select("query_row", "query_id", "rank", "vec_id", "score")
        found = found.join(short.select(F.col("row").alias("query_row")), "query_row", "left_anti").unionByName(rest)
    return found.select("query_id", F.col("rank").cast("int"), "vec_id", "score")

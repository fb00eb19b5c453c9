"""Mixing sources to target weights by Poisson replication.

A source's repetition rate is the size it should have over the size it has. Each document is
then repeated a Poisson number of times with that mean, drawn from a hash of the document, so
no count or order of the others matters and a rerun repeats every choice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import stage

PART_RATE = 32.0
MOST_BROADCAST = 100_000  # sources; with more, documents are shuffled by source
MOST_DRAWN = 160  # a Poisson count of mean 32 passes this with a chance below 1e-50


def uniform(*parts: Column) -> Column:
    """A number from 0 up to 1, fixed by a hash of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _inverse(rate: Column, u: Column) -> Column:
    """The smallest count whose cumulative Poisson probability passes ``u``."""
    start = F.struct(F.lit(0).alias("n"), F.exp(-rate).alias("p"), F.exp(-rate).alias("sum"))

    def step(s: Column, k: Column) -> Column:
        p = s["p"] * rate / k
        return F.when(s["sum"] > u, s).otherwise(F.struct((s["n"] + 1).alias("n"), p.alias("p"),
                                                         (s["sum"] + p).alias("sum")))

    most = F.ceil(F.lit(24.0) + rate * F.lit((MOST_DRAWN - 24) / PART_RATE)).cast("int")
    return F.aggregate(F.sequence(F.lit(1), most), start, step, lambda s: s["n"])


def poisson_count(rate: Column, *key: Column) -> Column:
    """A Poisson count of mean ``rate`` by inversion, fixed by ``key``.

    A high rate is the sum of equal parts of at most 32, each drawn on its own, which has the
    same distribution and keeps ``exp(-rate)`` from vanishing.
    """
    parts = F.greatest(F.lit(1), F.ceil(rate / F.lit(PART_RATE)).cast("int"))
    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0),
                       lambda n, part: n + _inverse(rate / parts, uniform(*key, part)))


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 2.0) -> DataFrame:
    """Mean repetitions per source, so that sources share the total text size by their weights.

    ``weights`` names the target weight of every wanted source; a source without one is left
    out. Without ``weights``, a source of size s weighs ``s ** (1 / temperature)``, which lifts
    small sources and thins out a dominant one. A null source counts as one source.
    """
    size = F.sum(F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + F.lit(1)).cast("double")
    sizes = docs.groupBy("source").agg(size.alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(1 / temperature)))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        sizes = sizes.withColumn("weight", F.coalesce(given[F.col("source")], F.lit(0.0)).cast("double"))
    totals = sizes.agg(F.sum("size").alias("all_sizes"), F.sum("weight").alias("all_weights")).first()
    share = F.col("weight") / F.lit(totals["all_weights"] or 1.0)
    return sizes.select("source", (share * F.lit(totals["all_sizes"] or 0.0) / F.col("size")).alias("rate"))


def mix(docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 2.0,
        seed: int = 0) -> DataFrame:
    """``docs`` with each row repeated to its source's rate, in random order.

    All columns are kept as they are, and ``copy`` numbers a document's repetitions from 0; a
    column of that name in ``docs`` is replaced. Null and empty texts count by their ids. The
    order is a global shuffle: every copy goes to a random partition and to a random place in it.
    """
    rates = stage(source_rates(docs, weights, temperature).withColumnsRenamed({"source": "_source", "rate": "_rate"}), "source-rates")
    if rates.count() <= MOST_BROADCAST:
        rates = F.broadcast(rates)
    key = (F.lit(seed), F.col("doc_id"), F.xxhash64("text"))
    drawn = docs.drop("copy").join(rates, F.col("source").eqNullSafe(F.col("_source")))
    drawn = drawn.withColumn("_copies", poisson_count(F.col("_rate"), *key)).where("_copies > 0")
    copies = drawn.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
    copies = copies.withColumn("_place", F.xxhash64(F.lit("place"), *key, "copy"))
    return (copies.repartition("_place").sortWithinPartitions("_place")
            .drop("_source", "_rate", "_copies", "_place"))

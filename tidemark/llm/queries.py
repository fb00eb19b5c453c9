"""Jobs over a folder of tables, with production settings: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    language_model,
    lines,
    mixing,
    neighbours,
    packing,
    passages,
    periodic_runs,
    quality,
    rules,
    search,
    sharding,
    similar_documents,
)
from tidemark.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
LEAST_QUALITY = 0.7


def tokenizer_file(name: str = WORD_TOKENIZER) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file(), END_ID)
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(digests)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard, of 24 with near-equal bytes, and the place in it of every document."""
    placed = sharding.shard(read_table(spark, tables_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in random order, repeated so that sources weigh as the root of their size."""
    return mixing.mix(read_table(spark, tables_dir, "documents"), temperature=2.0)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 vectors with the highest inner product to every 50th vector."""
    vectors = search.quantized(read_table(spark, tables_dir, "embeddings"))
    return search.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 vectors nearest to every 100th vector, by Euclidean distance."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of periodic runs, the strongest one, and digests of all runs and of the rest.

    The strongest run has the most periods; of equals, the first and then that of the smallest period.
    """
    found = periodic_runs.periodic_runs(docs)
    line = lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))
    order = lambda r: F.struct((r["length"] / r["period"]).alias("power"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
                               r["length"].alias("length"))
    return found.withColumn("best", F.array_max(F.transform("runs", order))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("(1000 * best.length) div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def _held_out(groups: int) -> Column:
    """Whether a document is kept from learning: one group of ``groups``, by checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % groups == 2


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Model:
    """A classifier that trusts the documents labelled good, except those held out."""
    known = labels.where("quality in (0, 1)").where(~_held_out(4))
    prior = known.agg(F.avg("quality")).first()[0]
    return quality.fit(docs.where(~_held_out(4)), known.where("quality = 1"), 0.5 if prior is None else prior)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned without the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality_model(docs, read_table(spark, tables_dir, "labels"))
    scores = docs.select("doc_id", _held_out(4).alias("held_out"), quality.quality_score("text", model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules count in every document, and whether they keep it."""
    return rules.judge(read_table(spark, tables_dir, "documents"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-equal documents that every document belongs to."""
    return similar_documents.similar_documents(read_table(spark, tables_dir, "documents"), width=5, percent=75)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with one line left of every group of near-equal lines."""
    return lines.deduplicate_lines(read_table(spark, tables_dir, "documents"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a language model finds every document, learned without the held-out seventh."""
    scored = language_model.score_texts(read_table(spark, tables_dir, "documents"), ~_held_out(7))
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat in the documents, and which one of each stays."""
    return passages.repeated_passages(read_table(spark, tables_dir, "documents"))

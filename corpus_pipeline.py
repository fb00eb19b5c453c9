"""From raw documents to packed training sequences.

Low-quality documents go, then repeated lines, then near-equal documents; what is left is
mixed by source and packed. ``run`` applies the stages in order; each can also be run alone on
what the stage before it returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import lines, mixing, packing, quality, queries, similar_documents
from tidemark.llm.staging import stage
from tidemark.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = queries.quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score("text", model) >= queries.LEAST_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one of every group of near-equal lines, and no document that has lost all its lines."""
    left = lines.deduplicate_lines(docs)
    left = left.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near-equal documents, keep the one with the smallest id.

    Rows that share an id but not the text are different documents; of rows that share both, one stays.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = similar_documents.similar_documents(keyed.select(F.col("_key").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("_key"), "component_id").join(keyed.select("_key", "doc_id").distinct(), "_key")
    stays = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "_key")).alias("first")).select("first._key")
    return keyed.join(stays.hint("shuffle_hash"), "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that each source weighs as the root of its size, in random order."""
    return mixing.mix(docs, temperature=2.0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 2048."""
    return packing.pack(packing.token_pieces(docs, queries.tokenizer_file(), queries.END_ID))


STAGES = [
    ("quality classifier", keep_good),
    ("line deduplication", drop_repeated_lines),
    ("similar documents", drop_similar_documents),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables, each stage's result written once."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

"""Fuzzy line deduplication: of lines that are nearly equal anywhere in a corpus, one stays.

Lines are compared by their sets of five-character shingles. MinHash signatures cut into bands
find candidates: two lines meet if they agree in a whole band. Candidates are verified by exact
Jaccard similarity and joined into groups by union-find. Of lines that meet, each is first
compared with one; where that leaves them in different groups, those of different groups are
compared with each other, in blocks of bounded size. Signatures and similarities are computed
for whole columns at once; all else is DataFrame expressions.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType

from tidemark.llm import line_signatures
from tidemark.llm.components import components
from tidemark.llm.staging import discard, stage

LEAST_SHARED = 16  # of a sketch's 32 numbers; fewer than one similar pair in a thousand shares less
MOST_BROADCAST = 1_000_000
BLOCK = 128


@F.arrow_udf(ArrayType(LongType()))
def _bands(line: pa.Array) -> pa.Array:
    return line_signatures.bands(line)


@F.arrow_udf(ArrayType(IntegerType()))
def _sketch(line: pa.Array) -> pa.Array:
    return line_signatures.sketches(line)


def _similar(line: str, other: str, percent: int) -> Column:
    """Whether two lines' shingle sets have a Jaccard similarity of ``percent`` in a hundred."""
    @F.arrow_udf(BooleanType())
    def similar(line: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array(line_signatures.similar(line, other, percent))

    return similar(line, other)


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, a key of the whole row's text, and every line that isn't blank with its place and a key."""
    text = F.col("text").cast("string")
    return (docs.select("doc_id", F.xxhash64(text).alias("same_text"), F.posexplode(F.split(text, "\n")).alias("place", "line"))
            .where(F.col("line").rlike(r"\S")).withColumn("id", F.xxhash64("line")))


def _sent_if_small(keys: DataFrame) -> DataFrame:
    """``keys``, a few numbers a row, to be sent to every task if they are at most MOST_BROADCAST rows."""
    return F.broadcast(keys) if keys.count() <= MOST_BROADCAST else keys


def _pairs_between_groups(met: DataFrame, groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """Lines that meet in a band, lie in different groups and may be similar by their sketches: id and other.

    ``met`` has band, id and other, the line that all of the band were compared with. Every two
    blocks of a band's lines are joined under a key of their own.
    """
    rooted = stage(met.join(groups.withColumnRenamed("node", "id"), "id", "left")
                   .select("band", "id", "other", F.coalesce("root", "id").alias("root")), "rooted-lines")
    mixed = stage(rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
                  .where("low <> high and n > 2").select("band", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "mixed-bands")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (rooted.where("id <> other").join(mixed, "band").withColumn("own", own)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("band", F.least("own", "with").alias("a"), F.greatest("own", "with").alias("b"), "own", "id", "root"))
    dealt = stage(dealt.join(sketches, "id"), "line-blocks")
    discard(rooted, mixed)
    others = dealt.select("band", "a", "b", *[F.col(c).alias(f"other_{c}") for c in ("own", "id", "root", "sketch")])
    once = F.when(F.col("a") == F.col("b"), F.col("id") < F.col("other_id")).otherwise(F.col("own") < F.col("other_own"))
    alike = F.size(F.array_intersect("sketch", "other_sketch")) >= LEAST_SHARED
    pairs = stage(dealt.join(others, ["band", "a", "b"]).where(once & (F.col("root") != F.col("other_root"))).where(alike)
                  .select("id", F.col("other_id").alias("other")).distinct(), "pairs-between-groups")
    discard(dealt)
    return pairs


def near_equal_lines(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Every line that repeats or nearly repeats another: doc_id, same_text, place and kept.

    Of each group the line with the smallest (doc_id, place) is kept. ``percent`` is at least 75,
    below which signatures would miss too many pairs.
    """
    lines = _lines(docs)
    distinct = stage(lines.select("id", _bands("line").alias("bands")).groupBy("id")
                     .agg(F.count("*").alias("copies"), F.first("bands").alias("bands")), "distinct-lines")
    bands = distinct.select("id", F.explode("bands").alias("band"))
    shared = stage(bands.groupBy("band").agg(F.min("id").alias("other"), F.max("id").alias("last"))
                   .where("other < last").select("band", "other"), "shared-bands")
    met = stage(bands.join(_sent_if_small(shared), "band"), "lines-that-meet")
    pairs = stage(met.where("id <> other").select("id", "other").distinct(), "line-pairs")
    wanted = stage(pairs.select(F.explode(F.array("id", "other")).alias("id")).distinct(), "compared-lines")
    texts = stage(lines.select("id", "line").join(_sent_if_small(wanted), "id").dropDuplicates(["id"])
                  .withColumn("sketch", _sketch("line")), "line-texts")
    others = texts.select(F.col("id").alias("other"), F.col("line").alias("other_line"))

    def links(pairs: DataFrame) -> DataFrame:
        return stage(pairs.join(texts.select("id", "line"), "id").join(others, "other")
                     .where(_similar("line", "other_line", percent)).select("id", "other"), "line-links")

    linked = links(pairs)
    groups = components(linked)
    between = _pairs_between_groups(met, groups, texts.select("id", "sketch"))
    more = links(between)
    discard(shared, met, pairs, wanted, linked, between, texts)
    groups = components(groups.select(F.col("node").alias("id"), F.col("root").alias("other")).unionByName(more))
    discard(more)
    members = groups.select(F.col("node").alias("id"), "root").unionByName(
        groups.select(F.col("root").alias("id"), "root").distinct())
    repeated = stage(distinct.where("copies > 1").select("id").join(members, "id", "full")
                     .select("id", F.coalesce("root", "id").alias("root")), "repeated-line-keys")
    discard(distinct)
    at = F.struct("doc_id", "same_text", "place")
    found = stage(lines.select("id", at.alias("at")).join(_sent_if_small(repeated), "id"), "repeated-lines")
    discard(repeated)
    kept = found.groupBy("root").agg(F.min("at").alias("kept"))
    return found.join(kept, "root").select("at.*", (F.col("at") == F.col("kept")).alias("kept"))


def _once(value: Column, result) -> Column:
    """``result`` of a value that is made once, however often it is used there."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def deduplicate_lines(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with all but one line of every group of near-equal lines taken out of ``text``.

    ``removed_lines`` counts a document's removed lines. Blank lines stay and never match; null
    and empty texts are returned as they are. Rows that repeat another in doc_id and text count
    as one document and get the same result. All other columns are carried along, but for one named
    ``removed_lines``, which is replaced.
    """
    gone = (near_equal_lines(docs, percent).where("not kept").groupBy("doc_id", "same_text")
            .agg(F.collect_set("place").alias("places")).select(F.struct("doc_id", "same_text").alias("doc"), "places"))
    text = F.col("row.text").cast("string")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    joined = rows.join(gone.hint("shuffle_hash"), (F.col("row.doc_id") == F.col("doc.doc_id")) & (F.xxhash64(text) == F.col("doc.same_text")), "left")
    left = _once(F.split(text, "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "places"), lambda i: F.get(lines, i)), "\n"))
    columns = [F.when(F.col("places").isNull(), text).otherwise(left).alias(c) if c == "text" else F.col(f"row.`{c}`")
               for c in docs.columns if c != "removed_lines"]
    return joined.select(*columns, F.coalesce(F.size("places"), F.lit(0)).alias("removed_lines"))

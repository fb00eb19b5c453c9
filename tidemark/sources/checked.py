"""Archive lines checked before they are counted.

Every line of an archive is either accepted, as an event with all its fields, or quarantined with
the first reason that applies. Both lie in one table that changes in one step, so no reader
finds a line in both places or in neither, and checking an archive again replaces its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.functions.times import archive_hour, iso_instant, utc_date
from tidemark.sources.archives import FEED_EVENT_SCHEMA, FEED_FIELDS, is_blank, line_variant, one_object
from tidemark.sources.snapshots import parts, read_parts, write_parts

BLANK, NOT_JSON, BAD_TYPE, BAD_TIME = "blank", "not_json", "bad_type", "bad_time"
ACCEPTED, QUARANTINED = "accepted", "quarantined"
RAW = [StructField("line_id", LongType()), StructField("source_url", StringType()), StructField("line", StringType())]
TABLE = StructType([*RAW, StructField("reason", StringType()), StructField("event", FEED_EVENT_SCHEMA)])


def _text_field(parsed: Column, name: str) -> Column:
    """An object's own field when it is a JSON string, else null."""
    value = F.try_variant_get(parsed, f"$[0].{name}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(parsed, f"$[0].{name}", "string"))


def check_lines(lines: DataFrame) -> DataFrame:
    """``lines`` (with ``line``) and the ``reason`` not to count each, null for a sound event.

    The first that applies: ``blank``, only white space or null; ``not_json``, not exactly one
    complete JSON object; ``bad_type``, no text as ``type``; ``bad_time``, no readable ISO-8601
    time with a zone as ``created_at``. Only the object's own fields count; of a repeated name,
    the last does. Unknown fields and types pass.
    """
    others = [c for c in lines.columns if c != "reason"]
    parsed = lines.select(*others, line_variant("line").alias("_parsed"))
    reason = (F.when(F.coalesce(is_blank("line"), F.lit(True)), BLANK)
              .when(~one_object(F.col("line"), F.col("_parsed")), NOT_JSON)
              .when(_text_field(F.col("_parsed"), "type").isNull(), BAD_TYPE)
              .when(iso_instant(_text_field(F.col("_parsed"), "created_at")).isNull(), BAD_TIME))
    return parsed.select(*others, reason.alias("reason"))


def _part(kind: Column | str, url: str = "source_url") -> Column:
    """Lines are kept by outcome and archive day; archives without a readable name together."""
    day = F.coalesce(utc_date(archive_hour(url)).cast("string"), F.lit("unnamed"))
    return F.concat(F.lit(kind) if isinstance(kind, str) else kind, F.lit("-"), day)


def store_checked(lines: DataFrame, root: str) -> None:
    """Check all lines of some archives (``line_id``, ``source_url``, ``line``) and keep the outcome.

    Each archive in ``lines`` replaces what was kept of it; other archives stay. Only the days of
    these archives are rewritten; their names, one per day, are all that is read to the driver.
    """
    spark = lines.sparkSession
    archives = lines.select("source_url").distinct()
    days = [r[0] for r in archives.select(_part("")).distinct().collect()]
    replaced = [kind + day for kind in (ACCEPTED, QUARANTINED) for day in days]
    event = F.when(F.col("reason").isNull(), F.from_json("line", FEED_EVENT_SCHEMA))
    new = check_lines(lines.select("line_id", "source_url", "line")).withColumn("event", event)
    kept = [p for p in replaced if p in parts(spark, root)]
    if kept:
        new = new.unionByName(read_parts(spark, root, TABLE, wanted=kept).join(archives, "source_url", "left_anti"))
    write_parts(new, root, _part(F.when(F.col("reason").isNull(), ACCEPTED).otherwise(QUARANTINED)), replaced)


def _read(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return read_parts(spark, root, TABLE, wanted=[p for p in parts(spark, root) if p.startswith(kind)])


def accepted_events(spark: SparkSession, root: str) -> DataFrame:
    """Sound events with their line's ``line_id`` and ``source_url``."""
    return _read(spark, root, ACCEPTED).select("line_id", "source_url", *[F.col("event")[f].alias(f) for f in FEED_FIELDS])


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines kept from being counted, unchanged, with the reason."""
    return _read(spark, root, QUARANTINED).select("line_id", "source_url", "line", "reason")

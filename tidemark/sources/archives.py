"""Hourly event archives: one JSON object per line, one file per hour.

Two schemas are declared, never inferred. ``EVENT_SCHEMA`` is the narrow three-field read
schema that is enough to count creations; ``FEED_EVENT_SCHEMA`` is the feed's published
event shape, used when raw lines are landed with all their fields. Undeclared fields are
dropped on read, a malformed line yields an all-null row, and a JSON object found where a
string is declared (for example a ``type`` that is an object) is kept as its raw text, so it
never equals a type name.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Sequence
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tidemark.functions.times import landing_name

# The fixed read schema: event time, the two payload fields that name what was created, and type.
EVENT_SCHEMA = StructType([
    StructField("created_at", StringType()),
    StructField("payload", StructType([
        StructField("object", StringType()),
        StructField("ref_type", StringType()),
    ])),
    StructField("type", StringType()),
])

ACCOUNT_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("login", StringType()),
    StructField("url", StringType()),
    StructField("avatar_url", StringType()),
    StructField("gravatar_id", StringType()),
])

# The feed's published event shape.
FEED_EVENT_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("type", StringType()),
    StructField("public", BooleanType()),
    StructField("created_at", StringType()),
    StructField("repo", StructType([
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("url", StringType()),
    ])),
    StructField("actor", ACCOUNT_SCHEMA),
    StructField("org", ACCOUNT_SCHEMA),
    StructField("payload", StructType([
        StructField("action", StringType()),
        StructField("ref", StringType()),
        StructField("ref_type", StringType()),
        StructField("master_branch", StringType()),
        StructField("description", StringType()),
        StructField("object", StringType()),
        StructField("object_name", StringType()),
        StructField("push_id", LongType()),
        StructField("size", IntegerType()),
        StructField("head", StringType()),
        StructField("number", IntegerType()),
        StructField("title", StringType()),
        StructField("commits", ArrayType(StructType([
            StructField("sha", StringType()),
            StructField("message", StringType()),
            StructField("author_name", StringType()),
            StructField("distinct", BooleanType()),
        ]))),
    ])),
])

AFTER_LINE = "end of line"

FEED_FIELDS = [f.name for f in FEED_EVENT_SCHEMA.fields]


def read_archives(spark: SparkSession, paths: str | Sequence[str], schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Read archive files (a glob, a path or a list of them) with a fixed schema.

    Adds ``source_file``, the name of the file each line came from. An empty list reads as
    an empty frame. Each gzip file is one task; parallelism comes from the many hourly files.
    """
    if isinstance(paths, str):
        paths = [paths]
    if not paths:
        return spark.createDataFrame([], StructType([StructField("source_file", StringType()), *schema.fields]))
    df = spark.read.schema(schema).json(list(paths))
    return df.select(F.col("_metadata.file_name").alias("source_file"), *schema.fieldNames())


def is_blank(line: Column | str) -> Column:
    """Empty or only white space."""
    c = F.col(line) if isinstance(line, str) else line
    return F.trim(c, F.lit(" \t\r\n\f\u000b")) == F.lit("")


def line_variant(line: Column | str) -> Column:
    """The line parsed as the first of two elements; null when that isn't JSON.

    The JSON parser stops after the first value. The second element shows whether it read the
    whole line. Of repeated names in an object, the last counts.
    """
    c = F.col(line) if isinstance(line, str) else line
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(F.concat(F.lit("["), c, F.lit(f',"{AFTER_LINE}"]')))


def one_object(line: Column, parsed: Column) -> Column:
    """True when ``line``, parsed by ``line_variant``, is exactly one JSON object."""
    whole = F.try_variant_get(parsed, "$[1]", "string") == AFTER_LINE
    return F.coalesce(line.rlike(r"^[ \t\r\n]*\{") & whole, F.lit(False))


def is_json_object(line: Column | str) -> Column:
    """True when the text is one complete JSON object, whatever the types of its fields.

    White space around it and repeated names are allowed.
    """
    c = F.col(line) if isinstance(line, str) else line
    return one_object(c, line_variant(c))


def parse_events(lines: DataFrame, line: str = "line", schema: StructType = FEED_EVENT_SCHEMA) -> DataFrame:
    """Parse raw archive lines into event columns, keeping every other column of ``lines``.

    Blank and malformed lines give all-null event fields, so no event can match on them.
    """
    parsed = F.when(is_json_object(line), F.from_json(F.col(line), schema))
    others = [c for c in lines.columns if c not in schema.fieldNames()]
    return lines.select(*others, *[parsed.getField(f).alias(f) for f in schema.fieldNames()])


def archive_line_events(archive_lines: DataFrame) -> DataFrame:
    """Events of raw archive lines (``source_url``, ``line``), with the landing name of their
    archive as ``source_file``."""
    named = archive_lines.select(landing_name("source_url").alias("source_file"), "line")
    return parse_events(named)


def manifest_files(spark: SparkSession, manifest: DataFrame, path: str = "path",
                   rebase: tuple[str, str] | None = None) -> list[str]:
    """Resolve a manifest of paths and globs to the distinct files they match.

    Entries are trimmed; blank ones are ignored; an entry matching nothing contributes
    nothing (one bad entry does not fail the scan); a file matched by several entries is
    listed once. ``rebase`` = (old_prefix, new_prefix) maps entries onto another root, for
    example a mirror of the landing zone. The manifest is a short list of paths, read to the
    driver as any path list handed to a reader is. Each folder is listed once, however many
    entries name files in it; file names may hold ``*``, ``?`` and ``[...]``.
    """
    from tidemark.sources.files import file_sizes

    patterns: dict[str, set[str]] = {}
    for (entry,) in manifest.select(F.trim(path)).where(F.trim(path) != "").distinct().collect():
        if rebase and entry.startswith(rebase[0]):
            entry = rebase[1] + entry[len(rebase[0]):]
        folder, _, name = entry.rpartition("/")
        patterns.setdefault(folder, set()).add(name)
    found = set()
    for folder, wanted in patterns.items():
        names = sorted(file_sizes(spark, folder))
        for pattern in wanted:
            # Only names with the pattern's fixed beginning can match.
            start = re.split(r"[*?\[]", pattern, maxsplit=1)[0]
            low, high = bisect_left(names, start), bisect_left(names, start + chr(0x10FFFF))
            found |= {f"{folder}/{n}" for n in names[low:high] if fnmatchcase(n, pattern)}
    return sorted(found)


def scan_manifest(spark: SparkSession, manifest: DataFrame, path: str = "path",
                  rebase: tuple[str, str] | None = None) -> DataFrame:
    """Read only the archives a manifest lists; one row per file with its line count and
    repository creations."""
    from tidemark.functions.events import is_repository_creation

    files = manifest_files(spark, manifest, path, rebase)
    events = read_archives(spark, files, EVENT_SCHEMA)
    return events.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(is_repository_creation(), F.lit(1))).alias("creations"))


def json_string_field(line: Column | str, path: str) -> Column:
    """The value at ``path`` (e.g. ``$.id``) of a JSON line when it is a JSON string; null for
    other JSON types, missing fields and unparseable lines (unlike ``from_json``, which turns
    a number into text)."""
    v = F.try_parse_json(F.col(line) if isinstance(line, str) else line)
    value = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.try_variant_get(v, path, "string"))

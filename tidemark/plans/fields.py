"""Which fields the raw archive lines carry, at every depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import archive_hour
from tidemark.sources.archives import is_json_object
from tidemark.sources.tables import ARCHIVE_LINES, read_table

NODES = "array<struct<path: string, value: variant>>"
FIELDS = "array<struct<path: string, json_type: string>>"

# How the types of parsed JSON values are named in JSON; every other one is a number.
JSON_TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def _kind(value: Column) -> Column:
    return F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)


def _inside(node: Column) -> Column:
    """The values one level below a node, with their paths."""
    fields = F.map_entries(F.try_variant_get(node["value"], "$", "map<string, variant>"))
    elements = F.try_variant_get(node["value"], "$", "array<variant>")
    kind = _kind(node["value"])
    return (F.when(kind == "OBJECT", F.transform(fields, lambda e: F.struct(
                F.concat_ws(".", node["path"], e["key"]).alias("path"), e["value"].alias("value"))))
            .when(kind == "ARRAY", F.transform(elements, lambda x: F.struct(
                F.concat(node["path"], F.lit("[]")).alias("path"), x.alias("value"))))
            .otherwise(F.array().cast(NODES)))


def fields_of(line: Column | str) -> Column:
    """The distinct (path, json_type) pairs in a JSON object, found level by level.

    A path joins names by ``.`` and marks the elements of an array by ``[]``. Each step of the
    walk goes one level down from all values at once; there are as many steps as the text has
    opening brackets, which is never too few, and steps below the deepest value cost nothing. Of
    a name that an object repeats, the last value counts.
    """
    c = F.col(line) if isinstance(line, str) else line
    json_type = lambda v: F.coalesce(F.create_map(*[F.lit(x) for kv in JSON_TYPES.items() for x in kv])[_kind(v)], F.lit("number"))

    def step(walked: Column, _: Column) -> Column:
        below = F.array(F.flatten(F.transform(walked["level"], _inside)))
        # Bound to a variable, the level below is made once for both uses.
        return F.get(F.transform(below, lambda nodes: F.struct(nodes.alias("level"), F.array_union(
            walked["found"], F.transform(nodes, lambda n: F.struct(n["path"].alias("path"), json_type(n["value"]).alias("json_type")))).alias("found"))),
            F.lit(0))

    top = F.array(F.struct(F.lit(None).cast("string").alias("path"), F.try_parse_json(c).alias("value")))
    start = F.struct(top.cast(NODES).alias("level"), F.array().cast(FIELDS).alias("found"))
    brackets = F.length(c) - F.length(F.translate(c, "{[", ""))
    return F.aggregate(F.sequence(F.lit(1), brackets), start, step, lambda walked: walked["found"])


def field_catalog(lines: DataFrame) -> DataFrame:
    """Every field path and JSON type in raw archive lines (``source_url``, ``line``), with the
    number of lines that hold such a value and the first and last archive hour among them.

    Lines that aren't exactly one complete JSON object are left out. Each line is reduced to its
    distinct fields before anything is shuffled, and the counts are combined map-side.
    """
    found = lines.where(is_json_object("line")).select(archive_hour("source_url").alias("hour"), F.explode(fields_of("line")).alias("field"))
    return found.groupBy("field.path", "field.json_type").agg(
        F.count(F.lit(1)).alias("lines"), F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"))


def raw_field_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue the fields of newly arrived archive lines, so that changes of the feed are noticed
    although all reads use a fixed schema."""
    return field_catalog(read_table(spark, tables_dir, ARCHIVE_LINES))


RAW_FIELD_CATALOG_SQL = r"""WITH RECURSIVE l AS (
    SELECT line_id, regexp_replace(regexp_replace(source_url, '^.*/', ''), '\.json\.gz$', '') AS a, line::JSON AS j
    FROM archive_lines WHERE json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT'
), walk AS (
    SELECT line_id, a, NULL::VARCHAR AS path, j FROM l
    UNION ALL
    SELECT line_id, a, CASE WHEN json_type(j) = 'ARRAY' THEN path || '[]' ELSE concat_ws('.', path, c.k) END, c.v
    FROM walk, LATERAL (
        SELECT unnest(CASE WHEN json_type(j) = 'OBJECT' THEN json_keys(j)
                           WHEN json_type(j) = 'ARRAY' THEN list_transform(range(json_array_length(j)::BIGINT), lambda i: i::VARCHAR)
                           ELSE [] END) AS k) n,
        LATERAL (SELECT n.k AS k, CASE WHEN json_type(j) = 'ARRAY' THEN j -> n.k::BIGINT
                                       ELSE json_extract(j, '$."' || n.k || '"') END AS v) c
), f AS (SELECT DISTINCT line_id, a, path, CASE json_type(j) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
    FROM walk WHERE path IS NOT NULL)
SELECT path, json_type, count(*)::BIGINT AS lines,
       min(CAST(a[1:10] AS DATE) + to_hours(CAST(a[12:] AS INTEGER))) AS first_hour,
       max(CAST(a[1:10] AS DATE) + to_hours(CAST(a[12:] AS INTEGER))) AS last_hour
FROM f GROUP BY 1, 2"""

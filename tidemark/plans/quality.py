"""Data quality of landed and of newly arrived archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import archive_hour, utc_date
from tidemark.operators.series import after_aggregation, dense_daily
from tidemark.plans.sql import EVENT_TIME_SQL
from tidemark.sources.checked import quarantined_lines, store_checked
from tidemark.sources.tables import ACTIVITY, ARCHIVE_LINES, read_table

HOURS_PER_DAY = 24


def archive_completeness_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive day from the first to the last landed day: how many of its 24 hourly
    archives hold rows, how many are missing, and how many rows they hold (a day without any
    archive shows 0 archives and 0 rows). Rows are counted per archive first, so archive
    names are parsed once per archive."""
    per_file = read_table(spark, tables_dir, ACTIVITY).groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    per_day = (per_file.withColumn("source_day", utc_date(archive_hour("source_file")))
               .where(after_aggregation(F.col("source_day").isNotNull(), "n"))
               .groupBy("source_day").agg(F.count(F.lit(1)).alias("archives"), F.sum("n").alias("rows")))
    dense = dense_daily(per_day, period="source_day", value="archives", also=["rows"])
    return dense.select("source_day", F.col("archives").cast("int").alias("archives"),
                        (F.lit(HOURS_PER_DAY) - F.col("archives")).cast("int").alias("missing_hours"), "rows")


ARCHIVE_COMPLETENESS_DAILY_SQL = """WITH f AS (
    SELECT CAST(regexp_extract(source_file, '^(\\d{4}-\\d{2}-\\d{2})-', 1) AS DATE) AS d, source_file, count(*) AS n
    FROM activity GROUP BY 1, 2),
per_day AS (SELECT d, count(*) AS archives, sum(n) AS rows FROM f GROUP BY d),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM per_day)
SELECT cal.d AS source_day, CAST(coalesce(archives, 0) AS INTEGER) AS archives,
       CAST(24 - coalesce(archives, 0) AS INTEGER) AS missing_hours, CAST(coalesce(rows, 0) AS BIGINT) AS rows
FROM cal LEFT JOIN per_day USING (d)"""



def quarantine_bad_lines(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """Check the lines of newly arrived archives and return those that must not be counted, with the reason.

    Sound events and quarantined lines are kept in the folder ``checked`` below ``work_root`` (by
    default a new folder below the checkpoint folder); checking the same archives again adds nothing.
    """
    from tidemark.plans import pipelines

    root = f"{(work_root or pipelines.fresh_work_root(spark, 'quarantine')).rstrip('/')}/checked"
    store_checked(read_table(spark, tables_dir, ARCHIVE_LINES), root)
    return quarantined_lines(spark, root)


QUARANTINE_BAD_LINES_SQL = f"""WITH checked AS (
    SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS ok FROM archive_lines
), field AS (
    SELECT *, CASE WHEN ok THEN CASE WHEN json_type(line, '$.type') = 'VARCHAR' THEN json_extract_string(line, '$.type') END END AS type,
           CASE WHEN ok THEN CASE WHEN json_type(line, '$.created_at') = 'VARCHAR'
               THEN json_extract_string(line, '$.created_at') END END AS created_at
    FROM checked
), judged AS (
    SELECT line_id, source_url, line, CASE
        WHEN regexp_full_match(line, '\\s*') THEN 'blank' WHEN NOT ok THEN 'not_json' WHEN type IS NULL THEN 'bad_type'
        WHEN {EVENT_TIME_SQL} IS NULL THEN 'bad_time' END AS reason
    FROM field)
SELECT * FROM judged WHERE reason IS NOT NULL"""

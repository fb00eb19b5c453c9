"""Shared fragments of the reference SQL that tests run in DuckDB beside each job.

The SQL states what a job returns in the plainest form (self-joins for baselines, explicit
calendars), independently of how the Spark job computes it. Tables are views named after
the feed tables.
"""

# UTC instant of an ISO-8601 created_at, as a naive TIMESTAMP in UTC; NULL when unreadable.
EVENT_TIME_SQL = (
    "CASE WHEN regexp_full_match(created_at, "
    "'\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})') "
    "THEN timezone('UTC', try_cast(created_at AS TIMESTAMPTZ)) END"
)

# The repository-creation predicate over the activity table's columns.
IS_CREATION_SQL = (
    "(coalesce(type IN ('CreateEvent', 'Event'), false) AND "
    "coalesce(payload.ref_type = 'repository' OR payload.object = 'repository', false))"
)

# Creations with their UTC day, unreadable times left out.
CREATIONS_CTE = f"""creations AS (
    SELECT *, CAST({EVENT_TIME_SQL} AS DATE) AS d
    FROM activity
    WHERE {IS_CREATION_SQL}
), dated AS (SELECT * FROM creations WHERE d IS NOT NULL)"""

# Daily creation counts.
DAILY_CTE = CREATIONS_CTE + """, daily AS (
    SELECT d, count(*)::BIGINT AS n FROM dated GROUP BY d
)"""

"""Shared opening of the reference SQL statements that restate the queries.

Each statement runs over views named ``access_log``, ``articles`` and
``authors`` in a SQL engine such as DuckDB, and states what a query returns
in plain SQL, without any of the Spark plan's shape.  The tests compare the
Spark results with them.  ``requests`` drops copies of a request (copies are
identical rows); ``views`` applies the view rule and derives the slug.
"""

REQUESTS_AND_VIEWS = """
WITH requests AS (SELECT DISTINCT * FROM access_log),
views AS (
    SELECT id, path, status, time, substr(path, 10) AS slug
    FROM requests
    WHERE path IS NOT NULL AND path <> '/' AND status IS NOT NULL AND status <> '404 NOT FOUND'
)"""

DAILY_COUNTS = """
WITH requests AS (SELECT DISTINCT * FROM access_log),
daily AS (
    SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day,
           COUNT(status) AS total,
           COUNT(CASE WHEN status <> '200 OK' THEN 1 END) AS errors
    FROM requests
    WHERE time IS NOT NULL
    GROUP BY 1
    HAVING COUNT(status) > 0
)"""

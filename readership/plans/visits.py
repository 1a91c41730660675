"""Visit jobs over a source folder: visits of each client address, and what readers open next."""

from pyspark.sql import DataFrame, SparkSession

from readership.operators import visits as v
from readership.plans.error_days import ERROR_INCIDENTS_SQL
from readership.sources.files import load_tables


def reader_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where visits begin, how long they last and how much is read."""
    t = load_tables(spark, base_dir)
    return v.reader_visits(t.access_log, t.articles)


READER_VISITS_SQL = """
WITH requests AS (SELECT DISTINCT * FROM access_log),
ordered AS (
    SELECT *, lag(time) OVER (PARTITION BY ip ORDER BY time, id) AS before,
           path <> '/' AND status <> '404 NOT FOUND' AND substr(path, 10) IN (SELECT slug FROM articles) AS is_article_view
    FROM requests WHERE ip IS NOT NULL AND time IS NOT NULL
),
numbered AS (
    SELECT *, SUM(CASE WHEN time - before <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
              OVER (PARTITION BY ip ORDER BY time, id) AS visit
    FROM ordered
)
SELECT ip, MIN(time) AS visit_start, MAX(time) AS visit_end, first(path ORDER BY time, id) AS entry_path,
       CAST(COUNT(*) AS BIGINT) AS requests, CAST(COUNT(*) FILTER (WHERE is_article_view) AS BIGINT) AS article_views
FROM numbered GROUP BY ip, visit
"""


def next_article_reads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which article readers open next after each article: the basis for related-article links."""
    t = load_tables(spark, base_dir)
    return v.next_article_reads(t.access_log, t.articles)


NEXT_ARTICLE_READS_SQL = """
WITH requests AS (SELECT DISTINCT * FROM access_log),
reads AS (
    SELECT id, ip, time, substr(path, 10) AS read_slug
    FROM requests
    WHERE ip IS NOT NULL AND time IS NOT NULL AND path <> '/' AND status <> '404 NOT FOUND'
          AND substr(path, 10) IN (SELECT slug FROM articles)
),
pairs AS (
    SELECT ip, read_slug AS next_slug, lag(read_slug) OVER w AS slug, time - lag(time) OVER w AS pause
    FROM reads WINDOW w AS (PARTITION BY ip ORDER BY time, id)
)
SELECT slug, next_slug, CAST(COUNT(*) AS BIGINT) AS moves, CAST(COUNT(DISTINCT ip) AS BIGINT) AS clients
FROM pairs WHERE slug <> next_slug AND pause <= INTERVAL 30 MINUTE
GROUP BY slug, next_slug
"""


def visits_hit_by_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whom an outage reached: the visits that overlap an error incident, and the errors they met."""
    return v.visits_hit_by_incidents(load_tables(spark, base_dir).access_log)


VISITS_HIT_BY_INCIDENTS_SQL = f"""
WITH incidents AS ({ERROR_INCIDENTS_SQL}),
ordered AS (
    SELECT *, lag(time) OVER (PARTITION BY ip ORDER BY time, id) AS before
    FROM (SELECT DISTINCT * FROM access_log) WHERE ip IS NOT NULL AND time IS NOT NULL
),
numbered AS (
    SELECT *, SUM(CASE WHEN time - before <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
              OVER (PARTITION BY ip ORDER BY time, id) AS visit
    FROM ordered
),
visits AS (
    SELECT *, MIN(time) OVER v AS visit_start,
           row_number() OVER (PARTITION BY ip, visit ORDER BY time DESC, id DESC) = 1 AS is_last,
           COALESCE(status <> '200 OK', false) AS failed
    FROM numbered WINDOW v AS (PARTITION BY ip, visit)
)
SELECT ip, visit_start, start_time AS incident_start, CAST(COUNT(*) AS BIGINT) AS requests,
       CAST(COUNT(*) FILTER (WHERE failed) AS BIGINT) AS errors, bool_or(is_last AND failed) AS ended_on_error
FROM visits JOIN incidents ON time >= start_time AND time < end_time
GROUP BY ip, visit_start, start_time
"""

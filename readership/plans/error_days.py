"""Daily health jobs over a source folder: totals, errors and high-error days."""

from pyspark.sql import DataFrame, SparkSession

from readership.operators import errors as e
from readership.plans.sql import DAILY_COUNTS
from readership.sources.files import load_tables

NEW_YORK = "America/New_York"


def high_error_days(spark: SparkSession, base_dir: str, threshold_pct=1, tz: str = "UTC") -> DataFrame:
    """Days on which more than ``threshold_pct`` percent of requests ended in an error."""
    return e.high_error_days(load_tables(spark, base_dir).access_log, threshold_pct, tz)


_ERROR_BP = "CAST((20000 * errors + total) // (2 * total) AS BIGINT)"

HIGH_ERROR_DAYS_SQL = (
    DAILY_COUNTS
    + f"""
SELECT CAST(row_number() OVER (ORDER BY day) AS BIGINT) AS rank, day,
       CAST(total AS BIGINT) AS total, CAST(errors AS BIGINT) AS errors, {_ERROR_BP} AS error_bp
FROM daily WHERE errors * 100 > total
"""
)


def high_error_days_new_york(spark: SparkSession, base_dir: str, threshold_pct=1) -> DataFrame:
    """High-error days with day boundaries in America/New_York, daylight saving included."""
    return e.high_error_days(load_tables(spark, base_dir).access_log, threshold_pct, NEW_YORK)


HIGH_ERROR_DAYS_NEW_YORK_SQL = HIGH_ERROR_DAYS_SQL.replace("AT TIME ZONE 'UTC'", f"AT TIME ZONE '{NEW_YORK}'")


def high_error_days_compat(spark: SparkSession, base_dir: str, threshold_pct=1, tz: str = "UTC") -> DataFrame:
    """High-error days in the legacy report's form: text-sorted labels, NULL day."""
    return e.high_error_days_compat(load_tables(spark, base_dir).access_log, threshold_pct, tz)


HIGH_ERROR_DAYS_COMPAT_SQL = f"""
WITH requests AS (SELECT DISTINCT * FROM access_log),
daily AS (
    SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day,
           COUNT(status) AS total,
           COUNT(CASE WHEN status <> '200 OK' THEN 1 END) AS errors
    FROM requests
    GROUP BY 1
    HAVING COUNT(status) > 0
),
labelled AS (
    SELECT day, strftime(day, '%b,%d %Y') AS label, total, errors FROM daily WHERE errors * 100 > total
)
SELECT CAST(row_number() OVER (ORDER BY label NULLS LAST) AS BIGINT) AS rank, day, label,
       CAST(total AS BIGINT) AS total, CAST(errors AS BIGINT) AS errors, {_ERROR_BP} AS error_bp
FROM labelled
"""


def daily_request_summary(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """Totals, errors and error rate for every day: the daily health table."""
    return e.daily_request_summary(load_tables(spark, base_dir).access_log, tz)


DAILY_REQUEST_SUMMARY_SQL = (
    DAILY_COUNTS
    + f"""
SELECT day, CAST(total AS BIGINT) AS total, CAST(errors AS BIGINT) AS errors, {_ERROR_BP} AS error_bp FROM daily
"""
)


def daily_status_counts(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """Requests per day and exact status text."""
    return e.daily_status_counts(load_tables(spark, base_dir).access_log, tz)


DAILY_STATUS_COUNTS_SQL = """
WITH requests AS (SELECT DISTINCT * FROM access_log)
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, status, CAST(COUNT(*) AS BIGINT) AS requests
FROM requests WHERE time IS NOT NULL AND status IS NOT NULL
GROUP BY 1, 2
"""


def error_paths_on_high_error_days(spark: SparkSession, base_dir: str, threshold_pct=1, tz: str = "UTC") -> DataFrame:
    """For each high-error day, the paths that produced its errors and how many."""
    return e.error_paths_on_high_error_days(load_tables(spark, base_dir).access_log, threshold_pct, tz)


ERROR_PATHS_ON_HIGH_ERROR_DAYS_SQL = (
    DAILY_COUNTS
    + """
SELECT CAST(r.time AT TIME ZONE 'UTC' AS DATE) AS day, r.path, CAST(COUNT(*) AS BIGINT) AS errors
FROM requests r JOIN daily d ON d.day = CAST(r.time AT TIME ZONE 'UTC' AS DATE)
WHERE d.errors * 100 > d.total AND r.status IS NOT NULL AND r.status <> '200 OK'
GROUP BY 1, 2
"""
)


def error_incidents(spark: SparkSession, base_dir: str, threshold_pct=1) -> DataFrame:
    """When outages began and ended: unbroken runs of hours with too many errors."""
    return e.error_incidents(load_tables(spark, base_dir).access_log, threshold_pct)


ERROR_INCIDENTS_SQL = """
WITH requests AS (
    SELECT DISTINCT id, date_trunc('hour', time) AS hour, status FROM access_log
    WHERE time IS NOT NULL AND status IS NOT NULL
),
bad AS (
    SELECT hour, hour - row_number() OVER (ORDER BY hour) * INTERVAL 1 HOUR AS incident
    FROM requests GROUP BY hour
    HAVING COUNT(*) FILTER (WHERE status <> '200 OK') * 100 > COUNT(*)
),
per_status AS (
    SELECT incident, status, COUNT(*) AS n FROM requests JOIN bad USING (hour) WHERE status <> '200 OK' GROUP BY ALL
),
main AS (
    SELECT incident, status FROM per_status
    QUALIFY row_number() OVER (PARTITION BY incident ORDER BY n DESC, status) = 1
),
incidents AS (
    SELECT incident, MIN(hour) AS start_time, MAX(hour) + INTERVAL 1 HOUR AS end_time, CAST(COUNT(*) AS BIGINT) AS total,
           CAST(COUNT(*) FILTER (WHERE status <> '200 OK') AS BIGINT) AS errors
    FROM requests JOIN bad USING (hour) GROUP BY incident
)
SELECT start_time, end_time, total, errors, CAST((20000 * errors + total) // (2 * total) AS BIGINT) AS error_bp,
       main.status AS main_status
FROM incidents JOIN main USING (incident)
"""

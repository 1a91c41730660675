"""Audience jobs over a source folder: distinct readers per period, retention, and a log without addresses."""

import os

from pyspark.sql import DataFrame, SparkSession

from readership.operators import privacy, readers
from readership.sources.files import load_tables
from readership.sources.workspace import new_scratch_dir


def rolling_readers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The site's audience for every day: distinct addresses on that day and over the last 7 and 28 days."""
    return readers.rolling_readers(load_tables(spark, base_dir).access_log)


ROLLING_READERS_SQL = """
WITH seen AS (SELECT DISTINCT ip, CAST(time AT TIME ZONE 'UTC' AS DATE) AS seen_on FROM access_log WHERE time IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(MIN(seen_on), MAX(seen_on), INTERVAL 1 DAY)) AS DATE) AS day FROM seen)
SELECT day, CAST(COUNT(DISTINCT ip) FILTER (WHERE seen_on = day) AS BIGINT) AS clients_1,
       CAST(COUNT(DISTINCT ip) FILTER (WHERE seen_on > day - 7) AS BIGINT) AS clients_7,
       CAST(COUNT(DISTINCT ip) AS BIGINT) AS clients_28
FROM days LEFT JOIN seen ON seen_on BETWEEN day - 27 AND day
GROUP BY day
"""


def reader_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether readers come back: of the addresses first seen in a week, how many return in each later week."""
    return readers.reader_retention(load_tables(spark, base_dir).access_log)


READER_RETENTION_SQL = """
WITH seen AS (
    SELECT DISTINCT ip, CAST(date_trunc('week', time AT TIME ZONE 'UTC') AS DATE) AS week FROM access_log WHERE time IS NOT NULL
),
since AS (SELECT ip, week, MIN(week) OVER (PARTITION BY ip) AS first_week FROM seen WHERE ip IS NOT NULL),
cohorts AS (SELECT first_week, COUNT(DISTINCT ip) AS cohort FROM since GROUP BY first_week),
slots AS (
    SELECT first_week, cohort, unnest(range(0, date_diff('day', first_week, (SELECT MAX(week) FROM seen)) // 7 + 1)) AS weeks_later
    FROM cohorts
)
SELECT first_week, weeks_later, CAST(ANY_VALUE(cohort) AS BIGINT) AS cohort, CAST(COUNT(ip) AS BIGINT) AS clients
FROM slots LEFT JOIN (SELECT ip, week, first_week AS week_of_ip FROM since)
           ON week_of_ip = first_week AND week = first_week + 7 * CAST(weeks_later AS INTEGER)
GROUP BY first_week, weeks_later
"""


def pseudonymised_log(spark: SparkSession, base_dir: str, key: bytes | None = None) -> DataFrame:
    """Write a copy of the log in which readers can be told apart but no address can be recovered, and return it.

    The secret key is an argument or the text of ``PSEUDONYM_KEY`` in the
    environment.  Without one nothing is written.
    """
    key = key or os.environ.get("PSEUDONYM_KEY", "").encode()
    copy = privacy.pseudonymised(load_tables(spark, base_dir).access_log, key)
    path = f"{new_scratch_dir(spark, 'pseudonymised-log')}/access_log.parquet"
    copy.write.parquet(path)
    return spark.read.parquet(path)

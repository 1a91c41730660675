"""Traffic-shape jobs over a source folder: busiest clients and networks, load by hour, unusual hours."""

from pyspark.sql import DataFrame, SparkSession

from readership.operators import networks
from readership.operators import traffic as tr
from readership.sources.files import load_tables


def top_clients(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The client addresses that send the most requests, with their share: crawlers stand out."""
    return tr.top_clients(load_tables(spark, base_dir).access_log, k)


TOP_CLIENTS_SQL = """
WITH requests AS (SELECT DISTINCT id, ip FROM access_log),
clients AS (SELECT ip, COUNT(*) AS requests FROM requests WHERE ip IS NOT NULL GROUP BY ip)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, ip) AS BIGINT) AS rank, ip, CAST(requests AS BIGINT) AS requests,
       CAST((20000 * requests + (SELECT COUNT(*) FROM requests)) // (2 * (SELECT COUNT(*) FROM requests)) AS BIGINT)
           AS share_bp
FROM clients
ORDER BY requests DESC, ip LIMIT 10
"""


def hourly_request_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and errors per UTC hour of the day, for capacity planning."""
    return tr.hourly_request_profile(load_tables(spark, base_dir).access_log)


HOURLY_REQUEST_PROFILE_SQL = """
WITH requests AS (SELECT DISTINCT * FROM access_log)
SELECT CAST(hour(time AT TIME ZONE 'UTC') AS INTEGER) AS hour, CAST(COUNT(*) AS BIGINT) AS requests,
       CAST(COUNT(*) FILTER (WHERE status <> '200 OK') AS BIGINT) AS errors
FROM requests WHERE time IS NOT NULL AND status IS NOT NULL
GROUP BY 1
"""


def unusual_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours with far more or fewer requests than usual: attacks, silent outages or big news."""
    return tr.unusual_hours(load_tables(spark, base_dir).access_log)


UNUSUAL_HOURS_SQL = """
WITH requests AS (SELECT DISTINCT id, date_trunc('hour', time) AS hour FROM access_log WHERE time IS NOT NULL),
slots AS (SELECT unnest(generate_series(MIN(hour), MAX(hour), INTERVAL 1 HOUR)) AS hour FROM requests),
hours AS (SELECT hour, CAST(COUNT(id) AS BIGINT) AS requests FROM slots LEFT JOIN requests USING (hour) GROUP BY hour),
usual AS (SELECT *, median(requests) OVER (PARTITION BY dayofweek(hour), hour(hour)) AS usual FROM hours),
spread AS (SELECT *, median(abs(requests - usual)) OVER (PARTITION BY dayofweek(hour), hour(hour)) AS spread FROM usual)
SELECT hour, requests, usual, spread FROM spread WHERE abs(requests - usual) > 5 * spread
"""


def busy_address_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Networks that send much traffic spread over many addresses, which a list of busy addresses misses."""
    return networks.busy_address_blocks(load_tables(spark, base_dir).access_log)

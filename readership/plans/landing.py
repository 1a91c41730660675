"""Landing jobs: the raw log and the dimensions as clean, committed tables.

``land_access_log`` lands the whole log once: copies dropped, a ``day``
column added, written as Parquet partitioned by day, replacing an earlier
landing in one commit.  The rows are range-partitioned on (day, id) before
copies are dropped, which does three things with one shuffle: copies of a
request meet in one task (they share day and id), each task writes the files
of one or two days only, and a day that holds a third of the log is spread
over a third of the tasks instead of landing in one.

``land_new_requests`` appends the requests whose id exceeds the highest id
already landed; the high-water mark is stored with each commit, so a run
stopped at any point is simply run again.

``land_articles`` and ``land_authors`` split a dimension into accepted rows
and quarantined rows with the first rule each breaks.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readership import schemas
from readership.functions import local_day
from readership.operators import quality as q
from readership.operators.requests import drop_copies
from readership.sources.files import Tables, load_tables
from readership.sources.snapshots import SnapshotTable
from readership.sources.workspace import new_scratch_dir

# The load time stamped on rows that arrive without a time.
DEFAULT_LOAD_TIME = datetime(2024, 6, 1, tzinfo=timezone.utc)


def landed_requests(log: DataFrame, tz: str = "UTC", num_partitions: int | None = None) -> DataFrame:
    """One row per request id with its stored columns and ``day``, laid out for a day-partitioned write.

    After the range shuffle each task sorts its rows by (day, id), drops
    copies as adjacent equal keys (a streaming sort-based aggregation that
    holds one row at a time, where a hash aggregation would hold every
    stored column of every request), and hands the writer rows already in
    day order.
    """
    n = num_partitions or int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dated = log.select(*schemas.LOG_COLUMNS, local_day("time", tz).alias("day"))
    return dated.repartitionByRange(n, "day", "id").dropDuplicates(["day", "id"])


def unlanded_requests(batch: DataFrame, landed: DataFrame, tz: str = "UTC") -> DataFrame:
    """As ``landed_requests``, without the requests that ``landed`` has already.

    Copies share day and id, so only the landed ids of the batch's days and id
    range are looked at.  They travel through the same shuffle as the requests.
    """
    dated = batch.select(*schemas.LOG_COLUMNS, local_day("time", tz).alias("day"))
    span = dated.agg(F.min("id").alias("low"), F.max("id").alias("high"), F.collect_set("day").alias("days")).first()
    known = landed.where(F.col("id").between(span["low"], span["high"]) & (F.col("day").isin(span["days"]) | F.col("day").isNull()))
    both = dated.withColumn("is_landed", F.lit(False)).unionByName(
        known.select("id", "day", F.lit(True).alias("is_landed")), allowMissingColumns=True
    )
    stored = [column for column in schemas.LOG_COLUMNS if column != "id"]
    n = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    requests = both.repartitionByRange(n, "day", "id").groupBy("day", "id").agg(
        F.max("is_landed").alias("is_landed"), *(F.first(column).alias(column) for column in stored)
    )
    return requests.where("NOT is_landed").drop("is_landed")


def landed_log_table(spark: SparkSession, table_path: str) -> SnapshotTable:
    return SnapshotTable(spark, table_path, schemas.LANDED_LOG, partition_by=("day",))


def land_log(spark: SparkSession, log: DataFrame, table_path: str, tz: str = "UTC") -> DataFrame:
    """Replace the landed table at ``table_path`` with ``log``'s distinct requests; return the table."""
    table = landed_log_table(spark, table_path)
    table.replace(landed_requests(log, tz), id_column="id")
    return table.read()


def land_new_requests(spark: SparkSession, incoming: DataFrame, table_path: str, tz: str = "UTC") -> dict:
    """Append the requests of ``incoming`` whose id exceeds the landed high-water mark.

    Returns the commit entry (its ``high_water`` is the new mark).  Copies of
    requests already landed have ids at or below the mark and are skipped;
    copies within the run are dropped with the rest.  Of two runs that overlap
    only one commits; the other raises CommitConflict and can be run again.
    """
    table = landed_log_table(spark, table_path)
    seen = table.commits()
    mark = table.high_water(seen)
    fresh = incoming if mark is None else incoming.where(F.col("id") > F.lit(mark))
    return table.append(landed_requests(fresh, tz), id_column="id", seen=seen)


def read_landed_log(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed content of a landed log table."""
    return landed_log_table(spark, table_path).read()


def land_access_log(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Land the log of ``base_dir`` (into a fresh workspace folder unless a path is given)."""
    target = table_path or new_scratch_dir(spark, "landed-access-log")
    return land_log(spark, load_tables(spark, base_dir).access_log, target)


def land_from_database(
    spark: SparkSession,
    database: str,
    host: str,
    port,
    user: str,
    table_path: str,
    table: str = "log",
    num_partitions: int | None = None,
) -> DataFrame:
    """Land the operational database's request log (read in parallel id ranges) as the landed table.

    The id ranges are separate queries with no shared snapshot, so a live
    table is landed once and analysed from Parquet rather than re-read.
    """
    from readership.sources.jdbc import read_jdbc_log

    log = read_jdbc_log(spark, database, host, port, user, table, num_partitions)
    return land_log(spark, log, table_path)


def land_tables(spark: SparkSession, source: Tables, folder: str) -> Tables:
    """Replace the copy of all three tables under ``folder``: every request once, every other row as stored."""
    copy = [land_log(spark, source.access_log, f"{folder}/access_log")]
    for name, rows, schema in (
        ("articles", source.articles, schemas.ARTICLES),
        ("authors", source.authors, schemas.AUTHORS),
    ):
        table = SnapshotTable(spark, f"{folder}/{name}", schema)
        table.replace(rows)
        copy.append(table.read())
    return Tables(*copy)


def fill_log_time(spark: SparkSession, base_dir: str, load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Distinct requests with the load time where the time is missing."""
    log = load_tables(spark, base_dir).access_log
    return q.fill_time(drop_copies(log), load_time).select(*schemas.LOG_COLUMNS)


def fill_article_time(spark: SparkSession, base_dir: str, load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Every articles row, with the load time where the publication time is missing."""
    return q.fill_time(load_tables(spark, base_dir).articles, load_time).select(*schemas.ARTICLE_COLUMNS)


def land_articles(
    spark: SparkSession, base_dir: str, table_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Land accepted articles and quarantine the others.

    Returns every row with ``accepted`` and the first broken rule as ``reason``.
    """
    t = load_tables(spark, base_dir)
    return write_checked(spark, q.checked_articles(t.articles, t.authors), schemas.ARTICLE_COLUMNS, table_path, quarantine_path)


def land_authors(
    spark: SparkSession, base_dir: str, table_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Land accepted authors and quarantine the others; returns the same columns as for articles."""
    checked = q.checked_authors(load_tables(spark, base_dir).authors)
    return write_checked(spark, checked, schemas.AUTHOR_COLUMNS, table_path, quarantine_path)


def write_checked(
    spark: SparkSession, checked: DataFrame, columns: list[str], table_path: str | None, quarantine_path: str | None
) -> DataFrame:
    """Commit accepted rows (``columns`` only) as the table and rejected rows with ``reason`` as its quarantine.

    The checks run once, into a fresh workspace folder, which also holds the
    tables ``accepted`` and ``rejected`` where no path is given.  The quarantine
    is committed first, so a new table never stands beside an old quarantine.
    """
    folder = new_scratch_dir(spark, "checked")
    checked.write.parquet(f"{folder}/rows")
    checked = spark.read.schema(checked.schema).parquet(f"{folder}/rows")
    accepted = checked.where("accepted").select(*columns)
    rejected = checked.where("NOT accepted").select(*columns, "reason")
    SnapshotTable(spark, quarantine_path or f"{folder}/rejected", rejected.schema).replace(rejected)
    SnapshotTable(spark, table_path or f"{folder}/accepted", accepted.schema).replace(accepted)
    return checked


LAND_ACCESS_LOG_SQL = """
SELECT DISTINCT id, path, ip, method, status, time, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day FROM access_log
"""

FILL_LOG_TIME_SQL = """
SELECT DISTINCT id, path, ip, method, status, COALESCE(time, TIMESTAMPTZ '2024-06-01 00:00:00+00') AS time
FROM access_log
"""

FILL_ARTICLE_TIME_SQL = """
SELECT id, author, title, slug, lead, body, COALESCE(time, TIMESTAMPTZ '2024-06-01 00:00:00+00') AS time
FROM articles
"""

LAND_ARTICLES_SQL = """
WITH tagged AS (
    SELECT a.*,
           CASE
               WHEN a.id IS NULL OR a.author IS NULL OR a.title IS NULL OR a.slug IS NULL THEN 'null_key'
               WHEN (SELECT COUNT(*) FROM articles b WHERE b.id = a.id) > 1 THEN 'duplicate_id'
               WHEN (SELECT COUNT(*) FROM articles b WHERE b.slug = a.slug) > 1 THEN 'duplicate_slug'
               WHEN NOT EXISTS (SELECT 1 FROM authors au WHERE au.id = a.author) THEN 'orphan_author'
           END AS reason
    FROM articles a
)
SELECT id, author, title, slug, lead, body, time, reason IS NULL AS accepted, reason FROM tagged
"""

LAND_AUTHORS_SQL = """
WITH tagged AS (
    SELECT au.*,
           CASE
               WHEN au.id IS NULL OR au.name IS NULL THEN 'null_key'
               WHEN (SELECT COUNT(*) FROM authors b WHERE b.id = au.id) > 1 THEN 'duplicate_id'
           END AS reason
    FROM authors au
)
SELECT id, name, bio, reason IS NULL AS accepted, reason FROM tagged
"""

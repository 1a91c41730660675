"""Requests as distinct rows, and the projections every analysis starts from.

The log may hold several copies of a request: rows that share an id are
identical and count once.  Removing copies needs a shuffle keyed by ``id``,
the one large shuffle of most queries, so each query first filters and
projects the log down to the few columns it needs (which Spark pushes into
the Parquet scan) and only then drops the copies.  Filtering before removing
copies is safe because copies agree on every column.

Copies are dropped by ``drop_copies``: a shuffle on ``id`` alone, then
``distinct()`` over the projected columns inside each partition.  On
identical copies this equals ``dropDuplicates(["id"])``, but it plans as a
hash aggregation (keeping the "first" of string columns forces a sort-based
aggregation), and because the rows are already clustered by id the
aggregation runs only after the shuffle: no task builds a pre-shuffle hash
table over keys that are nearly all unique, which would cost memory and CPU
to remove the few copies that happen to share a task.

What a task holds grows with its share of the log.  ``deal`` therefore cuts a
large log into more partitions instead of larger ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readership.functions import is_error, is_view, local_day, slug_of


#: Partitions after a shuffle for each part in which a table is read.
PARTITIONS_PER_PART = 4


def deal(rows: DataFrame, source: DataFrame, *keys: str) -> DataFrame:
    """``rows`` brought together by ``keys``, in more partitions where ``source``, the scan they come from, is large."""
    partitions = PARTITIONS_PER_PART * source.rdd.getNumPartitions()
    if partitions <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(*keys)
    return rows.repartition(partitions, *keys)


def drop_copies(rows: DataFrame) -> DataFrame:
    """One row per request: rows meet by id in one shuffle and identical copies collapse."""
    return deal(rows, rows, "id").distinct()


def distinct_requests(log: DataFrame, *columns: str) -> DataFrame:
    """One row per request id, keeping ``columns`` (all of them when none are given)."""
    projected = log.select("id", *columns) if columns else log
    return drop_copies(projected)


def view_requests(log: DataFrame, *extra: str) -> DataFrame:
    """Distinct views with their requested slug, plus ``extra`` columns of the log."""
    views = log.where(is_view()).select("id", slug_of().alias("slug"), *extra)
    return drop_copies(views)


def dated_view_requests(log: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct views with slug and calendar day; views without a time are left out."""
    views = log.where(is_view() & F.col("time").isNotNull()).select(
        "id", slug_of().alias("slug"), local_day("time", tz).alias("day")
    )
    return drop_copies(views)


def status_requests(log: DataFrame, tz: str = "UTC", *extra: str) -> DataFrame:
    """Distinct requests that have both a time and a status, with day and error flag.

    Requests without a status add to no count, and requests without a time
    have no day, so both are dropped before the shuffle.
    """
    rows = log.where(F.col("time").isNotNull() & F.col("status").isNotNull()).select(
        "id", local_day("time", tz).alias("day"), is_error().alias("is_error"), *extra
    )
    return drop_copies(rows)

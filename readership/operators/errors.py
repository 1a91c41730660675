"""Daily request totals, error counts and error-rate alerts.

Per calendar day, ``total`` counts distinct requests with a status and
``errors`` those whose status is anything but exactly '200 OK'.  Both counts
come from one aggregation after copies are dropped; a day is a hot key by
nature (every request of the day shares it), so the aggregation is
partial-then-final: each task reduces its rows to one row per day before
the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readership.functions import above_error_rate, clock_slot, compat_day_label, error_bp, is_error, local_day
from readership.operators.ranking import rank_small
from readership.operators.requests import drop_copies, status_requests


def daily_counts(requests: DataFrame) -> DataFrame:
    """``day, total, errors`` from distinct requests that carry ``day`` and ``is_error``."""
    return requests.groupBy("day").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_error")).alias("errors"),
    )


def daily_request_summary(log: DataFrame, tz: str = "UTC") -> DataFrame:
    """``day, total, errors, error_bp`` for every day with a counted request."""
    daily = daily_counts(status_requests(log, tz))
    return daily.select("day", "total", "errors", error_bp().alias("error_bp"))


def high_error_days(log: DataFrame, threshold_pct=1, tz: str = "UTC") -> DataFrame:
    """``rank, day, total, errors, error_bp`` for days above the error threshold, in day order."""
    return high_error_days_from(daily_counts(status_requests(log, tz)), threshold_pct)


def high_error_days_from(daily: DataFrame, threshold_pct=1) -> DataFrame:
    """Rank the days of a ``day, total, errors`` table that pass the threshold."""
    kept = daily.where(F.col("day").isNotNull() & (F.col("total") > 0) & above_error_rate(threshold_pct=threshold_pct))
    ranked = rank_small(kept.withColumn("error_bp", error_bp()), [F.col("day").asc()])
    return ranked.select("rank", "day", "total", "errors", "error_bp")


def high_error_days_compat(log: DataFrame, threshold_pct=1, tz: str = "UTC") -> DataFrame:
    """High-error days in the legacy report's form.

    Requests without a time form a NULL day; rows are ordered by the text
    label 'Mon,DD YYYY', so August sorts before July, and the NULL day last.
    """
    rows = log.where(F.col("status").isNotNull()).select(
        "id", local_day("time", tz).alias("day"), is_error().alias("is_error")
    )
    return high_error_days_compat_from(daily_counts(drop_copies(rows)), threshold_pct)


def high_error_days_compat_from(daily: DataFrame, threshold_pct=1) -> DataFrame:
    """The compat ranking from a ``day, total, errors`` table that may hold a NULL day."""
    kept = daily.where((F.col("total") > 0) & above_error_rate(threshold_pct=threshold_pct)).select(
        "day", compat_day_label().alias("label"), "total", "errors", error_bp().alias("error_bp")
    )
    ranked = rank_small(kept, [F.col("label").asc_nulls_last(), F.col("day").asc_nulls_last()])
    return ranked.select("rank", "day", "label", "total", "errors", "error_bp")


def daily_status_counts(log: DataFrame, tz: str = "UTC") -> DataFrame:
    """``day, status, requests`` per day and exact status text."""
    rows = status_requests(log, tz, "status")
    return rows.groupBy("day", "status").agg(F.count(F.lit(1)).alias("requests"))


def error_paths_on_high_error_days(log: DataFrame, threshold_pct=1, tz: str = "UTC") -> DataFrame:
    """``day, path, errors`` for each high-error day and each path that produced its errors.

    The daily totals shuffle no paths; a second scan reads the paths of
    errors only, and the high-error days (one row per day at most) select
    among them.
    """
    days = daily_counts(status_requests(log, tz)).where(above_error_rate(threshold_pct=threshold_pct))
    erring = status_requests(log.where(is_error()), tz, "path")
    return (
        erring.join(days.select("day"), "day", "left_semi").groupBy("day", "path").agg(F.count(F.lit(1)).alias("errors"))
    )


def error_incidents(log: DataFrame, threshold_pct=1) -> DataFrame:
    """``start_time, end_time, total, errors, error_bp, main_status`` for each run of bad hours.

    An hour of the UTC clock is bad when more than ``threshold_pct`` percent of
    its requests failed; bad hours that follow one another make one incident.
    ``main_status`` is the error status with most requests, the first in text
    order of equals.  Requests are counted per hour and status first, so only
    one row per bad hour is put in order.
    """
    timed = log.where(F.col("time").isNotNull() & F.col("status").isNotNull())
    requests = drop_copies(timed.select("id", clock_slot("time", 3600).alias("hour"), "status"))
    counts = requests.groupBy("hour", "status").agg(F.count(F.lit(1)).alias("requests"))
    failed = F.coalesce(F.sum(F.when(is_error(), F.col("requests"))), F.lit(0))
    hours = counts.groupBy("hour").agg(F.sum("requests").alias("total"), failed.alias("errors"))
    bad = hours.where(above_error_rate(threshold_pct=threshold_pct)).select(
        "hour", (F.col("hour") - F.row_number().over(Window.orderBy("hour"))).alias("incident")
    )
    by_status = counts.join(bad, "hour").groupBy("incident", "status").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last"), F.sum("requests").alias("requests")
    )
    most_frequent_error = F.struct(~is_error(), -F.col("requests"), "status")
    incidents = by_status.groupBy("incident").agg(
        F.timestamp_seconds(F.min("first") * 3600).alias("start_time"),
        F.timestamp_seconds((F.max("last") + 1) * 3600).alias("end_time"),
        F.sum("requests").alias("total"),
        failed.alias("errors"),
        F.min_by("status", most_frequent_error).alias("main_status"),
    )
    return incidents.select("start_time", "end_time", "total", "errors", error_bp().alias("error_bp"), "main_status")

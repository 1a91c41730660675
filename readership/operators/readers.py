"""The audience over time: distinct client addresses per period, and those who come back.

The log is first reduced to the days or weeks on which each address was seen.
An address has at most one row per day, so even the busiest is a short group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readership.functions import local_day

#: Lengths in days of the periods that ``rolling_readers`` counts.
PERIODS = (1, 7, 28)


def _seen(log: DataFrame) -> DataFrame:
    """``ip, day`` for each day on which an address sent a request; copies change nothing."""
    return log.where(F.col("ip").isNotNull() & F.col("time").isNotNull()).select("ip", local_day().alias("day")).distinct()


def _span(log: DataFrame) -> DataFrame:
    """One row with the log's ``first`` and ``last`` day."""
    days = log.where(F.col("time").isNotNull()).select("time")
    return days.agg(local_day(F.min("time")).alias("first"), local_day(F.max("time")).alias("last")).where("first IS NOT NULL")


def rolling_readers(log: DataFrame) -> DataFrame:
    """``day, clients_1, clients_7, clients_28`` for every day from the log's first to its last.

    A day with a request makes an address count for the whole period that
    starts there, or until its next such day, which starts a period of its own.
    So each address enters and leaves a count without overlap, and a running
    sum of those changes over the days gives exact distinct counts without
    going through the log once per period.
    """
    following = F.lead("day").over(Window.partitionBy("ip").orderBy("day"))
    seen = _seen(log).withColumn("following", following)

    def change(day, period: int | None):
        changes = [F.lit(1 if period is None else -int(p == period)).alias(f"clients_{p}") for p in PERIODS]
        return F.struct(day.alias("day"), *changes)

    leaves = [change(F.least(F.date_add("day", period), "following"), period) for period in PERIODS]
    changes = seen.select(F.inline(F.array(change(F.col("day"), None), *leaves)))
    daily = changes.groupBy("day").agg(*[F.sum(f"clients_{p}").alias(f"clients_{p}") for p in PERIODS])
    days = _span(log).select(F.explode(F.sequence("first", "last")).alias("day"))
    until_now = Window.orderBy("day")
    counts = [F.coalesce(F.sum(f"clients_{p}").over(until_now), F.lit(0)).alias(f"clients_{p}") for p in PERIODS]
    return days.join(daily, "day", "left").select("day", *counts)


def reader_retention(log: DataFrame) -> DataFrame:
    """``first_week, weeks_later, cohort, clients``: how many of a week's new addresses return in each later week.

    Weeks start on Monday.  Every week with new addresses has a row for each
    week up to the log's last, also where nobody returned.
    """
    weeks = _seen(log).select("ip", F.trunc("day", "week").alias("week")).distinct()
    since = weeks.withColumn("first_week", F.min("week").over(Window.partitionBy("ip")))
    later = F.floor(F.date_diff("week", "first_week") / 7)
    counts = since.groupBy("first_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("clients"))
    last_week = _span(log).select(F.trunc("last", "week")).scalar()
    cohorts = counts.where("weeks_later = 0").select("first_week", F.col("clients").alias("cohort"))
    up_to_last = F.sequence(F.lit(0).cast("long"), F.floor(F.date_diff(last_week, "first_week") / 7))
    rows = cohorts.select("first_week", F.explode(up_to_last).alias("weeks_later"), "cohort")
    filled = rows.join(counts, ["first_week", "weeks_later"], "left")
    return filled.select("first_week", "weeks_later", "cohort", F.coalesce("clients", F.lit(0)).alias("clients"))

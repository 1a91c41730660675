"""Traffic shape: who sends the requests and when.

All results count distinct requests and are keyed by small domains (client
addresses, hours of the day); the counts are partially aggregated in every
task before their shuffle, so a crawler that sends a large share of the log
is one row per task by the time it moves.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readership.functions import clock_slot, is_error
from readership.operators.ranking import top_k
from readership.operators.requests import drop_copies


def top_clients(log: DataFrame, k: int = 10) -> DataFrame:
    """``rank, ip, requests, share_bp``: the ``k`` client addresses sending most requests.

    ``share_bp`` is the address's share of all distinct requests in basis
    points, rounded half up.  Requests without an address are not a client.
    """
    per_address = drop_copies(log.select("id", "ip")).groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))
    total = per_address.select(F.sum("requests")).scalar()
    order = [F.col("requests").desc(), F.col("ip").asc()]
    # The NULL-address group is dropped after a top-(k+1) cut rather than
    # before the count, so the total and the ranking read one aggregation
    # (Spark reuses its shuffle) instead of dropping copies twice.
    head = per_address.orderBy(*order).limit(k + 1).where(F.col("ip").isNotNull())
    ranked = top_k(head, order, k)
    share = F.call_function("div", F.lit(20000) * F.col("requests") + total, F.lit(2) * total)
    return ranked.select("rank", "ip", "requests", share.alias("share_bp"))


def hourly_request_profile(log: DataFrame) -> DataFrame:
    """``hour, requests, errors``: distinct requests with a time and a status per UTC hour of day."""
    rows = log.where(F.col("time").isNotNull() & F.col("status").isNotNull()).select(
        "id",
        F.pmod(F.call_function("div", F.unix_seconds("time"), F.lit(3600)), F.lit(24)).cast("int").alias("hour"),
        is_error().alias("is_error"),
    )
    return drop_copies(rows).groupBy("hour").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("is_error")).alias("errors")
    )


def unusual_hours(log: DataFrame, factor: float = 5) -> DataFrame:
    """``hour, requests, usual, spread``: hours far from what is usual for their weekday and hour of day.

    ``usual`` is the median over all such hours, ``spread`` the median
    distance from it; medians are hardly moved by the very hours sought.  An hour
    is unusual when it lies more than ``factor`` spreads away.  Hours without
    requests count as well, so silence stands out too.
    """
    timed = log.where(F.col("time").isNotNull())
    counts = drop_copies(timed.select("id", clock_slot("time", 3600).alias("slot"))).groupBy("slot").agg(F.count(F.lit(1)).alias("found"))
    span = timed.agg(clock_slot(F.min("time"), 3600).alias("first"), clock_slot(F.max("time"), 3600).alias("last"))
    hours = span.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("slot"))
    week_hour = F.pmod("slot", F.lit(7 * 24))
    hours = hours.join(counts, "slot", "left").select("slot", week_hour.alias("peers"), F.coalesce("found", F.lit(0)).alias("requests"))
    usual = hours.groupBy("peers").agg(F.median("requests").alias("usual"))
    distant = hours.join(usual, "peers").withColumn("distance", F.abs(F.col("requests") - F.col("usual")))
    spread = distant.groupBy("peers").agg(F.median("distance").alias("spread"))
    unusual = distant.join(spread, "peers").where(F.col("distance") > F.lit(factor) * F.col("spread"))
    return unusual.select(F.timestamp_seconds(F.col("slot") * 3600).alias("hour"), "requests", "usual", "spread")

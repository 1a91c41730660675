"""Visits: what each client address reads in one sitting, and in which order.

Two neighbouring requests of an address belong to one visit when at most 30
minutes lie between them.  Requests in the same half hour of the clock always
do, so each address's half hours are summed up first, in every task before
the shuffle.  Only those sums, at most 48 a day for an address, are put in order
per address: a crawler that sends a third of all requests costs no more than a
reader who stays all day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from readership.functions import clock_slot, int_div, is_error, is_view, slug_of
from readership.operators.errors import error_incidents
from readership.operators.requests import deal, drop_copies

#: The longest pause within a visit, in seconds; also the length of a slot.
PAUSE = 1800


def _by_address() -> WindowSpec:
    return Window.partitionBy("ip").orderBy("slot")


def _soon_after(earlier: Column, later: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier) <= PAUSE * 1_000_000


def with_visit(slots: DataFrame, log: DataFrame) -> DataFrame:
    """The half hours of each address with the number of their ``visit``.

    ``slots`` has ip, slot and the times of the slot's ``first`` and ``last`` request
    in the ``log``.
    """
    slots = deal(slots, log, "ip")
    goes_on = F.coalesce(_soon_after(F.lag("last").over(_by_address()), F.col("first")), F.lit(False))
    return slots.withColumn("visit", F.sum((~goes_on).cast("int")).over(_by_address()))


def reader_visits(log: DataFrame, articles: DataFrame) -> DataFrame:
    """``ip, visit_start, visit_end, entry_path, requests, article_views`` for every visit.

    Requests without an address or a time are left out.  A view counts as an
    article view if some article has its slug, however many do.
    """
    timed = log.where(F.col("ip").isNotNull() & F.col("time").isNotNull())
    requests = drop_copies(timed.select("id", "ip", "time", "path", F.coalesce(is_view(), F.lit(False)).alias("is_view")))
    known = articles.select("slug").distinct().withColumn("is_article", F.lit(True))
    marked = requests.withColumn("slug", slug_of()).join(known, "slug", "left")
    slots = marked.groupBy("ip", clock_slot("time", PAUSE).alias("slot")).agg(
        F.min("time").alias("first"),
        F.max("time").alias("last"),
        F.min_by("path", F.struct("time", "id")).alias("path"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("is_view") & F.col("is_article")).alias("article_views"),
    )
    visits = with_visit(slots, log).groupBy("ip", "visit").agg(
        F.min("first").alias("visit_start"),
        F.max("last").alias("visit_end"),
        F.min_by("path", "slot").alias("entry_path"),
        F.sum("requests").alias("requests"),
        F.sum("article_views").alias("article_views"),
    )
    return visits.drop("visit")


def next_article_reads(log: DataFrame, articles: DataFrame) -> DataFrame:
    """``slug, next_slug, moves, clients``: which article readers open after which.

    A move leads from one article view of an address to its next one, if the
    slugs differ and the pause is no longer than within a visit.  Moves inside
    a slot are found slot by slot; those between slots need only each slot's
    first and last view.
    """
    timed = log.where(is_view() & F.col("ip").isNotNull() & F.col("time").isNotNull())
    views = drop_copies(timed.select("id", "ip", "time", slug_of().alias("slug")))
    reads = views.join(articles.select("slug"), "slug", "left_semi").select(
        "ip", clock_slot("time", PAUSE).alias("slot"), F.struct("time", "id", "slug").alias("read")
    )
    in_slot = Window.partitionBy("ip", "slot").orderBy("read.time", "read.id")
    inside = reads.select("ip", F.lag("read").over(in_slot).alias("before"), F.col("read").alias("after"))
    edges = reads.groupBy("ip", "slot").agg(F.min("read").alias("first"), F.max("read").alias("last"))
    between = edges.select("ip", F.lag("last").over(_by_address()).alias("before"), F.col("first").alias("after"))
    neighbours = inside.union(between).where(_soon_after(F.col("before.time"), F.col("after.time")))
    moves = neighbours.select("ip", F.col("before.slug").alias("slug"), F.col("after.slug").alias("next_slug"))
    per_client = moves.where("slug <> next_slug").groupBy("slug", "next_slug", "ip").agg(F.count(F.lit(1)).alias("moves"))
    return per_client.groupBy("slug", "next_slug").agg(
        F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("clients")
    )


def visits_hit_by_incidents(log: DataFrame, threshold_pct=1) -> DataFrame:
    """``ip, visit_start, incident_start, requests, errors, ended_on_error`` per visit and incident that hit it.

    Incidents consist of whole clock hours and a slot lies in one of them, so
    whole slots fall into an incident or outside; only their sums are joined.
    """
    timed = log.where(F.col("ip").isNotNull() & F.col("time").isNotNull())
    requests = drop_copies(timed.select("id", "ip", "time", F.coalesce(is_error(), F.lit(False)).alias("is_error")))
    slots = requests.groupBy("ip", clock_slot("time", PAUSE).alias("slot")).agg(
        F.min("time").alias("first"),
        F.max("time").alias("last"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if("is_error").alias("errors"),
        F.max_by("is_error", F.struct("time", "id")).alias("ends_on_error"),
    )
    visit = Window.partitionBy("ip", "visit")
    visits = with_visit(slots, log).select(
        "*", F.min("first").over(visit).alias("visit_start"), (F.max("slot").over(visit) == F.col("slot")).alias("is_last")
    )
    hours = F.sequence(clock_slot("start_time", 3600), clock_slot("end_time", 3600) - 1)
    hours = error_incidents(log, threshold_pct).select(F.col("start_time").alias("incident_start"), F.explode(hours).alias("hour"))
    hit = visits.withColumn("hour", int_div(F.col("slot") * PAUSE, F.lit(3600))).join(hours, "hour")
    return hit.groupBy("ip", "visit_start", "incident_start").agg(
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
        F.bool_or(F.col("is_last") & F.col("ends_on_error")).alias("ended_on_error"),
    )


def article_ends_of_visits(log: DataFrame, articles: DataFrame) -> DataFrame:
    """``slug, entries, exits``: the visits whose first or last request is a view of an article with that slug.

    Requests carry the smallest id of the slug's articles through the shuffles, not its text.
    """
    known = articles.groupBy("slug").agg(F.min("id").alias("article"))
    timed = log.where(F.col("ip").isNotNull() & F.col("time").isNotNull())
    named = timed.select("id", "ip", "time", F.when(is_view(), slug_of()).alias("slug")).join(known, "slug", "left")
    requests = deal(named.select("id", "ip", "time", "article"), log, "id").distinct()
    # The article may be null and still be the first, so it is taken along in a struct.
    read = F.struct("time", "id", "article")
    slots = requests.groupBy("ip", clock_slot("time", PAUSE).alias("slot")).agg(F.min(read).alias("from"), F.max(read).alias("to"))
    slots = slots.select("*", F.col("from.time").alias("first"), F.col("to.time").alias("last"))
    visits = with_visit(slots, log).groupBy("ip", "visit").agg(F.min("from").alias("from"), F.max("to").alias("to"))
    ends = visits.select(F.inline(F.array(
        F.struct(F.col("from.article").alias("article"), F.lit(1).alias("entry"), F.lit(0).alias("exit")),
        F.struct(F.col("to.article").alias("article"), F.lit(0).alias("entry"), F.lit(1).alias("exit")),
    )))
    counts = ends.where("article IS NOT NULL").groupBy("article").agg(F.sum("entry").alias("entries"), F.sum("exit").alias("exits"))
    return counts.join(known, "article").select("slug", "entries", "exits")

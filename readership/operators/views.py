"""Article and author readership: views per slug, title, article and author.

A view is a distinct request off the home page whose status is not
'404 NOT FOUND'.  Its slug is the path without its first nine characters and
matches every article with exactly that slug; a view adds one to each
matching article.

Plan shape.  Every ranking counts views per requested slug first
(``views_by_slug``) and joins that small table to the dimensions, instead of
joining raw requests.  Counting first (eager aggregation) means the log is
shuffled once, on ``id`` to drop copies, with a map-side partial count per
slug after that; a hot article that takes a large share of the log becomes a
single row before any join, so no join key is skewed.  The joins that follow
are between tables the size of the dimensions; Spark picks broadcast or
sort-merge from their measured sizes (AQE re-plans at run time), so nothing
is broadcast on trust.
"""

from datetime import date, datetime, timedelta
from datetime import time as dtime
from decimal import Decimal
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readership.functions import is_view, local_day, slug_of
from readership.operators.ranking import rank_all, top_k
from readership.operators.requests import dated_view_requests, drop_copies, view_requests


def views_by_slug(log: DataFrame) -> DataFrame:
    """``slug, views``: distinct views per requested slug, slugs no article has included."""
    return view_requests(log).groupBy("slug").agg(F.count(F.lit(1)).alias("views"))


def viewed_slugs(log: DataFrame) -> DataFrame:
    """The slugs with any view; copies of a request can't change them, so none need dropping."""
    return log.where(is_view()).select(slug_of().alias("slug")).distinct()


def _article_keys(articles: DataFrame, *columns: str) -> DataFrame:
    return articles.select("slug", *columns)


def views_per_article(slug_views: DataFrame, articles: DataFrame) -> DataFrame:
    """``article_id, slug, title, views`` for every article with a matching view."""
    joined = slug_views.join(_article_keys(articles, F.col("id").alias("article_id"), "title"), "slug")
    return joined.select("article_id", "slug", "title", "views")


def article_view_counts(slug_views: DataFrame, articles: DataFrame) -> DataFrame:
    """``title, views``: views summed over the articles of each non-NULL title."""
    joined = slug_views.join(_article_keys(articles, "title").where(F.col("title").isNotNull()), "slug")
    return joined.groupBy("title").agg(F.sum("views").cast("long").alias("views"))


def _by_views_then(key: str) -> list[Column]:
    return [F.col("views").desc(), F.col(key).asc()]


def top_articles(slug_views: DataFrame, articles: DataFrame, k: int = 3) -> DataFrame:
    """``rank, title, views`` for the ``k`` most viewed titles; ties by title."""
    ranked = top_k(article_view_counts(slug_views, articles), _by_views_then("title"), k)
    return ranked.select("rank", "title", "views")


def article_view_counts_compat(slug_views: DataFrame, articles: DataFrame) -> DataFrame:
    """Title counts grouped as in the legacy report, with its NULL-title group.

    Views that match no article, or match an article without a title, form
    one NULL group whose count is 0 (only non-NULL titles are counted).
    """
    joined = slug_views.join(_article_keys(articles, "title"), "slug", "left")
    return joined.groupBy("title").agg(
        F.sum(F.when(F.col("title").isNotNull(), F.col("views")).otherwise(F.lit(0))).cast("long").alias("views")
    )


def top_articles_compat(slug_views: DataFrame, articles: DataFrame, k: int = 3) -> DataFrame:
    order = [F.col("views").desc(), F.col("title").asc_nulls_last()]
    ranked = top_k(article_view_counts_compat(slug_views, articles), order, k)
    return ranked.select("rank", "title", "views")


def authored_articles(articles: DataFrame, authors: DataFrame, how: str = "inner") -> DataFrame:
    """``slug, author_id, author_name`` per article, joined to its author by id."""
    keyed = articles.select("slug", F.col("author").alias("author_id"))
    names = authors.select(F.col("id").alias("author_id"), F.col("name").alias("author_name"))
    return keyed.join(names, "author_id", how).select("slug", "author_id", "author_name")


def author_views_by_id(slug_views: DataFrame, articles: DataFrame, authors: DataFrame) -> DataFrame:
    """``author_id, author_name, views`` per authors row, namesakes kept apart."""
    joined = slug_views.join(authored_articles(articles, authors), "slug")
    return joined.groupBy("author_id", "author_name").agg(F.sum("views").cast("long").alias("views"))


def author_view_counts(slug_views: DataFrame, articles: DataFrame, authors: DataFrame) -> DataFrame:
    """``author_name, views``: views credited to author names, namesakes merged."""
    joined = slug_views.join(authored_articles(articles, authors), "slug")
    return joined.groupBy("author_name").agg(F.sum("views").cast("long").alias("views"))


def top_authors(slug_views: DataFrame, articles: DataFrame, authors: DataFrame) -> DataFrame:
    """``rank, author_name, views`` for every name with views; ties by name."""
    ranked = rank_all(author_view_counts(slug_views, articles, authors), _by_views_then("author_name"))
    return ranked.select("rank", "author_name", "views")


def author_view_counts_compat(slug_views: DataFrame, articles: DataFrame, authors: DataFrame) -> DataFrame:
    """Name counts with the legacy NULL-name group (unmatched views, unknown authors)."""
    joined = slug_views.join(authored_articles(articles, authors, "left"), "slug", "left")
    return joined.groupBy("author_name").agg(
        F.sum(F.when(F.col("author_name").isNotNull(), F.col("views")).otherwise(F.lit(0)))
        .cast("long")
        .alias("views")
    )


def top_authors_compat(slug_views: DataFrame, articles: DataFrame, authors: DataFrame) -> DataFrame:
    order = [F.col("views").desc(), F.col("author_name").asc_nulls_last()]
    ranked = rank_all(author_view_counts_compat(slug_views, articles, authors), order)
    return ranked.select("rank", "author_name", "views")


def unmatched_view_paths(log: DataFrame, articles: DataFrame) -> DataFrame:
    """``path, views`` for views whose slug matches no article, per path as stored."""
    views = drop_copies(log.where(is_view()).select("id", "path"))
    per_path = views.groupBy("path").agg(F.count(F.lit(1)).alias("views")).withColumn("slug", slug_of())
    return per_path.join(articles.select("slug"), "slug", "left_anti").select("path", "views")


def articles_without_views(slugs: DataFrame, articles: DataFrame) -> DataFrame:
    """``article_id, slug, title`` of articles that no view matches."""
    unread = articles.join(slugs, "slug", "left_anti")
    return unread.select(F.col("id").alias("article_id"), "slug", "title")


def authors_without_views(slugs: DataFrame, articles: DataFrame, authors: DataFrame) -> DataFrame:
    """``author_id, author_name`` of authors none of whose articles has a view."""
    read_authors = articles.join(slugs, "slug", "left_semi").select(F.col("author").alias("id"))
    unread = authors.join(read_authors, "id", "left_anti")
    return unread.select(F.col("id").alias("author_id"), F.col("name").alias("author_name"))


def view_match_summary(slug_views: DataFrame, articles: DataFrame) -> DataFrame:
    """One row: candidate, matched and unmatched views, and (view, article) pairs."""
    per_slug = articles.groupBy("slug").agg(F.count(F.lit(1)).alias("articles"))
    joined = slug_views.join(per_slug, "slug", "left")
    matched = F.col("articles").isNotNull()
    return joined.agg(
        F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("candidate_views"),
        F.coalesce(F.sum(F.when(matched, F.col("views"))), F.lit(0)).cast("long").alias("matched_views"),
        F.coalesce(F.sum(F.when(~matched, F.col("views"))), F.lit(0)).cast("long").alias("unmatched_views"),
        F.coalesce(F.sum(F.col("views") * F.col("articles")), F.lit(0)).cast("long").alias("pairs"),
    )


def daily_views_by_slug(log: DataFrame, tz: str = "UTC") -> DataFrame:
    """``day, slug, views``: distinct dated views per day and requested slug."""
    return dated_view_requests(log, tz).groupBy("day", "slug").agg(F.count(F.lit(1)).alias("views"))


def daily_views_by_article(daily_slug_views: DataFrame, articles: DataFrame) -> DataFrame:
    """``day, article_id, views`` per day and articles row with a matching view that day."""
    joined = daily_slug_views.join(_article_keys(articles, F.col("id").alias("article_id")), "slug")
    return joined.select("day", "article_id", "views")


def daily_top_articles(daily_slug_views: DataFrame, articles: DataFrame, k: int = 3) -> DataFrame:
    """``day, rank, title, views``: the ``k`` most viewed titles of each day.

    The per-day rank is a window partitioned by day over per-title totals;
    Spark applies the ``rank <= k`` limit inside each partition before the
    window's shuffle (a window group limit), so only k rows per day and
    partition move.
    """
    titled = _article_keys(articles, "title").where(F.col("title").isNotNull())
    per_title = (
        daily_slug_views.join(titled, "slug")
        .groupBy("day", "title")
        .agg(F.sum("views").cast("long").alias("views"))
    )
    by_day = Window.partitionBy("day").orderBy(F.col("views").desc(), F.col("title").asc())
    ranked = per_title.withColumn("rank", F.row_number().over(by_day).cast("long")).where(F.col("rank") <= k)
    return ranked.select("day", "rank", "title", "views")


def views_by_slug_in_period(log: DataFrame, start_day, end_day, tz: str = "UTC") -> DataFrame:
    """``slug, views`` over views whose day (in ``tz``) lies in [start_day, end_day].

    The day range becomes a half-open range of instants on ``time``, which
    Spark pushes into the Parquet scan: row groups outside it are skipped,
    and a day-partitioned table is pruned to the chosen days.
    """
    start, stop = day_range_instants(start_day, end_day, tz)
    in_range = (F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(stop))
    if "day" in log.columns and tz.upper() == "UTC":
        # A landed log carries its UTC day as the partition column: the same
        # range on it lets Spark list and read only those day folders.
        in_range = in_range & F.col("day").between(F.lit(start.date()), F.lit(date.fromisoformat(str(end_day))))
    return view_requests(log.where(in_range)).groupBy("slug").agg(F.count(F.lit(1)).alias("views"))


def day_range_instants(start_day, end_day, tz: str = "UTC") -> tuple[datetime, datetime]:
    """First instant of ``start_day`` and first instant after ``end_day``, in ``tz``."""
    zone = ZoneInfo(tz)
    first = date.fromisoformat(str(start_day))
    after = date.fromisoformat(str(end_day)) + timedelta(days=1)
    return (
        datetime.combine(first, dtime(0), tzinfo=zone),
        datetime.combine(after, dtime(0), tzinfo=zone),
    )


def top_titles_per_author(slug_views: DataFrame, articles: DataFrame, authors: DataFrame, k: int = 3) -> DataFrame:
    """``author_name, rank, title, views``: each author name's ``k`` most viewed titles.

    Views are credited as in the author ranking (present authors, exact
    names, namesakes merged) and summed per (name, title).  The rank is a
    window partitioned by name; Spark keeps only the first ``k`` rows per
    name in every task before the window's shuffle, so an author who wrote
    most articles still sends only ``k`` rows per task.
    """
    titled = articles.select("slug", "title", "author").where(F.col("title").isNotNull())
    names = authors.select(F.col("id").alias("author"), F.col("name").alias("author_name"))
    per_title = (
        slug_views.join(titled, "slug")
        .join(names, "author")
        .groupBy("author_name", "title")
        .agg(F.sum("views").cast("long").alias("views"))
    )
    by_name = Window.partitionBy("author_name").orderBy(F.col("views").desc(), F.col("title").asc())
    ranked = per_title.withColumn("rank", F.row_number().over(by_name).cast("long")).where(F.col("rank") <= k)
    return ranked.select("author_name", "rank", "title", "views")


def daily_views_by_method(log: DataFrame, tz: str = "UTC") -> DataFrame:
    """``day, method, views``: distinct dated views per day and exact method text (NULL kept)."""
    views = log.where(is_view() & F.col("time").isNotNull()).select("id", local_day("time", tz).alias("day"), "method")
    return (
        drop_copies(views)
        .groupBy("day", "method")
        .agg(F.count(F.lit(1)).alias("views"))
    )


def busiest_addresses(log: DataFrame, share_pct=1) -> DataFrame:
    """``ip`` of the addresses that send more than ``share_pct`` percent of all requests: under 100 / share_pct rows."""
    per_address = drop_copies(log.select("id", "ip")).groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))
    total = per_address.select(F.sum("requests")).scalar()
    share = F.lit(Decimal(str(share_pct)))
    return per_address.where(F.col("ip").isNotNull() & (F.col("requests") * 100 > total * share)).select("ip")


def crawler_excluded_top_articles(log: DataFrame, articles: DataFrame, share_pct=1) -> DataFrame:
    """``rank, title, views`` for every title, without the views of the busiest addresses; ties by title.

    Requests without an address stay.
    """
    readers = log.join(busiest_addresses(log, share_pct), "ip", "left_anti")
    order = _by_views_then("title")
    ranked = rank_all(article_view_counts(views_by_slug(readers), articles), order)
    return ranked.select("rank", "title", "views")

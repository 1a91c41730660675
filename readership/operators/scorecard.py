"""Every article's readership in one row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readership.functions import is_view, slug_of
from readership.operators.requests import deal, view_requests
from readership.operators.visits import article_ends_of_visits


def article_scorecard(log: DataFrame, articles: DataFrame, authors: DataFrame) -> DataFrame:
    """``article_id, title, author_name, views, clients, first_week_views, entries, exits`` for every article.

    ``first_week_views`` counts from publication until seven days later; it is
    null where the article has no time or the log doesn't cover those days.
    Views are summed per slug and address, and those near a publication per
    slug and publication time, before anything is joined to the articles.
    """
    per_client = view_requests(log, "ip").groupBy("slug", "ip").agg(F.count(F.lit(1)).alias("views"))
    per_slug = per_client.groupBy("slug").agg(F.sum("views").alias("views"), F.count("ip").alias("clients"))

    span = log.agg(F.min("time").alias("first"), F.max("time").alias("last"))
    week = F.expr("INTERVAL 7 DAYS")
    covered = (F.col("published") >= span.select("first").scalar()) & (F.col("published") + week <= span.select("last").scalar())
    published = articles.select("slug", F.col("time").alias("published")).where(covered).distinct()
    # Copies agree in slug and time, so only the views of a first week need to lose theirs.
    fresh = log.where(is_view()).select("id", slug_of().alias("slug"), "time").join(published, "slug")
    fresh = fresh.where((F.col("time") >= F.col("published")) & (F.col("time") < F.col("published") + week))
    fresh = deal(fresh.select("id", "slug", "published"), log, "id").distinct()
    first_week = fresh.groupBy("slug", "published").agg(F.count(F.lit(1)).alias("fresh_views"))
    first_week = published.join(first_week, ["slug", "published"], "left").select(
        "slug", "published", F.coalesce("fresh_views", F.lit(0)).alias("first_week_views")
    )

    named = articles.select("slug", F.col("id").alias("article_id"), "title", "author", F.col("time").alias("published"))
    names = authors.select(F.col("id").alias("author"), F.col("name").alias("author_name"))
    card = named.join(names, "author", "left").join(per_slug, "slug", "left")
    card = card.join(first_week, ["slug", "published"], "left").join(article_ends_of_visits(log, articles), "slug", "left")
    counts = [F.coalesce(column, F.lit(0)).alias(column) for column in ("entries", "exits")]
    return card.select(
        "article_id",
        "title",
        "author_name",
        F.coalesce("views", F.lit(0)).alias("views"),
        F.coalesce("clients", F.lit(0)).alias("clients"),
        "first_week_views",
        *counts,
    )

"""Views by the link that led to them: campaign tags, and links that miss an article's exact address."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readership.functions import is_view, slug_of
from readership.functions.requests import HOME_PATH
from readership.operators.requests import drop_copies


def campaign_source(path: Column) -> Column:
    """The first ``utm_source`` in the query string, which follows the first '?', as stored; '' where there is none."""
    query = F.when(F.contains(path, F.lit("?")), F.substr(path, F.instr(path, "?") + 1))
    return F.coalesce(F.regexp_extract(F.concat(F.lit("&"), query), "&utm_source=([^&]*)", 1), F.lit(""))


def campaign_article_views(log: DataFrame, articles: DataFrame) -> DataFrame:
    """``source, article_id, title, views, clients`` per campaign source and article it brought readers to.

    Counts are made per source, slug and address before anything is joined, so
    a large campaign for one article is a few rows a task by then.
    """
    tagged = log.where(is_view() & (campaign_source(F.col("path")) != ""))
    views = drop_copies(
        tagged.select(
            "id",
            "ip",
            campaign_source(F.col("path")).alias("source"),
            slug_of(F.substring_index("path", "?", 1)).alias("slug"),
        )
    )
    per_client = views.groupBy("source", "slug", "ip").agg(F.count(F.lit(1)).alias("views"))
    per_slug = per_client.groupBy("source", "slug").agg(F.sum("views").alias("views"), F.count("ip").alias("clients"))
    named = articles.select("slug", F.col("id").alias("article_id"), "title")
    return per_slug.join(named, "slug").select("source", "article_id", "title", "views", "clients")


def repaired_slug(path="path") -> Column:
    """The last part of a path before any '?' or '#', in lower case, without slashes at the end."""
    address = F.rtrim(F.regexp_extract(path, "^[^?#]*", 0), F.lit("/"))
    return F.lower(F.substring_index(address, "/", -1))


def repaired_link_views(log: DataFrame, articles: DataFrame) -> DataFrame:
    """``article_id, slug, title, exact_views, repaired_views`` for every article with either kind of view.

    A view whose slug no article has is repaired: it counts for the articles
    whose slug equals the path's last part, upper and lower case alike.
    """
    views = drop_copies(log.where(is_view()).select("id", "path"))
    per_path = views.groupBy("path").agg(F.count(F.lit(1)).alias("views")).withColumn("slug", slug_of())
    exact = per_path.groupBy("slug").agg(F.sum("views").alias("exact_views"))
    missed = per_path.join(articles.select("slug"), "slug", "left_anti").select(repaired_slug().alias("key"), "views")
    repaired = missed.where("key <> ''").groupBy("key").agg(F.sum("views").alias("repaired_views"))
    named = articles.select(F.col("id").alias("article_id"), "slug", "title", F.lower("slug").alias("key"))
    counted = named.join(exact, "slug", "left").join(repaired, "key", "left")
    return counted.where("exact_views IS NOT NULL OR repaired_views IS NOT NULL").select(
        "article_id",
        "slug",
        "title",
        F.coalesce("exact_views", F.lit(0)).alias("exact_views"),
        F.coalesce("repaired_views", F.lit(0)).alias("repaired_views"),
    )


#: Parts a slug is cut into.  One part more than ``EDITS``: so many edits leave a part as it is.
EDITS = 2
PARTS = EDITS + 1


def _part(length: Column, number: Column) -> tuple[Column, Column]:
    """Start and length of a part, numbered from 0, of a text of ``length`` characters."""
    start, end = (F.floor(length * n / PARTS).cast("int") for n in (number, number + 1))
    return start, end - start


def suggested_slug_repairs(log: DataFrame, articles: DataFrame) -> DataFrame:
    """``path, slug, edits, requests``: the nearest slug, at most ``EDITS`` edits away, of each path without an article.

    Comparing every broken path with every slug would take their product.
    Instead each slug is filed under its three parts.  Two edits leave one of
    them unchanged and move it by two places at most, so looking up the few
    pieces of a broken path that can be such a part finds every near slug.
    """
    requests = drop_copies(log.where(F.col("path").isNotNull() & (F.col("path") != HOME_PATH)).select("id", "path"))
    per_path = requests.groupBy("path").agg(F.count(F.lit(1)).alias("requests")).withColumn("text", slug_of())
    slugs = articles.select("slug").distinct().withColumn("length", F.length("slug"))
    broken = per_path.join(slugs.select(F.col("slug").alias("text")), "text", "left_anti")

    number = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    start, size = _part(F.col("length"), F.col("number"))
    filed = slugs.withColumn("number", number).select(
        "slug", "length", "number", F.substr("slug", start + 1, size).alias("part")
    )
    longest = slugs.select(F.max("length")).scalar()
    texts = broken.select("text").distinct().where(F.length("text") <= longest + EDITS)
    n = F.length("text")
    pieces = texts.withColumn("length", F.explode(F.sequence(F.greatest(n - EDITS, F.lit(0)), n + EDITS)))
    pieces = pieces.withColumn("number", number).withColumn("moved", F.explode(F.sequence(F.lit(-EDITS), F.lit(EDITS))))
    at = start + F.col("moved")
    pieces = pieces.where((at >= 0) & (at + size <= n)).select("text", "length", "number", F.substr("text", at + 1, size).alias("part"))

    pairs = pieces.join(filed, ["length", "number", "part"]).select("text", "slug").distinct()
    near = pairs.withColumn("edits", F.levenshtein("text", "slug", EDITS).cast("long")).where("edits >= 0")
    nearest = near.groupBy("text").agg(F.min(F.struct("edits", "slug")).alias("nearest"))
    return broken.join(nearest, "text").select("path", "nearest.slug", "nearest.edits", "requests")

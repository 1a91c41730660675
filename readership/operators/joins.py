"""The outer joins of requests, articles and authors, as stand-alone results.

A full outer join cannot split a skewed key on either side, and the log has
a hot article.  So each full join here is the union of a left outer join
(whose large left side AQE may split where a key is skewed, and whose small
side Spark may broadcast once its measured size allows) and an anti join
that adds the right side's unmatched rows.  The anti join reads only the
distinct join keys of the large side, aggregated before their shuffle.

Articles too many to broadcast are hashed, a share in each task, and the
requests stream past them.  Sorting both sides instead would hold a task's share
of the log, and all requests of a hot article, in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readership.functions import slug_of
from readership.operators.requests import distinct_requests


#: Articles up to which Spark may broadcast them.
FEW_ARTICLES = 50_000


def _hashed(article_side: DataFrame, articles: DataFrame) -> DataFrame:
    return article_side.hint("shuffle_hash") if articles.count() > FEW_ARTICLES else article_side


def log_articles_full_join(log: DataFrame, articles: DataFrame) -> DataFrame:
    """Every (request, article) pair on slug, plus unmatched requests and unread articles."""
    requests = distinct_requests(log, "path", "status", "time").select(
        F.col("id").alias("log_id"), "path", "status", "time", slug_of().alias("_key")
    )
    article_side = articles.select(
        F.col("slug").alias("_key"), F.col("id").alias("article_id"), "slug", "title", "author"
    )
    paired = requests.join(_hashed(article_side, articles), "_key", "left")
    requested = log.select(slug_of().alias("_key")).where(F.col("_key").isNotNull()).distinct()
    unread = article_side.join(requested, "_key", "left_anti")
    columns = ["log_id", "path", "status", "time", "article_id", "slug", "title", "author"]
    unread_rows = unread.select("article_id", "slug", "title", "author")
    return paired.select(*columns).unionByName(unread_rows, allowMissingColumns=True)


def articles_authors_full_join(articles: DataFrame, authors: DataFrame) -> DataFrame:
    """Every (article, author) pair on the author id, plus articles and authors left unmatched."""
    article_side = articles.select(F.col("author").alias("_key"), F.col("id").alias("article_id"), "slug", "title")
    author_side = authors.select(F.col("id").alias("_key"), F.col("id").alias("author_id"), F.col("name").alias("author_name"))
    paired = article_side.join(author_side, "_key", "left")
    named = articles.select(F.col("author").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    unnamed = author_side.join(named, "_key", "left_anti")
    columns = ["article_id", "slug", "title", "author_id", "author_name"]
    return paired.select(*columns).unionByName(unnamed.select("author_id", "author_name"), allowMissingColumns=True)


def authored_log_right_join(log: DataFrame, articles: DataFrame, authors: DataFrame) -> DataFrame:
    """Every request with the slug and author name of each article it points to (or NULLs)."""
    names = authors.select(F.col("id").alias("author"), F.col("name").alias("author_name"))
    authored = articles.select(F.col("slug").alias("_key"), "slug", "author").join(names, "author", "left")
    requests = distinct_requests(log, "path", "status").select(
        F.col("id").alias("log_id"), "path", "status", slug_of().alias("_key")
    )
    joined = requests.join(_hashed(authored.select("_key", "slug", "author_name"), articles), "_key", "left")
    return joined.select("log_id", "path", "status", "slug", "author_name")

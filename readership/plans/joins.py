"""Outer-join jobs over a source folder: requests with articles, articles with authors."""

from pyspark.sql import DataFrame, SparkSession

from readership.operators import joins as j
from readership.sources.files import load_tables


def log_articles_full_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request paired with every article its path points to, unmatched on both sides kept."""
    t = load_tables(spark, base_dir)
    return j.log_articles_full_join(t.access_log, t.articles)


LOG_ARTICLES_FULL_JOIN_SQL = """
WITH requests AS (SELECT DISTINCT * FROM access_log)
SELECT r.id AS log_id, r.path, r.status, r.time, a.id AS article_id, a.slug, a.title, a.author
FROM requests r FULL OUTER JOIN articles a ON a.slug = substr(r.path, 10)
"""


def articles_authors_full_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles paired with their authors, unknown authors and authors without articles kept."""
    t = load_tables(spark, base_dir)
    return j.articles_authors_full_join(t.articles, t.authors)


ARTICLES_AUTHORS_FULL_JOIN_SQL = """
SELECT a.id AS article_id, a.slug, a.title, au.id AS author_id, au.name AS author_name
FROM articles a FULL OUTER JOIN authors au ON a.author = au.id
"""


def authored_log_right_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request attributed to the author names of the articles it points to."""
    t = load_tables(spark, base_dir)
    return j.authored_log_right_join(t.access_log, t.articles, t.authors)


AUTHORED_LOG_RIGHT_JOIN_SQL = """
WITH requests AS (SELECT DISTINCT * FROM access_log),
authored AS (SELECT a.slug, au.name AS author_name FROM articles a LEFT JOIN authors au ON au.id = a.author)
SELECT r.id AS log_id, r.path, r.status, authored.slug, authored.author_name
FROM authored RIGHT JOIN requests r ON authored.slug = substr(r.path, 10)
"""

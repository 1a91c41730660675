"""Readership jobs over a source folder: rankings, per-article and per-author views.

Each job reads the tables of ``base_dir`` with their fixed schemas and
returns a lazy DataFrame.  The SQL constants beside them restate each result
in plain SQL over the same tables.
"""

from pyspark.sql import DataFrame, SparkSession

from readership.operators import views as v
from readership.plans.sql import REQUESTS_AND_VIEWS
from readership.sources.files import load_tables


def views_by_slug(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct views per requested slug: the shared input of the rankings."""
    return v.views_by_slug(load_tables(spark, base_dir).access_log)


VIEWS_BY_SLUG_SQL = (
    REQUESTS_AND_VIEWS
    + """
SELECT slug, CAST(COUNT(*) AS BIGINT) AS views FROM views GROUP BY slug
"""
)


def top_articles(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The three most viewed article titles of all time."""
    t = load_tables(spark, base_dir)
    return v.top_articles(v.views_by_slug(t.access_log), t.articles, k)


TOP_ARTICLES_SQL = (
    REQUESTS_AND_VIEWS
    + """,
titles AS (
    SELECT a.title, COUNT(*) AS views
    FROM views JOIN articles a ON a.slug = views.slug
    WHERE a.title IS NOT NULL
    GROUP BY a.title
)
SELECT CAST(row_number() OVER (ORDER BY views DESC, title) AS BIGINT) AS rank, title, CAST(views AS BIGINT) AS views
FROM titles ORDER BY views DESC, title LIMIT 3
"""
)


def top_articles_compat(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Top three titles in the legacy report's form, NULL-title group included."""
    t = load_tables(spark, base_dir)
    return v.top_articles_compat(v.views_by_slug(t.access_log), t.articles, k)


TOP_ARTICLES_COMPAT_SQL = (
    REQUESTS_AND_VIEWS
    + """,
titles AS (
    SELECT a.title, COUNT(a.title) AS views
    FROM views LEFT JOIN articles a ON a.slug = views.slug
    GROUP BY a.title
)
SELECT CAST(row_number() OVER (ORDER BY views DESC, title NULLS LAST) AS BIGINT) AS rank,
       title, CAST(views AS BIGINT) AS views
FROM titles ORDER BY views DESC, title NULLS LAST LIMIT 3
"""
)


def top_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every author name with views, ranked by the views of all their articles."""
    t = load_tables(spark, base_dir)
    return v.top_authors(v.views_by_slug(t.access_log), t.articles, t.authors)


TOP_AUTHORS_SQL = (
    REQUESTS_AND_VIEWS
    + """,
names AS (
    SELECT au.name AS author_name, COUNT(*) AS views
    FROM views JOIN articles a ON a.slug = views.slug JOIN authors au ON au.id = a.author
    GROUP BY au.name
)
SELECT CAST(row_number() OVER (ORDER BY views DESC, author_name) AS BIGINT) AS rank,
       author_name, CAST(views AS BIGINT) AS views
FROM names
"""
)


def top_authors_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Author ranking in the legacy report's form, NULL-name group included."""
    t = load_tables(spark, base_dir)
    return v.top_authors_compat(v.views_by_slug(t.access_log), t.articles, t.authors)


TOP_AUTHORS_COMPAT_SQL = (
    REQUESTS_AND_VIEWS
    + """,
authored AS (
    SELECT au.name AS author_name, a.slug FROM articles a LEFT JOIN authors au ON au.id = a.author
),
names AS (
    SELECT authored.author_name, COUNT(authored.author_name) AS views
    FROM views LEFT JOIN authored ON authored.slug = views.slug
    GROUP BY authored.author_name
)
SELECT CAST(row_number() OVER (ORDER BY views DESC, author_name NULLS LAST) AS BIGINT) AS rank,
       author_name, CAST(views AS BIGINT) AS views
FROM names
"""
)


def article_view_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """View counts for every viewed title, without the top-three cut."""
    t = load_tables(spark, base_dir)
    return v.article_view_counts(v.views_by_slug(t.access_log), t.articles)


ARTICLE_VIEW_COUNTS_SQL = (
    REQUESTS_AND_VIEWS
    + """
SELECT a.title, CAST(COUNT(*) AS BIGINT) AS views
FROM views JOIN articles a ON a.slug = views.slug
WHERE a.title IS NOT NULL
GROUP BY a.title
"""
)


def views_per_article(spark: SparkSession, base_dir: str) -> DataFrame:
    """View counts per articles row, articles sharing a title kept apart."""
    t = load_tables(spark, base_dir)
    return v.views_per_article(v.views_by_slug(t.access_log), t.articles)


VIEWS_PER_ARTICLE_SQL = (
    REQUESTS_AND_VIEWS
    + """
SELECT a.id AS article_id, a.slug, a.title, CAST(COUNT(*) AS BIGINT) AS views
FROM views JOIN articles a ON a.slug = views.slug
GROUP BY a.id, a.slug, a.title
"""
)


def author_views_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per authors row, namesakes kept apart."""
    t = load_tables(spark, base_dir)
    return v.author_views_by_id(v.views_by_slug(t.access_log), t.articles, t.authors)


AUTHOR_VIEWS_BY_ID_SQL = (
    REQUESTS_AND_VIEWS
    + """
SELECT au.id AS author_id, au.name AS author_name, CAST(COUNT(*) AS BIGINT) AS views
FROM views JOIN articles a ON a.slug = views.slug JOIN authors au ON au.id = a.author
GROUP BY au.id, au.name
"""
)


def unmatched_view_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paths counted as views that reach no article: broken links and link formats."""
    t = load_tables(spark, base_dir)
    return v.unmatched_view_paths(t.access_log, t.articles)


UNMATCHED_VIEW_PATHS_SQL = (
    REQUESTS_AND_VIEWS
    + """
SELECT path, CAST(COUNT(*) AS BIGINT) AS views
FROM views
WHERE NOT EXISTS (SELECT 1 FROM articles a WHERE a.slug = views.slug)
GROUP BY path
"""
)


def articles_without_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles that no counted view reaches."""
    t = load_tables(spark, base_dir)
    return v.articles_without_views(v.viewed_slugs(t.access_log), t.articles)


ARTICLES_WITHOUT_VIEWS_SQL = (
    REQUESTS_AND_VIEWS
    + """
SELECT a.id AS article_id, a.slug, a.title
FROM articles a
WHERE NOT EXISTS (SELECT 1 FROM views WHERE views.slug = a.slug)
"""
)


def authors_without_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authors none of whose articles has a counted view, authors without articles included."""
    t = load_tables(spark, base_dir)
    return v.authors_without_views(v.viewed_slugs(t.access_log), t.articles, t.authors)


AUTHORS_WITHOUT_VIEWS_SQL = (
    REQUESTS_AND_VIEWS
    + """
SELECT au.id AS author_id, au.name AS author_name
FROM authors au
WHERE NOT EXISTS (
    SELECT 1 FROM articles a JOIN views ON views.slug = a.slug WHERE a.author = au.id
)
"""
)


def view_match_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row reconciliation of counted views against those that reach an article."""
    t = load_tables(spark, base_dir)
    return v.view_match_summary(v.views_by_slug(t.access_log), t.articles)


VIEW_MATCH_SUMMARY_SQL = (
    REQUESTS_AND_VIEWS
    + """,
matches AS (
    SELECT views.id, COUNT(a.slug) AS n FROM views LEFT JOIN articles a ON a.slug = views.slug GROUP BY views.id
)
SELECT CAST(COUNT(*) AS BIGINT) AS candidate_views,
       CAST(COUNT(*) FILTER (WHERE n > 0) AS BIGINT) AS matched_views,
       CAST(COUNT(*) FILTER (WHERE n = 0) AS BIGINT) AS unmatched_views,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS pairs
FROM matches
"""
)


def daily_views_by_article(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """Daily view counts per article: a readership time series."""
    t = load_tables(spark, base_dir)
    return v.daily_views_by_article(v.daily_views_by_slug(t.access_log, tz), t.articles)


DAILY_VIEWS_BY_ARTICLE_SQL = (
    REQUESTS_AND_VIEWS
    + """
SELECT CAST(views.time AT TIME ZONE 'UTC' AS DATE) AS day, a.id AS article_id, CAST(COUNT(*) AS BIGINT) AS views
FROM views JOIN articles a ON a.slug = views.slug
WHERE views.time IS NOT NULL
GROUP BY 1, 2
"""
)


def daily_top_articles(spark: SparkSession, base_dir: str, k: int = 3, tz: str = "UTC") -> DataFrame:
    """The three most viewed titles of each day."""
    t = load_tables(spark, base_dir)
    return v.daily_top_articles(v.daily_views_by_slug(t.access_log, tz), t.articles, k)


DAILY_TOP_ARTICLES_SQL = (
    REQUESTS_AND_VIEWS
    + """,
per_title AS (
    SELECT CAST(views.time AT TIME ZONE 'UTC' AS DATE) AS day, a.title, COUNT(*) AS views
    FROM views JOIN articles a ON a.slug = views.slug
    WHERE views.time IS NOT NULL AND a.title IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY views DESC, title) AS BIGINT) AS rank,
           title, CAST(views AS BIGINT) AS views
    FROM per_title
)
SELECT * FROM ranked WHERE rank <= 3
"""
)


def top_articles_in_period(
    spark: SparkSession, base_dir: str, start_day="2024-04-01", end_day="2024-04-30", k: int = 3, tz: str = "UTC"
) -> DataFrame:
    """The three most viewed titles over an inclusive range of days, reading only those days."""
    t = load_tables(spark, base_dir)
    return v.top_articles(v.views_by_slug_in_period(t.access_log, start_day, end_day, tz), t.articles, k)


TOP_ARTICLES_IN_PERIOD_SQL = (
    REQUESTS_AND_VIEWS
    + """,
titles AS (
    SELECT a.title, COUNT(*) AS views
    FROM views JOIN articles a ON a.slug = views.slug
    WHERE a.title IS NOT NULL AND views.time IS NOT NULL
      AND CAST(views.time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'
    GROUP BY a.title
)
SELECT CAST(row_number() OVER (ORDER BY views DESC, title) AS BIGINT) AS rank, title, CAST(views AS BIGINT) AS views
FROM titles ORDER BY views DESC, title LIMIT 3
"""
)


def top_articles_by_author(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The three most viewed titles of every author name."""
    t = load_tables(spark, base_dir)
    return v.top_titles_per_author(v.views_by_slug(t.access_log), t.articles, t.authors, k)


TOP_ARTICLES_BY_AUTHOR_SQL = (
    REQUESTS_AND_VIEWS
    + """,
per_title AS (
    SELECT au.name AS author_name, a.title, COUNT(*) AS views
    FROM views JOIN articles a ON a.slug = views.slug JOIN authors au ON au.id = a.author
    WHERE a.title IS NOT NULL
    GROUP BY au.name, a.title
),
ranked AS (
    SELECT author_name, CAST(row_number() OVER (PARTITION BY author_name ORDER BY views DESC, title) AS BIGINT) AS rank,
           title, CAST(views AS BIGINT) AS views
    FROM per_title
)
SELECT * FROM ranked WHERE rank <= 3
"""
)


def daily_views_by_method(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """Views per day and HTTP method, to see whether HEAD probes or POSTs inflate the counts."""
    return v.daily_views_by_method(load_tables(spark, base_dir).access_log, tz)


DAILY_VIEWS_BY_METHOD_SQL = (
    REQUESTS_AND_VIEWS
    + """
SELECT CAST(views.time AT TIME ZONE 'UTC' AS DATE) AS day, r.method, CAST(COUNT(*) AS BIGINT) AS views
FROM views JOIN (SELECT DISTINCT id, method FROM requests) r ON r.id = views.id
WHERE views.time IS NOT NULL
GROUP BY 1, 2
"""
)


def crawler_excluded_top_articles(spark: SparkSession, base_dir: str, share_pct=1) -> DataFrame:
    """The ranking of all titles with the busiest client addresses left out, so crawlers don't decide it."""
    t = load_tables(spark, base_dir)
    return v.crawler_excluded_top_articles(t.access_log, t.articles, share_pct)


CRAWLER_EXCLUDED_TOP_ARTICLES_SQL = """
WITH requests AS (SELECT DISTINCT * FROM access_log),
busy AS (
    SELECT ip FROM requests WHERE ip IS NOT NULL
    GROUP BY ip HAVING COUNT(*) * 100 > (SELECT COUNT(*) FROM requests)
),
titles AS (
    SELECT a.title, COUNT(*) AS views
    FROM requests r JOIN articles a ON a.slug = substr(r.path, 10)
    WHERE r.path <> '/' AND r.status <> '404 NOT FOUND' AND a.title IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM busy WHERE busy.ip = r.ip)
    GROUP BY a.title
)
SELECT CAST(row_number() OVER (ORDER BY views DESC, title) AS BIGINT) AS rank, title, CAST(views AS BIGINT) AS views
FROM titles
"""

"""Link jobs over a source folder: what campaigns bring in, and what broken links lose."""

from pyspark.sql import DataFrame, SparkSession

from readership.operators import links
from readership.plans.sql import REQUESTS_AND_VIEWS
from readership.sources.files import load_tables


def campaign_article_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views and client addresses that each campaign source brought to each article."""
    t = load_tables(spark, base_dir)
    return links.campaign_article_views(t.access_log, t.articles)


CAMPAIGN_ARTICLE_VIEWS_SQL = """
WITH requests AS (SELECT DISTINCT * FROM access_log),
tagged AS (
    SELECT ip, substr(split_part(path, '?', 1), 10) AS slug,
           substr(list_filter(string_split(substr(path, strpos(path, '?') + 1), '&'),
                              lambda part: starts_with(part, 'utm_source='))[1], 12) AS source
    FROM requests
    WHERE contains(path, '?') AND status <> '404 NOT FOUND'
)
SELECT source, a.id AS article_id, a.title, CAST(COUNT(*) AS BIGINT) AS views, CAST(COUNT(DISTINCT ip) AS BIGINT) AS clients
FROM tagged JOIN articles a ON a.slug = tagged.slug
WHERE source <> ''
GROUP BY source, a.id, a.title
"""


def repaired_link_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per article, with those lost to query strings, trailing slashes, upper case or other prefixes."""
    t = load_tables(spark, base_dir)
    return links.repaired_link_views(t.access_log, t.articles)


REPAIRED_LINK_VIEWS_SQL = (
    REQUESTS_AND_VIEWS
    + """,
exact AS (SELECT slug, COUNT(*) AS views FROM views GROUP BY slug),
repaired AS (
    SELECT lower(regexp_extract(rtrim(regexp_extract(path, '^[^?#]*'), '/'), '[^/]*$')) AS slug, COUNT(*) AS views
    FROM views WHERE slug NOT IN (SELECT slug FROM articles WHERE slug IS NOT NULL)
    GROUP BY 1
)
SELECT a.id AS article_id, a.slug, a.title, CAST(coalesce(e.views, 0) AS BIGINT) AS exact_views,
       CAST(coalesce(r.views, 0) AS BIGINT) AS repaired_views
FROM articles a LEFT JOIN exact e ON e.slug = a.slug LEFT JOIN repaired r ON r.slug = lower(a.slug) AND r.slug <> ''
WHERE e.views IS NOT NULL OR r.views IS NOT NULL
"""
)


def suggested_slug_repairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each misspelt article link, the address it most likely meant: a list of redirects to set up."""
    t = load_tables(spark, base_dir)
    return links.suggested_slug_repairs(t.access_log, t.articles)

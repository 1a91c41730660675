"""Article jobs over a source folder: the newsroom's scorecard and the site's search."""

from pyspark.sql import DataFrame, SparkSession

from readership.operators import scorecard, search
from readership.sources.files import load_tables


def article_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every article: how much it is read, how well it starts, and how often visits begin or end with it."""
    return scorecard.article_scorecard(*load_tables(spark, base_dir))


ARTICLE_SCORECARD_SQL = """
WITH requests AS (SELECT DISTINCT * FROM access_log),
views AS (SELECT *, substr(path, 10) AS slug FROM requests WHERE path <> '/' AND status <> '404 NOT FOUND'),
counts AS (SELECT slug, COUNT(*) AS views, COUNT(DISTINCT ip) AS clients FROM views GROUP BY slug),
ordered AS (
    SELECT *, lag(time) OVER (PARTITION BY ip ORDER BY time, id) AS before
    FROM requests WHERE ip IS NOT NULL AND time IS NOT NULL
),
numbered AS (
    SELECT *, SUM(CASE WHEN time - before <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
              OVER (PARTITION BY ip ORDER BY time, id) AS visit
    FROM ordered
),
ends AS (
    SELECT id, row_number() OVER (PARTITION BY ip, visit ORDER BY time, id) = 1 AS is_first,
           row_number() OVER (PARTITION BY ip, visit ORDER BY time DESC, id DESC) = 1 AS is_last
    FROM numbered
),
visits AS (
    SELECT slug, COUNT(*) FILTER (WHERE is_first) AS entries, COUNT(*) FILTER (WHERE is_last) AS exits
    FROM views JOIN ends USING (id) GROUP BY slug
)
SELECT a.id AS article_id, a.title, u.name AS author_name, CAST(COALESCE(c.views, 0) AS BIGINT) AS views,
       CAST(COALESCE(c.clients, 0) AS BIGINT) AS clients,
       CASE WHEN a.time >= (SELECT MIN(time) FROM requests) AND a.time + INTERVAL 7 DAY <= (SELECT MAX(time) FROM requests)
            THEN (SELECT COUNT(*) FROM views v WHERE v.slug = a.slug AND v.time >= a.time AND v.time < a.time + INTERVAL 7 DAY)
       END AS first_week_views,
       CAST(COALESCE(entries, 0) AS BIGINT) AS entries, CAST(COALESCE(exits, 0) AS BIGINT) AS exits
FROM articles a LEFT JOIN authors u ON u.id = a.author LEFT JOIN counts c USING (slug) LEFT JOIN visits USING (slug)
"""


def article_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten articles that fit each search best that readers typed on the site."""
    t = load_tables(spark, base_dir)
    return search.article_search(t.access_log, t.articles)


ARTICLE_SEARCH_SQL = r"""
WITH searches AS (
    SELECT DISTINCT replace(lower(split_part(substr(path, 11), '&', 1)), '+', ' ') AS search
    FROM access_log WHERE starts_with(path, '/search?q=')
),
asked AS (SELECT search, unnest(list_distinct(regexp_extract_all(search, '[\p{L}\p{Nd}]+'))) AS word FROM searches),
texts AS (
    SELECT id, title, regexp_extract_all(
        lower(COALESCE(title, '') || ' ' || COALESCE(lead, '') || ' ' || COALESCE(body, '')), '[\p{L}\p{Nd}]+') AS words
    FROM articles
),
counts AS (SELECT id, word, COUNT(*) AS f FROM (SELECT id, unnest(words) AS word FROM texts) GROUP BY id, word),
rarity AS (SELECT word, COUNT(*) AS n, (SELECT COUNT(*) FROM texts) AS total FROM counts GROUP BY word),
scores AS (
    SELECT search, id, title, round(SUM(ln(1 + (total - n + 0.5) / (n + 0.5)) * f * 2.2
               / (f + 1.2 * (0.25 + 0.75 * len(words) / (SELECT AVG(len(words)) FROM texts)))), 9) AS score
    FROM asked JOIN counts USING (word) JOIN rarity USING (word) JOIN texts USING (id)
    GROUP BY search, id, title
)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, id) AS BIGINT) AS rank,
       id AS article_id, title, score
FROM scores QUALIFY rank <= 10
"""

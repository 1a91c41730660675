"""Schema-rule jobs over a source folder: NULLs, repeated keys, orphans, bad addresses."""

from pyspark.sql import DataFrame, SparkSession

from readership.functions.ip import VALID_IP_PATTERN
from readership.operators import quality as q
from readership.sources.files import load_tables
from readership.sources.snapshots import SnapshotTable
from readership.sources.workspace import new_scratch_dir


def not_null_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts of the seven declared NOT NULL columns."""
    t = load_tables(spark, base_dir)
    return q.not_null_violations(t.access_log, t.articles, t.authors)


NOT_NULL_VIOLATIONS_SQL = """
SELECT 'access_log' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS nulls FROM access_log
UNION ALL SELECT 'articles', 'id', CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) FROM articles
UNION ALL SELECT 'articles', 'author', CAST(COUNT(*) FILTER (WHERE author IS NULL) AS BIGINT) FROM articles
UNION ALL SELECT 'articles', 'title', CAST(COUNT(*) FILTER (WHERE title IS NULL) AS BIGINT) FROM articles
UNION ALL SELECT 'articles', 'slug', CAST(COUNT(*) FILTER (WHERE slug IS NULL) AS BIGINT) FROM articles
UNION ALL SELECT 'authors', 'id', CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) FROM authors
UNION ALL SELECT 'authors', 'name', CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) FROM authors
"""


def duplicate_log_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request ids stored on more than one log row."""
    return q.duplicate_keys(load_tables(spark, base_dir).access_log.select("id"), "id")


def duplicate_article_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Article ids stored on more than one row."""
    return q.duplicate_keys(load_tables(spark, base_dir).articles.select("id"), "id")


def duplicate_article_slugs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slugs shared by several articles, compared exactly."""
    return q.duplicate_keys(load_tables(spark, base_dir).articles.select("slug"), "slug")


def duplicate_author_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Author ids stored on more than one row."""
    return q.duplicate_keys(load_tables(spark, base_dir).authors.select("id"), "id")


def _duplicates_sql(table: str, key: str) -> str:
    return (
        f"SELECT {key}, CAST(COUNT(*) AS BIGINT) AS n FROM {table} "
        f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING COUNT(*) > 1"
    )


DUPLICATE_LOG_IDS_SQL = _duplicates_sql("access_log", "id")
DUPLICATE_ARTICLE_IDS_SQL = _duplicates_sql("articles", "id")
DUPLICATE_ARTICLE_SLUGS_SQL = _duplicates_sql("articles", "slug")
DUPLICATE_AUTHOR_IDS_SQL = _duplicates_sql("authors", "id")


def orphan_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles whose author id is missing from the authors table."""
    t = load_tables(spark, base_dir)
    return q.orphan_articles(t.articles, t.authors)


ORPHAN_ARTICLES_SQL = """
SELECT a.id, a.author, a.slug FROM articles a
WHERE a.author IS NOT NULL AND NOT EXISTS (SELECT 1 FROM authors au WHERE au.id = a.author)
"""


def invalid_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct requests whose client address is not valid address text."""
    return q.invalid_ips(load_tables(spark, base_dir).access_log)


_SQL_IP_PATTERN = VALID_IP_PATTERN.replace("'", "''")

INVALID_IPS_SQL = f"""
SELECT DISTINCT id, ip FROM access_log
WHERE ip IS NOT NULL AND NOT regexp_matches(ip, '{_SQL_IP_PATTERN}')
"""


def quarantine_invalid_log_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean log and the quarantined rows as two tables in a fresh workspace folder.

    Returns the quarantined rows with their reason ('null_id' or 'invalid_ip').
    """
    folder = new_scratch_dir(spark, "checked-log")
    write_quarantine(spark, base_dir, f"{folder}/clean", f"{folder}/quarantine")
    _, quarantined = q.split_invalid_log_rows(load_tables(spark, base_dir).access_log)
    return SnapshotTable(spark, f"{folder}/quarantine", quarantined.schema).read()


QUARANTINE_INVALID_LOG_ROWS_SQL = f"""
SELECT *, 'null_id' AS reason FROM access_log WHERE id IS NULL
UNION ALL
SELECT DISTINCT *, 'invalid_ip' AS reason FROM access_log
WHERE id IS NOT NULL AND ip IS NOT NULL AND NOT regexp_matches(ip, '{_SQL_IP_PATTERN}')
"""


def write_quarantine(spark: SparkSession, base_dir: str, clean_path: str, quarantine_path: str) -> tuple[dict, dict]:
    """Commit the clean log (once per request) and the quarantined rows as two tables."""
    clean, quarantined = q.split_invalid_log_rows(load_tables(spark, base_dir).access_log)
    clean_table = SnapshotTable(spark, clean_path, clean.schema)
    quarantine_table = SnapshotTable(spark, quarantine_path, quarantined.schema)
    return clean_table.replace(clean, id_column="id"), quarantine_table.replace(quarantined)


def input_validation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One violation count per declared rule over the three tables."""
    t = load_tables(spark, base_dir)
    return q.input_validation_summary(t.access_log, t.articles, t.authors)


INPUT_VALIDATION_SUMMARY_SQL = f"""
SELECT 'log_id_null' AS rule, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM access_log
UNION ALL SELECT 'article_id_null', CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) FROM articles
UNION ALL SELECT 'article_author_null', CAST(COUNT(*) FILTER (WHERE author IS NULL) AS BIGINT) FROM articles
UNION ALL SELECT 'article_title_null', CAST(COUNT(*) FILTER (WHERE title IS NULL) AS BIGINT) FROM articles
UNION ALL SELECT 'article_slug_null', CAST(COUNT(*) FILTER (WHERE slug IS NULL) AS BIGINT) FROM articles
UNION ALL SELECT 'author_id_null', CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) FROM authors
UNION ALL SELECT 'author_name_null', CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) FROM authors
UNION ALL SELECT 'log_id_duplicate', CAST(COUNT(*) AS BIGINT) FROM ({DUPLICATE_LOG_IDS_SQL})
UNION ALL SELECT 'article_id_duplicate', CAST(COUNT(*) AS BIGINT) FROM ({DUPLICATE_ARTICLE_IDS_SQL})
UNION ALL SELECT 'article_slug_duplicate', CAST(COUNT(*) AS BIGINT) FROM ({DUPLICATE_ARTICLE_SLUGS_SQL})
UNION ALL SELECT 'author_id_duplicate', CAST(COUNT(*) AS BIGINT) FROM ({DUPLICATE_AUTHOR_IDS_SQL})
UNION ALL SELECT 'article_author_orphan', CAST(COUNT(*) AS BIGINT) FROM ({ORPHAN_ARTICLES_SQL})
UNION ALL SELECT 'log_ip_invalid', CAST(COUNT(DISTINCT id) AS BIGINT) FROM ({INVALID_IPS_SQL})
"""

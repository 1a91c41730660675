"""The traffic report job: articles, authors and error days as one text report.

``traffic_report`` builds the numbered lines; ``write_report`` writes them as
one UTF-8 text file.  The article and author sections count views per slug
each for itself, since the ranked authors are written once before the rest
runs; the error-day section drops copies of its own narrow (id, day, error)
rows.  (Folding both into one checkpointed summary
was measured and was slower: the wider shuffle and the extra job cost more
than the second scan.)

Writing is all-or-nothing: the lines are computed and written by one Spark
job into a fresh staging folder beside the target, and only after that job
succeeds is the single output file moved over the target path in one
rename that replaces an earlier report.  A failed read or section leaves
the earlier report untouched.

Run from the command line::

    python -m readership.plans.report --source DIR --output FILE [--compat]

(``python -m readership report`` does the same.)
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from readership.operators import errors as e
from readership.operators import views as v
from readership.operators.render import report_lines, section_rows, section_sizes
from readership.operators.requests import status_requests
from readership.plans.landing import land_tables
from readership.sources import fs
from readership.sources.files import Tables, load_tables
from readership.sources.workspace import new_scratch_dir


def _sections(t: Tables, compat: bool, tz: str = "UTC", k: int = 3) -> tuple[DataFrame, DataFrame]:
    """The rendered section rows, and the section sizes.

    The ranked authors lie in the checkpoint folder already, so counting them is cheap.
    """
    slug_views = v.views_by_slug(t.access_log)
    if compat:
        titles = v.article_view_counts_compat(slug_views, t.articles)
        articles = v.top_articles_compat(slug_views, t.articles, k)
        authors = v.top_authors_compat(slug_views, t.articles, t.authors)
        days = e.high_error_days_compat(t.access_log, tz=tz)
    else:
        titles = v.article_view_counts(slug_views, t.articles)
        articles = v.top_articles(slug_views, t.articles, k)
        authors = v.top_authors(slug_views, t.articles, t.authors)
        days = e.high_error_days_from(e.daily_counts(status_requests(t.access_log, tz)))
    sizes = section_sizes(titles, k, authors, days)
    return section_rows(articles, authors, days, compat), sizes


def report_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    """``section_no, section, rank, line``: the report's result rows as a typed table."""
    return _sections(load_tables(spark, base_dir), compat=False)[0]


def _lines(t: Tables, preamble, compat: bool) -> DataFrame:
    sections, sizes = _sections(t, compat)
    return report_lines(sections, preamble, sizes)


def _published(spark: SparkSession, lines: DataFrame, path: str | None = None) -> DataFrame:
    """``lines``, computed once, after writing them to ``path`` or to report.txt in a fresh workspace folder."""
    folder = new_scratch_dir(spark, "traffic-report")
    lines.write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    write_report(lines, path or f"{folder}/report.txt")
    return lines


def traffic_report(spark: SparkSession, base_dir: str, preamble=()) -> DataFrame:
    """Write the report, the caller's preamble first, and return its ``line_no, line``."""
    return _published(spark, _lines(load_tables(spark, base_dir), preamble, compat=False))


def traffic_report_compat(spark: SparkSession, base_dir: str, preamble=()) -> DataFrame:
    """The report with the legacy report's line texts, for parity with its old outputs."""
    return _published(spark, _lines(load_tables(spark, base_dir), preamble, compat=True))


def report_on_copy(spark: SparkSession, source: Tables, tables_dir: str, output_path: str, preamble=()) -> DataFrame:
    """Copy the three tables to ``tables_dir``, write the report on that copy and return its lines.

    All sections rest on the one copy, whatever changes in the source
    meanwhile.  A second run replaces the copy and the report; a run that fails
    leaves the earlier report in place.
    """
    return _published(spark, _lines(land_tables(spark, source, tables_dir), preamble, compat=False), output_path)


def database_to_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the database to the report, with a folder's tables in place of the connection."""
    folder = new_scratch_dir(spark, "database-copy")
    return report_on_copy(spark, load_tables(spark, base_dir), f"{folder}/tables", f"{folder}/report.txt")


def write_report(lines: DataFrame, path: str) -> str:
    """Write ``line_no, line`` rows in order as one UTF-8 text file at ``path``.

    Missing parent folders are created.  The file is first written into a
    staging folder that this call creates next to the target and removes
    afterwards; the target changes only once the whole write has succeeded.
    Returns the qualified path of the written file.
    """
    spark = lines.sparkSession
    target = fs.qualify(spark, path)
    parent, name = posixpath.split(target)
    if fs.is_dir(spark, target):
        raise IsADirectoryError(f"{target} is a folder; a report is written as a single file")
    fs.mkdirs(spark, parent)
    staging = f"{parent}/.{name}.{fs.unique_name('staging')}"
    try:
        ordered = lines.repartition(1).sortWithinPartitions("line_no").select("line")
        ordered.write.option("lineSep", "\n").text(staging)
        parts = [n for n in fs.list_names(spark, staging) if n.startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
        fs.rename_replacing(spark, f"{staging}/{parts[0]}", target)
    finally:
        if fs.exists(spark, staging):
            fs.delete_own(spark, staging)
    return target


def write_traffic_report(
    spark: SparkSession, base_dir: str, output_path: str, preamble=(), compat: bool = False
) -> str:
    """Run the report over ``base_dir`` and write it to ``output_path``."""
    return write_report(_lines(load_tables(spark, base_dir), preamble, compat), output_path)


_RANKED_RESULTS = """
WITH requests AS (SELECT DISTINCT * FROM access_log),
views AS (
    SELECT id, substr(path, 10) AS slug FROM requests
    WHERE path IS NOT NULL AND path <> '/' AND status IS NOT NULL AND status <> '404 NOT FOUND'
),
titles AS (
    SELECT row_number() OVER (ORDER BY COUNT(*) DESC, a.title) AS rank, a.title, COUNT(*) AS views
    FROM views JOIN articles a ON a.slug = views.slug WHERE a.title IS NOT NULL GROUP BY a.title
),
names AS (
    SELECT row_number() OVER (ORDER BY COUNT(*) DESC, au.name) AS rank, au.name AS author_name, COUNT(*) AS views
    FROM views JOIN articles a ON a.slug = views.slug JOIN authors au ON au.id = a.author GROUP BY au.name
),
daily AS (
    SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(status) AS total,
           COUNT(CASE WHEN status <> '200 OK' THEN 1 END) AS errors
    FROM requests WHERE time IS NOT NULL GROUP BY 1 HAVING COUNT(status) > 0
),
days AS (
    SELECT row_number() OVER (ORDER BY day) AS rank, day, (20000 * errors + total) // (2 * total) AS bp
    FROM daily WHERE errors * 100 > total
),
sections AS (
    SELECT 1 AS section_no, 'Popular Articles' AS section, rank,
           '"' || title || '" — ' || format('{:,}', views) || ' views' AS line
    FROM titles WHERE rank <= 3
    UNION ALL
    SELECT 2, 'Popular Authors', rank, author_name || ' — ' || format('{:,}', views) || ' views' FROM names
    UNION ALL
    SELECT 3, 'High Error Days', rank,
           strftime(day, '%B %-d, %Y') || ' — ' || CAST(bp // 100 AS VARCHAR) || '.'
           || lpad(CAST(bp % 100 AS VARCHAR), 2, '0') || '% errors'
    FROM days
)"""

REPORT_SECTIONS_SQL = (
    _RANKED_RESULTS
    + """
SELECT CAST(section_no AS INTEGER) AS section_no, section, CAST(rank AS BIGINT) AS rank, line FROM sections
"""
)

_NUMBERED_LINES = """,
layout AS (
    SELECT 1 AS block, 0 AS section_no, 0 AS part, 0 AS rank, '------------------------BEGIN LOG--------------------------' AS line
    UNION ALL SELECT 1, 0, 1, 0, ''
    UNION ALL SELECT 2, n, 0, 0, chr(9) || chr(9) || chr(9) || title
              FROM (VALUES (1, 'Popular Articles'), (2, 'Popular Authors'), (3, 'High Error Days')) t(n, title)
    UNION ALL SELECT 2, n, 1, 0, '' FROM range(1, 4) r(n)
    UNION ALL SELECT 2, n, 3, 0, '' FROM range(1, 3) r(n)
    UNION ALL SELECT 2, n, 4, 0, '' FROM range(1, 3) r(n)
    UNION ALL SELECT 3, 0, 0, 0, '------------------------END LOG--------------------------'
    UNION ALL SELECT 2, section_no, 2, rank, chr(9) || CAST(rank AS VARCHAR) || '. ' || line FROM sections
)
SELECT CAST(row_number() OVER (ORDER BY block, section_no, part, rank) AS BIGINT) AS line_no, line FROM layout
"""

TRAFFIC_REPORT_SQL = _RANKED_RESULTS + _NUMBERED_LINES

_COMPAT_RESULTS = """
WITH requests AS (SELECT DISTINCT * FROM access_log),
views AS (
    SELECT id, substr(path, 10) AS slug FROM requests
    WHERE path IS NOT NULL AND path <> '/' AND status IS NOT NULL AND status <> '404 NOT FOUND'
),
titles AS (
    SELECT row_number() OVER (ORDER BY COUNT(a.title) DESC, a.title NULLS LAST) AS rank, a.title, COUNT(a.title) AS views
    FROM views LEFT JOIN articles a ON a.slug = views.slug GROUP BY a.title
),
authored AS (SELECT a.slug, au.name AS author_name FROM articles a LEFT JOIN authors au ON au.id = a.author),
names AS (
    SELECT row_number() OVER (ORDER BY COUNT(authored.author_name) DESC, authored.author_name NULLS LAST) AS rank,
           authored.author_name, COUNT(authored.author_name) AS views
    FROM views LEFT JOIN authored ON authored.slug = views.slug GROUP BY authored.author_name
),
daily AS (
    SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(status) AS total,
           COUNT(CASE WHEN status <> '200 OK' THEN 1 END) AS errors
    FROM requests GROUP BY 1 HAVING COUNT(status) > 0
),
days AS (
    SELECT row_number() OVER (ORDER BY strftime(day, '%b,%d %Y') NULLS LAST) AS rank,
           strftime(day, '%b,%d %Y') AS label, (20000 * errors + total) // (2 * total) AS bp
    FROM daily WHERE errors * 100 > total
),
sections AS (
    SELECT 1 AS section_no, rank,
           COALESCE('"' || title || '" — '
                    || CASE WHEN views >= 1000000 THEN '###,###' ELSE format('{:,}', views) END || ' views', 'None') AS line
    FROM titles WHERE rank <= 3
    UNION ALL
    SELECT 2, rank,
           COALESCE(author_name || ' — '
                    || CASE WHEN views >= 10000000 THEN '#,###,###' ELSE format('{:,}', views) END || ' views', 'None')
    FROM names
    UNION ALL
    SELECT 3, rank,
           COALESCE(label || ' — ' || ' '
                    || CASE WHEN bp >= 1000 THEN '#.##'
                            ELSE CAST(bp // 100 AS VARCHAR) || '.' || lpad(CAST(bp % 100 AS VARCHAR), 2, '0') END
                    || '% errors', 'None')
    FROM days
)"""

TRAFFIC_REPORT_COMPAT_SQL = _COMPAT_RESULTS + _NUMBERED_LINES

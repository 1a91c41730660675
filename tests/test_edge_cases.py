"""Counting and rendering rules on a hand-made log whose every row probes one rule."""

import datetime as dt

import pytest

from readership.plans import error_days, rankings, report
from tests.edge_tables import LOG_PATTERN, log_rows, write_tables


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("edge")))


def _lines(df):
    return [r.line for r in df.orderBy("line_no").collect()]


def test_top_articles_counts_copies_once_and_breaks_ties_by_title(spark, edge):
    rows = [tuple(r) for r in rankings.top_articles(spark, edge).collect()]
    assert sorted(rows) == [(1, "Alpha", 1201), (2, "Beta", 6), (3, "Café", 1)]


def test_top_authors_merges_namesakes(spark, edge):
    rows = sorted(tuple(r) for r in rankings.top_authors(spark, edge).collect())
    assert rows == [(1, "Ada", 1202), (2, "Bo", 7)]


def test_compat_rankings_keep_the_empty_groups(spark, edge):
    articles = sorted(tuple(r) for r in rankings.top_articles_compat(spark, edge).collect())
    assert articles == [(1, "Alpha", 1201), (2, "Beta", 6), (3, "Café", 1)]
    authors = sorted(tuple(r) for r in rankings.top_authors_compat(spark, edge).collect())
    assert authors == [(1, "Ada", 1202), (2, "Bo", 7), (3, None, 0)]


def test_high_error_days_threshold_is_strict_and_rounds_half_up(spark, edge):
    rows = [tuple(r) for r in error_days.high_error_days(spark, edge).orderBy("rank").collect()]
    assert rows == [(1, dt.date(2016, 7, 5), 800, 9, 113), (2, dt.date(2016, 8, 1), 10, 1, 1000)]


def test_high_error_days_compat_sorts_labels_as_text(spark, edge):
    rows = [tuple(r) for r in error_days.high_error_days_compat(spark, edge).orderBy("rank").collect()]
    assert rows == [
        (1, dt.date(2016, 8, 1), "Aug,01 2016", 10, 1, 1000),
        (2, dt.date(2016, 7, 5), "Jul,05 2016", 800, 9, 113),
        (3, None, None, 1, 1, 10000),
    ]


def test_new_york_day_boundaries(spark, edge):
    days = [r.day for r in error_days.high_error_days_new_york(spark, edge).collect()]
    assert dt.date(2016, 7, 2) in days


def test_report_lines_default(spark, edge):
    assert _lines(report.traffic_report(spark, edge, preamble=("News traffic",))) == [
        "News traffic",
        "------------------------BEGIN LOG--------------------------",
        "",
        "\t\t\tPopular Articles",
        "",
        '\t1. "Alpha" — 1,201 views',
        '\t2. "Beta" — 6 views',
        '\t3. "Café" — 1 views',
        "",
        "",
        "\t\t\tPopular Authors",
        "",
        "\t1. Ada — 1,202 views",
        "\t2. Bo — 7 views",
        "",
        "",
        "\t\t\tHigh Error Days",
        "",
        "\t1. July 5, 2016 — 1.13% errors",
        "\t2. August 1, 2016 — 10.00% errors",
        "------------------------END LOG--------------------------",
    ]


def test_report_lines_compat(spark, edge):
    lines = _lines(report.traffic_report_compat(spark, edge))
    assert lines[11:14] == ["\t1. Ada — 1,202 views", "\t2. Bo — 7 views", "\t3. None"]
    assert lines[18:21] == [
        "\t1. Aug,01 2016 —  #.##% errors",
        "\t2. Jul,05 2016 —  1.13% errors",
        "\t3. None",
    ]


def test_report_sections_table(spark, edge):
    rows = report.report_sections(spark, edge).collect()
    assert {(r.section_no, r.rank) for r in rows} == {(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 1), (3, 2)}
    assert [r.line for r in rows if r.section_no == 3 and r.rank == 1] == ["July 5, 2016 — 1.13% errors"]


def test_empty_log_keeps_the_three_headings(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), log=[])
    assert _lines(report.traffic_report(spark, folder)) == [
        "------------------------BEGIN LOG--------------------------",
        "",
        "\t\t\tPopular Articles",
        "",
        "",
        "",
        "\t\t\tPopular Authors",
        "",
        "",
        "",
        "\t\t\tHigh Error Days",
        "",
        "------------------------END LOG--------------------------",
    ]


def test_day_with_only_null_statuses_is_omitted(spark, tmp_path):
    pattern = LOG_PATTERN + [(3, "/", None, "2016-09-09 10:00:00")]
    folder = write_tables(spark, str(tmp_path), log=log_rows(pattern))
    days = [r.day for r in error_days.high_error_days(spark, folder).collect()]
    assert dt.date(2016, 9, 9) not in days


def test_count_masks_overflow_in_compat_mode(spark, tmp_path):
    from pyspark.sql import functions as F

    from readership.functions.text import article_line, author_line

    df = spark.createDataFrame([("T", 999_999, 9_999_999), ("U", 1_000_000, 10_000_000)], "t string, a long, b long")
    rows = df.select(
        article_line("t", "a", compat=True).alias("x"),
        author_line("t", "b", compat=True).alias("y"),
        article_line("t", "a").alias("z"),
    ).collect()
    assert [r.x for r in rows] == ['"T" — 999,999 views', '"U" — ###,### views']
    assert [r.y for r in rows] == ["T — 9,999,999 views", "U — #,###,### views"]
    assert rows[1].z == '"U" — 1,000,000 views'
    assert F is not None

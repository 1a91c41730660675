"""Distributed ranking equals a plain sort, whatever the partitioning."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from readership.operators.ranking import rank_all, top_k

ROWS = st.lists(st.tuples(st.integers(0, 5), st.text(alphabet="abcé ", max_size=3)), max_size=60, unique_by=lambda r: r[1])


@settings(max_examples=15, deadline=None)
@given(ROWS, st.integers(1, 7))
def test_rank_all_matches_sorted_positions(spark, rows, parts):
    df = spark.createDataFrame(rows, "views long, name string").repartition(3)
    order = [F.col("views").desc(), F.col("name").asc()]
    got = sorted((r["rank"], r["views"], r["name"]) for r in rank_all(df, order, parts).collect())
    expected = sorted(rows, key=lambda r: (-r[0], r[1].encode("utf-8")))
    assert got == [(i + 1, v, n) for i, (v, n) in enumerate(expected)]


def test_top_k_keeps_k_rows_in_order(spark):
    df = spark.createDataFrame([(3, "b"), (3, "a"), (1, "z"), (9, "q")], "views long, name string")
    got = [tuple(r) for r in top_k(df, [F.col("views").desc(), F.col("name").asc()], 3).orderBy("rank").collect()]
    assert got == [(9, "q", 1), (3, "a", 2), (3, "b", 3)]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 6), min_size=3, max_size=3), st.lists(st.text(alphabet="ab ", max_size=4), max_size=3))
def test_report_lines_are_numbered_without_gaps(spark, sizes, preamble):
    from readership.operators.render import END_RULE, SECTION_TITLES, report_lines

    # Made-up section rows: only their counts and ranks matter here.
    rows = [(s + 1, SECTION_TITLES[s], r, f"row {s}.{r}") for s, n in enumerate(sizes) for r in range(1, n + 1)]
    sections = spark.createDataFrame(rows, "section_no int, section string, rank long, line string")
    lines = [tuple(r) for r in report_lines(sections, preamble).orderBy("line_no").collect()]
    assert [n for n, _ in lines] == list(range(1, len(lines) + 1))
    texts = [t for _, t in lines]
    assert texts[: len(preamble)] == list(preamble) and texts[-1] == END_RULE
    assert len(texts) == len(preamble) + 2 + sum(n + 2 for n in sizes) + 4 + 1
    for s, n in enumerate(sizes):
        heading = texts.index("\t\t\t" + SECTION_TITLES[s])
        assert texts[heading + 2 : heading + 2 + n] == [f"\t{r}. row {s}.{r}" for r in range(1, n + 1)]


@pytest.mark.parametrize("reuse", ["true", "false"])
@pytest.mark.parametrize("columns", [["key"], ["key", "more"]])
def test_rank_all_gives_each_rank_once(spark, reuse, columns):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(600_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 20).alias("more"))
        ranks = rank_all(rows.select(*columns), [F.col("key").asc()])
        found = ranks.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank"), F.countDistinct("key")).first()
        assert tuple(found) == (600_000, 1, 600_000, 600_000)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)

"""Approximate jobs over a source folder: estimates from sketches, no copy-dropping shuffle."""

from pyspark.sql import DataFrame, SparkSession

from readership.operators import approx as a
from readership.sources.files import load_tables


def approx_article_view_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated views for every heavily viewed title, in one pass over the log."""
    t = load_tables(spark, base_dir)
    return a.approx_title_views(a.slug_sketches(t.access_log), t.articles)


def approx_top_articles(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Top three titles by estimated views."""
    t = load_tables(spark, base_dir)
    return a.approx_top_titles(a.slug_sketches(t.access_log), t.articles, k)


def approx_top_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Author names ranked by estimated views."""
    t = load_tables(spark, base_dir)
    return a.approx_author_views(a.slug_sketches(t.access_log), t.articles, t.authors)


def approx_daily_request_summary(spark: SparkSession, base_dir: str, sample_fraction: float = 1.0) -> DataFrame:
    """Estimated daily totals and error rates, for quick monitoring."""
    return a.approx_daily_summary(load_tables(spark, base_dir).access_log, sample_fraction=sample_fraction)

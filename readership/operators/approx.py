"""Approximate readership and daily health from compact sketches of the log.

The exact queries must drop copies of requests, which shuffles every view's
id.  These estimates instead build one HyperLogLog sketch of request ids per
slug (or per day) with ``hll_sketch_agg``: copies share an id, so a sketch
counts each request once by construction.  Sketches are merged map-side, so
what crosses the network is one sketch per key and task, whose size is
bounded by the sketch's precision however many rows the key has; a hot
article costs one sketch, not a third of the log.  The per-key sketches are
themselves a reusable summary: sketches of different days or sources merge
with ``hll_union_agg``.

Precision: with ``lg_k`` = 18 the relative standard error is about
1.04 / 2**9 = 0.2%, and small counts are nearly exact (the sketch stores
hash coupons until it fills), so estimates land well within 1%.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readership.functions import is_error, is_view, local_day, slug_of
from readership.operators.ranking import rank_all, top_k

SLUG_LG_K = 18
# An error rate is the ratio of two estimates, so days need finer sketches.
DAY_LG_K = 20


def slug_sketches(log: DataFrame, lg_k: int = SLUG_LG_K) -> DataFrame:
    """``slug, sketch``: a sketch of the distinct view ids of each requested slug."""
    views = log.where(is_view()).select("id", slug_of().alias("slug"))
    return views.groupBy("slug").agg(F.hll_sketch_agg("id", lg_k).alias("sketch"))


def slug_estimates(sketches: DataFrame) -> DataFrame:
    return sketches.select("slug", F.hll_sketch_estimate("sketch").cast("double").alias("views_estimate"))


def approx_title_views(sketches: DataFrame, articles: DataFrame) -> DataFrame:
    """``title, views_estimate`` for every viewed title."""
    titled = articles.select("slug", "title").where(F.col("title").isNotNull())
    return (
        slug_estimates(sketches)
        .join(titled, "slug")
        .groupBy("title")
        .agg(F.sum("views_estimate").alias("views_estimate"))
    )


def approx_top_titles(sketches: DataFrame, articles: DataFrame, k: int = 3) -> DataFrame:
    """``rank, title, views_estimate`` for the ``k`` titles with the highest estimates."""
    ranked = top_k(approx_title_views(sketches, articles), [F.col("views_estimate").desc(), F.col("title").asc()], k)
    return ranked.select("rank", "title", "views_estimate")


def approx_author_views(sketches: DataFrame, articles: DataFrame, authors: DataFrame) -> DataFrame:
    """``rank, author_name, views_estimate`` for every author name with views."""
    names = authors.select(F.col("id").alias("author"), F.col("name").alias("author_name"))
    authored = articles.select("slug", "author").join(names, "author")
    per_name = (
        slug_estimates(sketches)
        .join(authored, "slug")
        .groupBy("author_name")
        .agg(F.sum("views_estimate").alias("views_estimate"))
    )
    ranked = rank_all(per_name, [F.col("views_estimate").desc(), F.col("author_name").asc()])
    return ranked.select("rank", "author_name", "views_estimate")


def approx_daily_summary(log: DataFrame, lg_k: int = DAY_LG_K, sample_fraction: float = 1.0, tz: str = "UTC") -> DataFrame:
    """``day, total_estimate, error_pct_estimate`` from per-day sketches of request ids.

    With ``sample_fraction`` below 1 only requests whose id hashes into that
    fraction are read (copies share an id, so they are kept or dropped
    together) and the totals are scaled back up; the default reads every
    request, which keeps the error rate within a tenth of a point.
    """
    rows = log.where(F.col("time").isNotNull() & F.col("status").isNotNull())
    if sample_fraction < 1.0:
        buckets = 1 << 20
        rows = rows.where(F.pmod(F.xxhash64("id"), F.lit(buckets)) < F.lit(int(sample_fraction * buckets)))
    daily = rows.select("id", local_day("time", tz).alias("day"), is_error().alias("is_error")).groupBy("day").agg(
        F.hll_sketch_agg("id", lg_k).alias("all_ids"),
        F.hll_sketch_agg(F.when(F.col("is_error"), F.col("id")), lg_k).alias("error_ids"),
    )
    total = F.hll_sketch_estimate("all_ids").cast("double")
    errors = F.hll_sketch_estimate("error_ids").cast("double")
    return daily.select(
        "day",
        (total / F.lit(sample_fraction)).alias("total_estimate"),
        F.when(total > 0, F.lit(100.0) * errors / total).alias("error_pct_estimate"),
    )

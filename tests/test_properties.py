"""Invariants of the counts on generated logs: reconciliation, copies, order and partitioning.

Every log here is made up for the test: random paths over a few slugs, odd
statuses, NULLs and re-delivered copies.
"""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from readership import schemas
from readership.operators import errors as e
from readership.operators import views as v

SLUGS = ["a", "b", "é", "B", "a/", "a?x=1"]
PATHS = st.one_of(
    st.none(),
    st.just("/"),
    st.sampled_from(["/article/", "/archive/", "/articles/", "/ARTICLE/"]).flatmap(
        lambda p: st.sampled_from(SLUGS).map(lambda s: p + s)
    ),
    st.text(alphabet="/abé", max_size=12),
)
STATUSES = st.sampled_from([None, "200 OK", "200 ok", "200", "404 NOT FOUND", "500 INTERNAL SERVER ERROR", "301 MOVED PERMANENTLY"])
START = datetime(2024, 3, 1, tzinfo=timezone.utc)
TIMES = st.one_of(st.none(), st.integers(0, 5 * 24 * 3600).map(lambda s: START + timedelta(seconds=s)))
REQUESTS = st.lists(st.tuples(PATHS, STATUSES, TIMES), min_size=0, max_size=60)

ARTICLES = [(1, 1, "T1", "a", None, None, None), (2, 2, "T2", "b", None, None, None), (3, 2, "T1", "é", None, None, None)]
AUTHORS = [(1, "Ann", None), (2, "Ben", None)]


def _log(spark, requests, copies, parts):
    rows = [(i + 1, p, "10.0.0.1", "GET", s, t) for i, (p, s, t) in enumerate(requests)]
    rows += [rows[i % len(rows)] for i in copies] if rows else []
    return spark.createDataFrame(rows, schemas.ACCESS_LOG).repartition(parts)


def _pairs(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(REQUESTS, st.lists(st.integers(0, 59), max_size=10), st.integers(1, 5))
def test_counts_ignore_copies_order_and_partitioning(spark, requests, copies, parts):
    articles = spark.createDataFrame(ARTICLES, schemas.ARTICLES)
    authors = spark.createDataFrame(AUTHORS, schemas.AUTHORS)
    once = _log(spark, requests, [], 1)
    copied = _log(spark, requests, copies, parts)

    titles_once = _pairs(v.article_view_counts(v.views_by_slug(once), articles))
    titles = _pairs(v.article_view_counts(v.views_by_slug(copied), articles))
    assert titles == titles_once

    names = _pairs(v.author_view_counts(v.views_by_slug(copied), articles, authors))
    # Every article has a present author, so title and author totals agree.
    assert sum(n for _, n in titles) == sum(n for _, n in names)

    summary = v.view_match_summary(v.views_by_slug(copied), articles).first()
    assert summary["candidate_views"] == summary["matched_views"] + summary["unmatched_views"]
    assert summary["pairs"] >= summary["matched_views"]
    assert summary["pairs"] == sum(n for _, n in titles)

    expected_views = sum(1 for p, s, _ in requests if p is not None and p != "/" and s is not None and s != "404 NOT FOUND")
    assert summary["candidate_views"] == expected_views

    daily = {r["day"]: r for r in e.daily_request_summary(copied).collect()}
    for r in daily.values():
        assert 0 <= r["errors"] <= r["total"]
    assert sum(r["total"] for r in daily.values()) == sum(1 for _, s, t in requests if s is not None and t is not None)

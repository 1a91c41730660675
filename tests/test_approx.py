"""Sketch estimates stay within their stated error of the exact counts."""

import pytest

from readership.plans import approx, error_days, rankings


def _exact(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_title_estimates_cover_heavy_titles_within_one_percent(spark, root, folder):
    base = f"{root}/{folder}"
    exact = _exact(rankings.article_view_counts(spark, base), "title", "views")
    est = _exact(approx.approx_article_view_counts(spark, base), "title", "views_estimate")
    total = sum(exact.values())
    for title, views in exact.items():
        if views >= 0.001 * total:
            assert title in est, title
    for title, value in est.items():
        assert abs(value - exact[title]) <= 0.01 * exact[title], (title, value, exact[title])


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_top_titles_respect_the_cut(spark, root, folder):
    base = f"{root}/{folder}"
    exact = _exact(rankings.article_view_counts(spark, base), "title", "views")
    third = sorted(exact.values(), reverse=True)[2]
    rows = approx.approx_top_articles(spark, base).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
    listed = {r["title"] for r in rows}
    for r in rows:
        assert abs(r["views_estimate"] - exact[r["title"]]) <= 0.01 * exact[r["title"]]
        assert exact[r["title"]] >= 0.98 * third
    for title, views in exact.items():
        if views > 1.02 * third:
            assert title in listed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_author_estimates(spark, root, folder):
    base = f"{root}/{folder}"
    exact = _exact(rankings.top_authors(spark, base), "author_name", "views")
    rows = approx.approx_top_authors(spark, base).collect()
    est = {r["author_name"]: r["views_estimate"] for r in rows}
    total = sum(exact.values())
    for name, views in exact.items():
        if views >= 0.001 * total:
            assert abs(est[name] - views) <= 0.01 * views
    ordered = sorted(rows, key=lambda r: r["rank"])
    assert [r["rank"] for r in ordered] == list(range(1, len(rows) + 1))
    assert all(a["views_estimate"] >= b["views_estimate"] for a, b in zip(ordered, ordered[1:]))


def test_daily_estimates_on_busy_days(spark, root):
    base = f"{root}/sf0.1"
    exact = {r["day"]: r for r in error_days.daily_request_summary(spark, base).collect()}
    est = {r["day"]: r for r in approx.approx_daily_request_summary(spark, base).collect()}
    assert set(est) <= set(exact)
    busy = [d for d, r in exact.items() if r["total"] >= 1000]
    assert busy
    for d in busy:
        r = exact[d]
        assert abs(est[d]["total_estimate"] - r["total"]) <= 0.02 * r["total"]
        assert abs(est[d]["error_pct_estimate"] - 100.0 * r["errors"] / r["total"]) <= 0.1


def test_sampled_daily_estimates_stay_close_on_busy_days(spark, root):
    base = f"{root}/sf0.1"
    exact = {r["day"]: r["total"] for r in error_days.daily_request_summary(spark, base).collect()}
    est = {r["day"]: r["total_estimate"] for r in approx.approx_daily_request_summary(spark, base, sample_fraction=0.5).collect()}
    assert set(est) <= set(exact)
    for day, total in exact.items():
        if total >= 1000:
            assert abs(est[day] - total) <= 0.1 * total

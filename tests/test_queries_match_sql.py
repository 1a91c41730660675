"""Every query with a reference SQL statement returns exactly that statement's rows."""

import pytest

from readership.plans import articles, error_days, links, rankings, readers, report, traffic, visits
from tests.oracle import assert_same_rows, duck_rows, spark_rows

CASES = [
    (rankings.views_by_slug, rankings.VIEWS_BY_SLUG_SQL),
    (rankings.top_articles, rankings.TOP_ARTICLES_SQL),
    (rankings.top_articles_compat, rankings.TOP_ARTICLES_COMPAT_SQL),
    (rankings.top_authors, rankings.TOP_AUTHORS_SQL),
    (rankings.top_authors_compat, rankings.TOP_AUTHORS_COMPAT_SQL),
    (rankings.article_view_counts, rankings.ARTICLE_VIEW_COUNTS_SQL),
    (rankings.views_per_article, rankings.VIEWS_PER_ARTICLE_SQL),
    (rankings.author_views_by_id, rankings.AUTHOR_VIEWS_BY_ID_SQL),
    (rankings.unmatched_view_paths, rankings.UNMATCHED_VIEW_PATHS_SQL),
    (rankings.articles_without_views, rankings.ARTICLES_WITHOUT_VIEWS_SQL),
    (rankings.authors_without_views, rankings.AUTHORS_WITHOUT_VIEWS_SQL),
    (rankings.view_match_summary, rankings.VIEW_MATCH_SUMMARY_SQL),
    (rankings.daily_views_by_article, rankings.DAILY_VIEWS_BY_ARTICLE_SQL),
    (rankings.daily_top_articles, rankings.DAILY_TOP_ARTICLES_SQL),
    (rankings.top_articles_in_period, rankings.TOP_ARTICLES_IN_PERIOD_SQL),
    (error_days.high_error_days, error_days.HIGH_ERROR_DAYS_SQL),
    (error_days.high_error_days_new_york, error_days.HIGH_ERROR_DAYS_NEW_YORK_SQL),
    (error_days.high_error_days_compat, error_days.HIGH_ERROR_DAYS_COMPAT_SQL),
    (error_days.daily_request_summary, error_days.DAILY_REQUEST_SUMMARY_SQL),
    (error_days.daily_status_counts, error_days.DAILY_STATUS_COUNTS_SQL),
    (error_days.error_paths_on_high_error_days, error_days.ERROR_PATHS_ON_HIGH_ERROR_DAYS_SQL),
    (report.report_sections, report.REPORT_SECTIONS_SQL),
    (report.traffic_report, report.TRAFFIC_REPORT_SQL),
    (report.database_to_report, report.TRAFFIC_REPORT_SQL),
    (report.traffic_report_compat, report.TRAFFIC_REPORT_COMPAT_SQL),
    (rankings.top_articles_by_author, rankings.TOP_ARTICLES_BY_AUTHOR_SQL),
    (rankings.daily_views_by_method, rankings.DAILY_VIEWS_BY_METHOD_SQL),
    (traffic.top_clients, traffic.TOP_CLIENTS_SQL),
    (traffic.hourly_request_profile, traffic.HOURLY_REQUEST_PROFILE_SQL),
    (rankings.crawler_excluded_top_articles, rankings.CRAWLER_EXCLUDED_TOP_ARTICLES_SQL),
    (error_days.error_incidents, error_days.ERROR_INCIDENTS_SQL),
    (visits.reader_visits, visits.READER_VISITS_SQL),
    (visits.next_article_reads, visits.NEXT_ARTICLE_READS_SQL),
    (links.campaign_article_views, links.CAMPAIGN_ARTICLE_VIEWS_SQL),
    (links.repaired_link_views, links.REPAIRED_LINK_VIEWS_SQL),
    (visits.visits_hit_by_incidents, visits.VISITS_HIT_BY_INCIDENTS_SQL),
    (readers.rolling_readers, readers.ROLLING_READERS_SQL),
    (readers.reader_retention, readers.READER_RETENTION_SQL),
    (traffic.unusual_hours, traffic.UNUSUAL_HOURS_SQL),
    (articles.article_scorecard, articles.ARTICLE_SCORECARD_SQL),
    (articles.article_search, articles.ARTICLE_SEARCH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, root, folder, job, sql):
    base = f"{root}/{folder}"
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(base, sql))

"""Schema-rule checks and landings return exactly their reference SQL rows."""

import pytest

from readership.plans import checks, landing
from tests.oracle import assert_same_rows, duck_rows, spark_rows

CASES = [
    (checks.not_null_violations, checks.NOT_NULL_VIOLATIONS_SQL),
    (checks.duplicate_log_ids, checks.DUPLICATE_LOG_IDS_SQL),
    (checks.duplicate_article_ids, checks.DUPLICATE_ARTICLE_IDS_SQL),
    (checks.duplicate_article_slugs, checks.DUPLICATE_ARTICLE_SLUGS_SQL),
    (checks.duplicate_author_ids, checks.DUPLICATE_AUTHOR_IDS_SQL),
    (checks.orphan_articles, checks.ORPHAN_ARTICLES_SQL),
    (checks.invalid_ips, checks.INVALID_IPS_SQL),
    (checks.quarantine_invalid_log_rows, checks.QUARANTINE_INVALID_LOG_ROWS_SQL),
    (checks.input_validation_summary, checks.INPUT_VALIDATION_SUMMARY_SQL),
    (landing.land_access_log, landing.LAND_ACCESS_LOG_SQL),
    (landing.fill_log_time, landing.FILL_LOG_TIME_SQL),
    (landing.fill_article_time, landing.FILL_ARTICLE_TIME_SQL),
    (landing.land_articles, landing.LAND_ARTICLES_SQL),
    (landing.land_authors, landing.LAND_AUTHORS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_reference_sql(spark, root, folder, job, sql):
    base = f"{root}/{folder}"
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(base, sql))

"""The outer-join results equal the plain SQL outer joins, row for row."""

import pytest

from readership.plans import joins
from tests.oracle import assert_same_rows, duck_rows, spark_rows

CASES = [
    (joins.log_articles_full_join, joins.LOG_ARTICLES_FULL_JOIN_SQL),
    (joins.articles_authors_full_join, joins.ARTICLES_AUTHORS_FULL_JOIN_SQL),
    (joins.authored_log_right_join, joins.AUTHORED_LOG_RIGHT_JOIN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_join_matches_reference_sql(spark, root, folder, job, sql):
    base = f"{root}/{folder}"
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(base, sql))

"""A small hand-made set of tables whose rows each probe one counting rule.

All names, slugs and requests here are made up for the tests.
"""

from datetime import datetime, timezone

from readership import schemas

AUTHORS = [
    (1, "Ada", None),  # two articles
    (2, "Bo", None),  # two articles
    (3, "Bo", None),  # a namesake: merges with author 2
    (4, "Cy", None),  # no articles
    (5, "Di", None),  # an article nobody reads
]

ARTICLES = [
    (1, 1, "Alpha", "alpha"),  # enough views for a thousands separator
    (2, 2, "Beta", "beta"),
    (3, 3, "Beta", "beta-2"),  # equal titles merge
    (4, 1, "Café", "café"),  # not ASCII
    (5, 5, "Unread", "unread"),  # no views
    (6, 2, "Delta", "delta"),  # loses the tie for third place to Café
]


def _utc(text):
    return None if text is None else datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


# (copies, path, status, time): each row is repeated `copies` times under new ids.
LOG_PATTERN = [
    (1200, "/article/alpha", "200 OK", "2016-07-01 12:00:00"),
    (1, "/article/alpha", "500 INTERNAL SERVER ERROR", "2016-07-01 12:00:00"),  # a view and an error
    (99, "/", "200 OK", "2016-07-02 02:30:00"),  # the previous day in New York
    (1, "/article/alpha", "404 NOT FOUND", "2016-07-02 12:00:00"),  # no view; the day is exactly 1%
    (791, "/", "200 OK", "2016-07-05 12:00:00"),
    (9, "/article/nope", "404 NOT FOUND", "2016-07-05 12:00:00"),  # the day is 1.125%
    (3, "/article/beta", "200 OK", "2016-08-01 12:00:00"),
    (2, "/article/beta-2", "200 OK", "2016-08-01 12:00:00"),
    (1, "/archive/beta", "301 MOVED PERMANENTLY", "2016-08-01 12:00:00"),  # the prefix is not checked
    (1, "/article/café", "200 OK", "2016-08-01 12:00:00"),
    (1, "/article/delta", "200 OK", "2016-08-01 12:00:00"),
    (1, "/articles/alpha", "200 OK", "2016-08-01 12:00:00"),  # slug '/alpha' matches nothing
    (1, None, "200 OK", "2016-08-01 12:00:00"),  # in the day's total, not a view
    (1, "/article/alpha", None, "2016-08-01 12:00:00"),  # counted nowhere
    (1, "/", "404 NOT FOUND", None),  # a request without a day
]


def log_rows(pattern=LOG_PATTERN, repeat_ids=()):
    rows = []
    next_id = 1
    for copies, path, status, time in pattern:
        for _ in range(copies):
            rows.append((next_id, path, "10.0.0.1", "GET", status, _utc(time)))
            next_id += 1
    # Re-delivered copies of some requests: same id, same values.
    by_id = {r[0]: r for r in rows}
    rows.extend(by_id[i] for i in repeat_ids)
    return rows


def write_tables(spark, folder, log=None, articles=None, authors=None):
    """Write the three tables as Parquet under ``folder`` and return ``folder``."""
    log = log_rows(repeat_ids=(1, 2, 1201, 1202, 2101)) if log is None else log
    articles = [(i, a, t, s, None, None, None) for i, a, t, s in (ARTICLES if articles is None else articles)]
    authors = AUTHORS if authors is None else authors
    spark.createDataFrame(log, schemas.ACCESS_LOG).write.parquet(f"{folder}/access_log.parquet")
    spark.createDataFrame(articles, schemas.ARTICLES).write.parquet(f"{folder}/articles.parquet")
    spark.createDataFrame(authors, schemas.AUTHORS).write.parquet(f"{folder}/authors.parquet")
    return folder

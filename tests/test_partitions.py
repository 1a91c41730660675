"""A larger log is dealt into more partitions, not into larger ones."""

from readership import schemas
from readership.operators import joins
from readership.operators.requests import drop_copies
from readership.operators.visits import with_visit


def test_partitions_grow_with_the_log(spark, scratch):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        _deals_into_more(spark, scratch)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def _deals_into_more(spark, scratch):
    spark.createDataFrame([(i, "/", "::1", "GET", "200 OK", None) for i in range(40)], schemas.ACCESS_LOG).repartition(
        40
    ).write.parquet(f"{scratch}/log")
    log = spark.read.schema(schemas.ACCESS_LOG).parquet(f"{scratch}/log")
    parts = log.rdd.getNumPartitions()
    assert parts > 2
    requests = drop_copies(log.select("id", "ip"))
    assert requests.rdd.getNumPartitions() > parts
    assert requests.count() == 40
    slots = log.selectExpr("ip", "id AS slot", "time AS first", "time AS last")
    assert with_visit(slots, log).rdd.getNumPartitions() > parts


def test_many_articles_are_hashed_instead_of_sorting_the_log(spark, monkeypatch):
    monkeypatch.setattr(joins, "FEW_ARTICLES", 1, raising=False)
    log = spark.createDataFrame([(i, f"/article/{'ab'[i % 2]}", None, "GET", "200 OK", None) for i in range(4)], schemas.ACCESS_LOG)
    articles = spark.createDataFrame([(1, 7, "A", "a", None, None, None), (2, 8, "C", "c", None, None, None)], schemas.ARTICLES)
    authors = spark.createDataFrame([(7, "Ann", None)], schemas.AUTHORS)
    joined = joins.authored_log_right_join(log, articles, authors)
    assert sorted((r.log_id, r.slug, r.author_name) for r in joined.collect()) == [(0, "a", "Ann"), (1, None, None), (2, "a", "Ann"), (3, None, None)]
    assert "ShuffledHashJoin" in joined._jdf.queryExecution().executedPlan().toString()

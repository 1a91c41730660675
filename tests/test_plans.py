"""The physical plans have the shape the scale design relies on."""

import re

import pytest

from readership.plans import articles, error_days, landing, rankings, report
from readership.sources.files import load_tables


def _plan(df) -> str:
    """The final (adaptive) physical plan, after running the query."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


@pytest.fixture(scope="module")
def base(root):
    return f"{root}/sf0.01"


def test_view_filters_are_pushed_and_the_scan_is_pruned(spark, base):
    text = _formatted(rankings.top_articles(spark, base))
    assert "PushedFilters: [IsNotNull(path), IsNotNull(status), Not(EqualTo(path,/)), Not(EqualTo(status,404 NOT FOUND))]" in text
    assert "ReadSchema: struct<id:bigint,path:string,status:string>" in text


def test_error_days_read_only_time_status_and_id(spark, base):
    text = _formatted(error_days.high_error_days(spark, base))
    assert "ReadSchema: struct<id:bigint,status:string,time:timestamp>" in text
    assert "IsNotNull(time)" in text and "IsNotNull(status)" in text


@pytest.mark.parametrize(
    "job",
    [rankings.top_articles, rankings.top_authors, error_days.high_error_days, report.report_sections],
)
def test_no_python_and_no_sort_based_aggregation(spark, base, job):
    plan = _plan(job(spark, base))
    for slow in ("BatchEvalPython", "ArrowEvalPython", "SortAggregate", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow not in plan, slow
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_top_articles_uses_distributed_top_k(spark, base):
    assert "TakeOrderedAndProject" in _plan(rankings.top_articles(spark, base))


def test_top_articles_counts_before_joining(spark, base):
    text = _formatted(rankings.top_articles(spark, base))
    join_at = text.index("Join")
    count_at = text.index("partial_count")
    assert count_at > join_at  # the count sits below the join in the printed tree


def test_landing_drops_copies_without_a_second_shuffle(spark, base):
    t = load_tables(spark, base)
    plan = _plan(landing.landed_requests(t.access_log))
    assert plan.count("Exchange rangepartitioning") == 1
    assert "Exchange hashpartitioning" not in plan
    assert "HashAggregate" not in plan  # copies collapse in a streaming sort-based pass


def test_period_ranking_pushes_the_time_range_into_the_scan(spark, base):
    text = _formatted(rankings.top_articles_in_period(spark, base, "2024-04-01", "2024-04-30"))
    assert "GreaterThanOrEqual(time,2024-04-01" in text and "LessThan(time,2024-05-01" in text


def test_daily_top_articles_limits_each_day_before_its_shuffle(spark, base):
    plan = _plan(rankings.daily_top_articles(spark, base))
    assert "WindowGroupLimit" in plan


def test_snapshot_reads_are_one_scan(spark, base, scratch):
    from readership.plans.landing import land_new_requests, read_landed_log

    log = load_tables(spark, base).access_log
    for lo, hi in ((0, 10000), (10000, 20000), (20000, 10**12)):
        land_new_requests(spark, log.where((log.id >= lo) & (log.id < hi)), scratch + "/landed")
    plan = _plan(read_landed_log(spark, scratch + "/landed"))
    assert plan.count("FileScan parquet") == 1


def test_period_ranking_prunes_day_partitions_of_a_landed_log(spark, base, scratch):
    from readership.operators import views as v

    landed = landing.land_access_log(spark, base, scratch + "/landed")
    period = v.views_by_slug_in_period(landed, "2024-04-01", "2024-04-30")
    text = _formatted(period)
    assert "PartitionFilters: [isnotnull(day" in text and "2024-04-30" in text
    exact = v.views_by_slug_in_period(load_tables(spark, base).access_log, "2024-04-01", "2024-04-30")
    assert sorted(period.collect()) == sorted(exact.collect())


def test_scorecard_shuffles_no_request_with_both_slug_and_time(spark, base):
    text = articles.article_scorecard(spark, base)._jdf.queryExecution().executedPlan().toString()
    shuffled = re.findall(r"Exchange hashpartitioning\(id#.*REPARTITION.*\n.*Project \[(.*)\]", text)
    assert len(shuffled) == 3
    assert not [columns for columns in shuffled if "slug" in columns and " time#" in columns]

"""Streams count every request of a day that is still open."""

from datetime import datetime, timezone

from readership import schemas
from readership.sources.snapshots import SnapshotTable
from readership.streaming import jobs


def test_a_late_request_counts_until_its_day_is_final(spark, scratch):
    def arrive(*requests):
        rows = [(i, "/", None, "GET", status, datetime(2024, 5, day, hour, tzinfo=timezone.utc)) for i, day, hour, status in requests]
        spark.createDataFrame(rows, schemas.ACCESS_LOG).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        stream = jobs.read_log_stream(spark, f"{scratch}/log")
        jobs.start_watermarked_daily_errors(stream, f"{scratch}/days", f"{scratch}/progress").awaitTermination()

    arrive((1, 1, 2, "200 OK"), (2, 1, 20, "200 OK"))
    arrive((3, 1, 10, "404 NOT FOUND"), (1, 1, 2, "200 OK"), (4, 1, 23, "200 OK"))
    arrive((5, 3, 0, "200 OK"))
    arrive((6, 3, 1, "200 OK"), (7, 1, 5, "200 OK"))
    found = [(r.day.day, r.total, r.errors) for r in spark.read.parquet(f"{scratch}/days").collect()]
    assert found == [(1, 4, 1)]


def test_folding_changes_leaves_the_current_values(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "FOLD_EVERY", 2)
    when = datetime(2024, 5, 1, tzinfo=timezone.utc)
    for sitting in range(5):
        rows = [(10 * sitting + i, f"/article/{i % (sitting + 1)}", None, "GET", "200 OK", when) for i in range(6)]
        spark.createDataFrame(rows, schemas.ACCESS_LOG).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        counts = jobs.slug_counts_stream(jobs.read_log_stream(spark, f"{scratch}/log"))
        jobs.start_change_table(counts, ["slug"], f"{scratch}/views", f"{scratch}/progress").awaitTermination()
    expected = {str(n): sum(i % (sitting + 1) == n for sitting in range(5) for i in range(6)) for n in range(5)}
    assert {r.slug: r.views for r in jobs.latest_rows(spark, f"{scratch}/views", ["slug"]).collect()} == expected
    table = SnapshotTable(spark, f"{scratch}/views", None)
    assert [c["op"] for c in table.commits()].count("replace") == 2
    # The four keys of the first four batches, folded, and the five changed by the last one.
    assert table.read().count() == 9


def test_landing_leaves_out_what_the_table_has(spark, scratch):
    def arrive(sitting, *requests):
        rows = [(i, f"/{i}", None, "GET", "200 OK", day and datetime(2024, 5, day, tzinfo=timezone.utc)) for i, day in requests]
        spark.createDataFrame(rows, schemas.ACCESS_LOG).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        # Each sitting has its own progress, so all files are read again.
        stream = jobs.read_log_stream(spark, f"{scratch}/log")
        jobs.start_landing(stream, f"{scratch}/landed", f"{scratch}/progress-{sitting}").awaitTermination()

    arrive(1, (1, 1), (2, 1), (3, None), (2, 1))
    arrive(2, (4, 2), (1, 1), (3, None), (5, None))
    landed = jobs.landed_log_table(spark, f"{scratch}/landed").read()
    assert sorted((r.id, r.path, r.day and r.day.day) for r in landed.collect()) == [
        (1, "/1", 1), (2, "/2", 1), (3, "/3", None), (4, "/4", 2), (5, "/5", None)
    ]

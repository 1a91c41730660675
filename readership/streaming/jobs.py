"""Structured Streaming jobs over the request log as it arrives.

The log is read as a stream of Parquet files with the fixed schema.  Copies
of a request may arrive in different micro-batches, so every job that counts drops
copies with streaming deduplication on ``id``, whose state lives in the
state store and is checkpointed: a restart neither loses nor double counts a
request.  (That state holds one entry per request id; on a large cluster
use the RocksDB state store provider so it spills to local disk.)  Late
rows are never dropped except by the watermarked job, whose purpose is to
drop them.

Outputs:

* Running aggregates (per day, per slug) run in update
  mode and append each micro-batch's changed rows, tagged with the batch id,
  to a change table.  The current result is the latest row per key.  A
  micro-batch that is re-run after a failure finds its commit and adds nothing.
  From time to time the changes are folded into one row per key, so the table
  grows with the keys and not with the time the stream has run.
* Landing commits each micro-batch once to the landed log table.  It keeps no
  state: what the table already has is left out.
* The watermarked daily errors run in append mode into Spark's file sink,
  whose own commit log makes each micro-batch visible exactly once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from readership import schemas
from readership.functions import above_error_rate, error_bp, is_error, is_view, local_day, slug_of
from readership.plans.landing import landed_log_table, unlanded_requests
from readership.sources.snapshots import SnapshotTable

BATCH_ID = "batch_id"
#: Micro-batches after which a change table is folded.
FOLD_EVERY = 100


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The request log under ``path`` (a folder or glob of Parquet files) as a stream."""
    reader = spark.readStream.schema(schemas.ACCESS_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


# Running aggregates ---------------------------------------------------------


def daily_counts_stream(log_stream: DataFrame, tz: str = "UTC") -> DataFrame:
    """Running ``day, total, errors`` over distinct requests with a time and a status."""
    rows = log_stream.where(F.col("time").isNotNull() & F.col("status").isNotNull()).select(
        "id", local_day("time", tz).alias("day"), is_error().alias("is_error")
    )
    return rows.dropDuplicates(["id"]).groupBy("day").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_error")).alias("errors")
    )


def _view_stream(log_stream: DataFrame) -> DataFrame:
    return log_stream.where(is_view()).select("id", slug_of().alias("slug")).dropDuplicates(["id"])


def slug_counts_stream(log_stream: DataFrame) -> DataFrame:
    """Running ``slug, views``, counted before anything is joined: a hot article is one row of state.

    The rankings join the current counts to articles and authors when they are read.
    """
    return _view_stream(log_stream).groupBy("slug").agg(F.count(F.lit(1)).alias("views"))


def start_change_table(
    aggregate: DataFrame,
    keys: list[str],
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate with one row per ``keys`` in update mode, appending each batch's changed rows."""
    table = SnapshotTable(aggregate.sparkSession, output_path, None)

    def append_changes(changed: DataFrame, batch_id: int) -> None:
        table.append(changed.withColumn(BATCH_ID, F.lit(batch_id).cast("long")), label=f"{checkpoint_path}#{batch_id}")
        if (batch_id + 1) % FOLD_EVERY == 0:
            seen = table.commits()
            table.replace(_latest(table.read(), keys), seen=seen)

    writer = aggregate.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer.foreachBatch(append_changes), available_now, interval).start()


def _latest(changes: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in changes.columns if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def latest_rows(spark: SparkSession, output_path: str, keys: list[str], schema=None) -> DataFrame:
    """The current value of each key in a change table: its row from the latest batch."""
    return _latest(SnapshotTable(spark, output_path, schema).read(), keys).drop(BATCH_ID)


# Results from the current values ------------------------------------------------


def daily_summary_from(latest_daily: DataFrame) -> DataFrame:
    """``day, total, errors, error_bp`` for days with a counted request."""
    return latest_daily.where(F.col("total") > 0).select("day", "total", "errors", error_bp().alias("error_bp"))


def high_error_days_from(latest_daily: DataFrame, threshold_pct=1) -> DataFrame:
    """Days whose current counts pass the error threshold."""
    return daily_summary_from(latest_daily).where(above_error_rate(threshold_pct=threshold_pct))


# Append-mode jobs ------------------------------------------------------------------


def start_landing(
    log_stream: DataFrame,
    table_path: str,
    checkpoint_path: str,
    tz: str = "UTC",
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Land distinct requests in the same day-partitioned table as the batch landing jobs.

    Every micro-batch is one commit, laid out by day.  A batch that is run again
    after a failure finds its commit and adds nothing.
    """
    table = landed_log_table(log_stream.sparkSession, table_path)

    def land(batch: DataFrame, batch_id: int) -> None:
        seen = table.commits()
        fresh = unlanded_requests(batch, table.read(), tz)
        table.append(fresh, id_column="id", seen=seen, label=f"{checkpoint_path}#{batch_id}")

    writer = log_stream.writeStream.option("checkpointLocation", checkpoint_path)
    return _trigger(writer.foreachBatch(land), available_now, interval).start()


def watermarked_daily_errors(log_stream: DataFrame, lateness: str = "6 hours") -> DataFrame:
    """Per-day totals and errors, final once the watermark passes the day's end.

    A day is final once the latest time seen is ``lateness`` past its end.  It
    is then emitted, once, and requests that arrive even later are dropped;
    until then every request counts, however late.  Copies may arrive in
    different batches.  Days are UTC days (event-time windows of one day).
    """
    rows = log_stream.where(F.col("time").isNotNull() & F.col("status").isNotNull())
    dated = rows.withWatermark("time", lateness).select("id", "status", F.window("time", "1 day").alias("w"))
    daily = dated.dropDuplicates(["id", "w"]).groupBy("w").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(is_error()).alias("errors")
    )
    return daily.select(local_day("w.start").alias("day"), "total", "errors", error_bp().alias("error_bp"))


def start_watermarked_daily_errors(
    log_stream: DataFrame,
    output_path: str,
    checkpoint_path: str,
    lateness: str = "6 hours",
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    writer = (
        watermarked_daily_errors(log_stream, lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .option("path", output_path)
    )
    return _trigger(writer, available_now, interval).start()

"""Numbering sorted rows: top-k cuts and gap-free ranks over whole results.

``top_k`` keeps the first k rows with Spark's distributed top-k
(``TakeOrderedAndProject``: a k-row heap per partition, then a merge), so only
k rows per partition ever move.

``rank_all`` numbers an unbounded result without gathering it into one task:
rows are range-partitioned on the sort keys and sorted inside each
partition; each row's rank is its position in its partition plus the number
of rows in earlier partitions.  The per-partition counts form a table with
one row per partition, the only thing broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readership.sources.workspace import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's position in its partition in the low 33 bits


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order), numbered 1..k as ``rank``."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def rank_small(df: DataFrame, order: list[Column]) -> DataFrame:
    """``rank`` 1..n over a result whose size has a fixed bound (such as one row per day)."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def rank_all(df: DataFrame, order: list[Column], num_partitions: int | None = None) -> DataFrame:
    """``rank`` 1..n in ``order`` (which must be total) over a result of any size.

    The rows and the partition sizes must come from the same range shuffle,
    whose bounds are sampled anew each time it runs.  So the numbered rows are
    written to the checkpoint folder once, and both are read from there.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = cut_lineage(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_row_id"), _LOCAL_BITS))
        .withColumn("_pos", F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    ranked = numbered.join(F.broadcast(offsets), "_part").withColumn(
        "rank", (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long")
    )
    return ranked.drop("_row_id", "_part", "_pos", "_offset")

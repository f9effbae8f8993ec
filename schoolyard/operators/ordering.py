"""Running totals over a global order without a single-partition window.

A window with no ``PARTITION BY`` (or one partitioned only by a low-cardinality
column such as the feed name) moves every row into one task. Here the rows are
range-partitioned on the ordering instead, summed locally inside each range, and
each range is shifted by the totals of the ranges before it. Only the per-range
totals - one row per range and group, a number fixed by the partition count, not
by the data - are combined across ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    by: Sequence[str] = (),
    out: str = "running_total",
    ranges: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows up to and including this one.

    Rows are ordered by ``order`` (ascending, which must be unique within ``by``)
    and the sum restarts for each combination of ``by``.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by, order = list(by), list(order)
    # Range bounds come from a sample, so they are drawn once and kept.
    ranged = df.repartitionByRange(n, *by, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("_range", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ranged = ranged.withColumn("_local", F.sum(F.col(value)).over(local))
    totals = ranged.groupBy(*by, "_range").agg(F.sum(value).alias("_range_total"))
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_range_total").over(before), F.lit(0)))
    # One row per (group, range): bounded by the partition count, safe to broadcast.
    offsets = F.broadcast(offsets.select(*by, "_range", "_offset"))
    joined = ranged.join(offsets, [*by, "_range"], "left")
    return joined.withColumn(out, (F.col("_local") + F.col("_offset")).cast("bigint")).drop(
        "_range", "_local", "_offset"
    )

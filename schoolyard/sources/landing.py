"""The landing zone: every received file, with its CSV lines or its JSON body.

A landing zone is four Parquet tables in one folder:

* ``landing_files`` - one row per received file (``file_name``, ``dataset``,
  ``received_at``, ``header``); ``received_at`` orders the loads.
* ``roster_rows`` / ``attendance_rows`` - one row per CSV data line, every field as
  the raw text received, keyed by ``file_name`` and ``line_no``.
* ``assessment_docs`` - one row per JSON document with its whole ``body``.

Only the columns a job needs are selected, so Parquet column pruning and
predicate pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Compressed bytes that one task reads from a table or a shuffle. Sorting their rows takes many times as much memory.
TASK_BYTES = 16 << 20
#: Shuffle partitions for each split of the largest table. Its rows take about five times as much room in a shuffle.
PARTS_PER_SPLIT = 8

LANDING_TABLES = ("landing_files", "roster_rows", "attendance_rows", "assessment_docs")


@dataclass(frozen=True)
class Landing:
    """The four landing tables as lazy DataFrames."""

    files: DataFrame
    roster: DataFrame
    attendance: DataFrame
    docs: DataFrame

    def feed_files(self, dataset: str) -> DataFrame:
        """Files of one feed with their load order columns and CSV header."""
        return self.files.where(F.col("dataset") == dataset).select(
            "file_name", "dataset", "received_at", "header"
        )

    def restrict(self, files: DataFrame) -> "Landing":
        """The same landing zone limited to the files listed in ``files``."""
        keys = files.select("file_name")
        return Landing(
            files=self.files.join(keys, "file_name", "left_semi"),
            roster=self.roster.join(keys, "file_name", "left_semi"),
            attendance=self.attendance.join(keys, "file_name", "left_semi"),
            docs=self.docs.join(keys, "file_name", "left_semi"),
        )

    def received_before(self, cutoff) -> "Landing":
        """Files received strictly before ``cutoff`` (a timestamp literal or column)."""
        return self.restrict(self.files.where(F.col("received_at") < F.lit(cutoff)))

    def received_from(self, cutoff) -> "Landing":
        """Files received at or after ``cutoff``."""
        return self.restrict(self.files.where(F.col("received_at") >= F.lit(cutoff)))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread a scan that has fewer input splits than the cluster has cores.

    A Parquet row group cannot be split, so a table stored as one small file is
    read by one task, and all parsing before the first shuffle would run on one
    core. Such an input is hash-partitioned by ``keys`` (deterministic, so a retried
    task sees the same rows); a large table, already read in many splits, is
    returned unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target, *keys) if df.rdd.getNumPartitions() < target else df


def limit_tasks(spark: SparkSession) -> None:
    """Let a larger shuffle have more tasks, not larger ones, so that the rows that one task sorts stay few.

    Local reads of a shuffle are off: they share out its map outputs by number, whatever their size.
    """
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(TASK_BYTES))
    spark.conf.set("spark.sql.adaptive.localShuffleReader.enabled", "false")


def divide_shuffles(table: DataFrame) -> None:
    """Have shuffles of the session divided finely enough for the rows of ``table``.

    Small partitions are joined up to :data:`TASK_BYTES` when they are read, but large ones
    are not split, so a fixed number of them would let tasks grow with the table.
    """
    conf = table.sparkSession.conf
    parts = max(int(conf.get("spark.sql.shuffle.partitions")), PARTS_PER_SPLIT * table.rdd.getNumPartitions())
    conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(parts))


def read_landing(spark: SparkSession, folder: str) -> Landing:
    """Read a landing zone stored as ``<folder>/<table>.parquet``.

    From here on, tasks of the session read about :data:`TASK_BYTES` each.
    """
    limit_tasks(spark)
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(TASK_BYTES))

    def table(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

    attendance = table("attendance_rows")
    divide_shuffles(attendance)
    # Only the inputs whose rows are expensive to parse (attendance lines, JSON
    # documents) are worth spreading; the file list and roster are small.
    return Landing(
        files=table("landing_files"),
        roster=table("roster_rows"),
        attendance=spread(attendance, "file_name", "line_no"),
        docs=spread(table("assessment_docs"), "file_name"),
    )

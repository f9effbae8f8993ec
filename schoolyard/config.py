"""Session settings these jobs are written for.

Apply them when building the session, for example::

    builder = SparkSession.builder
    for k, v in recommended_conf(total_cores=8000).items():
        builder = builder.config(k, v)

* Adaptive execution re-plans at every shuffle: it coalesces small partitions,
  turns a join into a broadcast only after measuring the small side, and splits a
  skewed join partition (a placeholder student holding a tenth of all attendance)
  into several tasks.
* ``spark.sql.shuffle.partitions`` starts high (about three partitions per core) so
  the largest shuffle - attendance rows by ``attendance_id`` - keeps each
  partition near the advisory size; adaptive execution merges what is left small.
* ``spark.checkpoint.dir`` must name a folder every executor can reach; loads and
  warehouse writes stage their results there.
"""

from __future__ import annotations


def recommended_conf(total_cores: int, advisory_partition_mb: int = 128) -> dict[str, str]:
    """Spark settings for a cluster with ``total_cores`` executor cores."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{advisory_partition_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{2 * advisory_partition_mb}m",
        "spark.sql.shuffle.partitions": str(max(8, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": f"{advisory_partition_mb}m",
        "spark.sql.session.timeZone": "UTC",
    }

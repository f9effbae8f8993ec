"""Look rows up in another table when a few keys hold a large share of them.

A placeholder student can own a third of all marks. A plain shuffle join sends these rows
to one task. If the other table is small, every executor gets a copy of it and the rows stay
where they are. Else the heavy keys are counted first, and the rows of each are dealt over all
tasks, where copies of the key's row in the other table meet them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is heavy when it holds more than one row in this many.
HEAVY_ONE_IN = 500
#: Rows that a table of keys and one or two short columns may have to be copied to every executor: about 100 bytes each.
COPIED_ROWS = 2_000_000


def is_small(table: DataFrame) -> bool:
    """Whether every executor can hold ``table``, which has few and short columns. Its rows are counted now."""
    return table.count() <= COPIED_ROWS


def copied_if_small(table: DataFrame) -> DataFrame:
    """``table``, marked to be copied to every executor if it is small. A join with it then moves no other row."""
    return F.broadcast(table) if is_small(table) else table


def heavy_keys(rows: DataFrame, key: str, one_in: int = HEAVY_ONE_IN) -> DataFrame:
    """The keys that hold more than one row in ``one_in``: always fewer than ``one_in`` keys."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("_n") * one_in > total).select(key)


def join_skewed(
    rows: DataFrame, other: DataFrame, key: str, deal_by: str, how: str = "left", one_in: int = HEAVY_ONE_IN
) -> DataFrame:
    """``rows.join(other, key, how)`` with the rows of heavy keys, and those without a key, dealt over many tasks.

    ``how`` is a join that keeps or drops rows of ``rows`` alone (inner, left, left_semi or
    left_anti). ``deal_by`` is a column of ``rows`` that tells rows of one key apart. ``rows``
    is read twice, so store it first if it is expensive.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Fewer than `one_in` rows, whatever the size of the data.
    heavy = F.broadcast(heavy_keys(rows, key, one_in).withColumn("_heavy", F.lit(True)))

    def marked(df: DataFrame, part: Column) -> DataFrame:
        return df.join(heavy, key, "left").withColumn("_part", part).drop("_heavy")

    dealt = F.when(F.col("_heavy") | F.col(key).isNull(), F.pmod(F.xxhash64(deal_by), F.lit(parts)).cast("int")).otherwise(0)
    copies = F.explode(F.when(F.col("_heavy"), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0))))
    return marked(rows, dealt).join(marked(other, copies), [key, "_part"], how).drop("_part")


def look_up(rows: DataFrame, other: DataFrame, key: str, deal_by: str, how: str = "left") -> DataFrame:
    """:func:`join_skewed`, but ``rows`` are not moved if ``other`` is small.

    ``other`` is read twice, so store it first if it is expensive.
    """
    if is_small(other):
        return rows.join(F.broadcast(other), key, how)
    return join_skewed(rows, other, key, deal_by, how)

"""Mix sources of text to target weights.

Every document gets a random key by hashing. The rows are range-sorted by source and key,
and distributed prefix sums of their sizes give each row its place in its source. A source's
budget then covers the documents up to one place, and all of them again for every full
repeat. A source of any size is dealt over many ranges, so none has to fit in a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolyard.operators.ordering import running_total

BLANKS = r"\x20\x09-\x0D"


def word_count(text: str) -> Column:
    """Words between blanks of a text column; null has none."""
    # One letter stands for each word, so that a long text makes no long array.
    letters = F.regexp_replace(text, f"[{BLANKS}]*+[^{BLANKS}]++", "x")
    return F.coalesce(F.length(F.rtrim(letters, F.lit(" \t\n\x0b\f\r"))), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """``_source, source_size, target`` from ``_source, source_size``.

    The sources in ascending order take the weights in turn and share the budget by them. What
    is over ``most`` times a source's size is shared anew among the others, until none is over.
    """
    cycle = F.array(*[F.lit(w) for w in weights])
    numbered = running_total(sizes.withColumn("_one", F.lit(1)), "_one", ["_source"], out="_nth")
    limit, weight = most * F.col("source_size"), F.get(cycle, ((F.col("_nth") - 1) % len(weights)).cast("int"))
    aims = numbered.select("_source", "source_size", limit.alias("_limit"), weight.alias("_weight")).checkpoint()
    budget = share * (aims.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, None  # what a weight of 1 gets
    while level != before:
        is_full = F.col("_limit") < F.col("_weight") * level
        full, open_weights = aims.agg(F.sum(F.when(is_full, F.col("_limit"))), F.sum(F.when(~is_full, F.col("_weight")))).first()
        level, before = (budget - (full or 0)) / open_weights if open_weights else level, level
    return aims.select("_source", "source_size", F.least("_limit", F.col("_weight") * level).alias("target"))


def mix(docs: DataFrame, size: Column, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        seed: int = 0, key: str = "doc_id", source: str = "source") -> DataFrame:
    """All rows with ``size, source_size, target`` and ``taken``, in random order within a source.

    The mix has ``share`` times the size of all documents. Its sources have the ``weights``
    in turn, by ascending name with null last, but none is taken more than ``most`` times.
    ``taken`` is how much of a document the mix holds, repeats counted: a multiple of its
    size, but for the one at which a source's budget ends. A null ``size`` counts as 0, and a
    row of size 0 takes part in nothing. The same rows give the same mix; rows that agree in
    key and size may swap places. An empty table gives no rows. Input columns with the names
    of the new ones are replaced.
    """
    rows = docs.withColumn("size", F.coalesce(size, F.lit(0)).cast("long"))
    # The letter in front keeps the order, and leaves the null source last.
    rows = rows.withColumn("_source", F.coalesce(F.concat(F.lit("a"), F.col(source).cast("string")), F.lit("b")))
    rows = rows.withColumn("_random", F.xxhash64(F.lit(seed), key, "size"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The ranges come from a sample, so they are drawn once and kept.
    ranged = rows.repartitionByRange(n, "_source", "_random").withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = ranged.groupBy("_source", "_range").agg(F.sum("size").alias("_sum")).checkpoint()
    # A source has one row for each of its ranges, so no more than there are partitions.
    before = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    aims = targets(sums.groupBy("_source").agg(F.sum("_sum").alias("source_size")), weights, share, most)
    places = ranges.drop("_sum").join(aims, "_source")
    order = Window.partitionBy("_source", "_range").orderBy("_random", key, "size").rowsBetween(Window.unboundedPreceding, 0)
    # The join's partitioning also serves the window.
    placed = ranged.drop("source_size", "target", "taken").join(places, ["_source", "_range"])
    start = F.col("_before") + F.sum("size").over(order) - F.col("size")
    budget = F.round("target").cast("long")
    repeats = F.coalesce(F.call_function("div", budget, F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    last = F.greatest(F.lit(0), F.least(F.col("size"), budget - repeats * F.col("source_size") - start))
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "taken")]
    return placed.select(*kept, "size", "source_size", "target", (repeats * F.col("size") + last).cast("long").alias("taken"))


def copies(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The mix itself: a row for each time that a document is taken, numbered by ``copy`` from 0.

    Its last copy may end early, after a whole word.
    """
    words = F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    rows = mixed.where("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), words - 1)))
    left = (F.col("taken") - F.col("copy") * F.col("size")).cast("int")
    start = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(f"[{BLANKS}]*+[^{BLANKS}]++"), 0), 1, left), "")
    return rows.withColumn(text, F.when(left < F.col("size"), start).otherwise(F.col(text)))

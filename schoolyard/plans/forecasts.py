"""Forecasts from the student summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expected_absence(students: DataFrame) -> DataFrame:
    """Each student's expected share of absent days, from the days on record.

    ``students`` has ``student_id``, ``class_id``, ``days`` and ``absent``. A short record says
    little, so each student's own rate is drawn towards the rate of all. How far follows from
    how much the students differ beyond chance: it is as if each had ``weight`` more days at
    the common rate, which is the mean of a beta-binomial model fitted by its moments.
    Students without a record get the common rate, and 0 is forecast where nobody has one.
    """
    days, absent = F.col("days").cast("double"), F.col("absent").cast("double")
    sums = students.where("days > 0").agg(F.struct(
        F.count(F.lit(1)).alias("k"), F.sum(days).alias("n"), F.sum(days * days).alias("n2"),
        F.sum(absent).alias("a"), F.sum(absent * absent / days).alias("a2"))).scalar()
    s = students.withColumn("_s", sums)
    k, n, n2, a, a2 = (F.col(f"_s.{c}") for c in ("k", "n", "n2", "a", "a2"))
    one = F.lit(1.0)
    # Variance between students and within them, as in a one-way analysis of variance.
    between = (a2 - a * a / n) / F.greatest(k - 1, one)
    within = (a - a2) / F.greatest(n - k, one)
    typical = (n - n2 / n) / F.greatest(k - 1, one)
    shared = F.least(F.greatest((between - within) / F.greatest(between + (typical - 1) * within, F.lit(1e-9)), F.lit(1e-4)), one)
    s = s.withColumn("_weight", (one - shared) / shared).withColumn("_rate", F.coalesce(F.try_divide(a, n), F.lit(0.0)))
    own = F.try_divide(absent + F.col("_weight") * F.col("_rate"), days + F.col("_weight"))
    return s.select(
        "student_id", "class_id", F.col("days").cast("int").alias("history_days"),
        F.coalesce(F.when(F.col("days") > 0, own), F.col("_rate")).alias("expected_absence_rate"))

"""Gold: per-class-day metrics (the flagship) and the per-student summary.

Both tables are built from the facts by aggregating **before** joining: each fact is
first reduced to one row per student and day, which collapses a hot placeholder
student's thousands of badge scans into one row per day and makes every later
distinct count a plain count. Facts may come with their class or without; without,
the class is looked up for the student-days, never for the rows. Each
aggregate is a hash aggregate with a map-side partial step, so no group - a hot
class-day or student included - is ever gathered raw into one task. The facts are
never joined to each other row by row (that would multiply counts); the small
per-key aggregates are joined instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolyard.functions.columns import ABSENT, exact_mean_2dp, exact_sum, mean_of_sum_2dp, ratio_2dp
from schoolyard.schemas import CLASS_DAY_COLUMNS, STUDENT_SUMMARY_COLUMNS


def _student_keys(facts: DataFrame) -> list[str]:
    return [c for c in ("class_id", "student_id") if c in facts.columns]


def _with_class(student_days: DataFrame, dim: DataFrame) -> DataFrame:
    """The student-days of known classes, with the class."""
    if "class_id" not in student_days.columns:
        student_days = student_days.join(dim.select("student_id", "class_id"), "student_id")
    return student_days.where(F.col("class_id").isNotNull())


def attendance_student_days(fact_attendance: DataFrame) -> DataFrame:
    """One row per student and day with attendance: was the student marked
    present, and absent, that day (both can be true)."""
    return (
        fact_attendance.where(F.col("student_id").isNotNull())
        .groupBy(*_student_keys(fact_attendance), F.col("attendance_date").alias("date"))
        .agg(
            F.max(F.col("is_present").cast("int")).alias("present"),
            F.max((F.col("status") == F.lit(ABSENT)).cast("int")).alias("absent"),
        )
    )


def assessment_student_days(fact_assessments: DataFrame) -> DataFrame:
    """One row per student and day with assessments: their number and exact sum of percentages."""
    return (
        fact_assessments.where(F.col("student_id").isNotNull())
        .groupBy(*_student_keys(fact_assessments), F.col("assessment_date").alias("date"))
        .agg(F.count("score_percentage").alias("assessments"), exact_sum(F.col("score_percentage")).alias("total"))
    )


def class_sizes(dim: DataFrame) -> DataFrame:
    """Active students per class."""
    return dim.where(F.col("is_active")).groupBy("class_id").agg(F.count(F.lit(1)).alias("total_students"))


def class_daily_performance(
    dim: DataFrame,
    fact_attendance: DataFrame,
    fact_assessments: DataFrame,
    student_days: DataFrame | None = None,
) -> DataFrame:
    """Per class and day: class size, attendance counts and rate, assessment counts
    and mean score percentage. A class-day exists when it has attendance or an
    assessment; the missing side is zero. Facts without a class are left out."""
    days = student_days if student_days is not None else attendance_student_days(fact_attendance)
    att = (
        _with_class(days, dim)
        .groupBy("class_id", "date")
        .agg(
            F.count(F.lit(1)).alias("students_with_attendance"),
            F.sum("present").alias("present_count"),
            F.sum("absent").alias("absent_count"),
        )
    )
    asm = (
        _with_class(assessment_student_days(fact_assessments), dim)
        .groupBy("class_id", "date")
        .agg(
            F.count(F.lit(1)).alias("students_with_assessment"),
            F.sum("assessments").alias("assessment_count"),
            mean_of_sum_2dp(F.sum("total").cast("decimal(30,0)"), F.sum("assessments")).alias("avg_score"),
        )
    )
    days_all = att.join(asm, ["class_id", "date"], "full")
    out = days_all.join(class_sizes(dim), "class_id", "left")
    zero = F.lit(0)
    return out.select(
        "class_id",
        "date",
        F.coalesce("total_students", zero).cast("int").alias("total_students"),
        F.coalesce("students_with_attendance", zero).cast("int").alias("students_with_attendance"),
        F.coalesce("present_count", zero).cast("int").alias("present_count"),
        F.coalesce("absent_count", zero).cast("int").alias("absent_count"),
        F.coalesce(ratio_2dp(F.col("present_count"), F.col("students_with_attendance")), zero)
        .cast("decimal(5,2)")
        .alias("attendance_rate"),
        F.coalesce("students_with_assessment", zero).cast("int").alias("students_with_assessment"),
        F.coalesce("assessment_count", zero).cast("int").alias("assessment_count"),
        F.coalesce(F.col("avg_score"), zero).cast("decimal(5,2)").alias("avg_score"),
    ).select(*CLASS_DAY_COLUMNS)


def student_performance_summary(
    dim: DataFrame,
    fact_attendance: DataFrame,
    fact_assessments: DataFrame,
    student_days: DataFrame | None = None,
) -> DataFrame:
    """Per student of the dimension: all-time attendance days, present and absent
    days and rate; assessment count, mean percentage and lowest and highest raw
    score. Counts are 0 and the rest null for a student without facts."""
    days = student_days if student_days is not None else attendance_student_days(fact_attendance)
    att = days.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("total_attendance_days"),
        F.sum("present").alias("present_days"),
        F.sum("absent").alias("absent_days"),
    )
    asm = (
        fact_assessments.where(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(
            F.count(F.lit(1)).alias("total_assessments"),
            exact_mean_2dp(F.col("score_percentage")).alias("avg_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
    )
    base = dim.select("student_id", "class_id", "student_name")
    out = base.join(att, "student_id", "left").join(asm, "student_id", "left")
    zero = F.lit(0)
    return out.select(
        "student_id",
        "class_id",
        "student_name",
        F.coalesce("total_attendance_days", zero).cast("int").alias("total_attendance_days"),
        F.coalesce("present_days", zero).cast("int").alias("present_days"),
        F.coalesce("absent_days", zero).cast("int").alias("absent_days"),
        ratio_2dp(F.col("present_days"), F.col("total_attendance_days")).alias("attendance_rate"),
        F.coalesce("total_assessments", zero).cast("int").alias("total_assessments"),
        F.col("avg_score").cast("decimal(5,2)").alias("avg_score"),
        F.col("min_score").cast("int").alias("min_score"),
        F.col("max_score").cast("int").alias("max_score"),
    ).select(*STUDENT_SUMMARY_COLUMNS)


def approx_class_day_students(
    dim: DataFrame, fact_attendance: DataFrame, fact_assessments: DataFrame, log_size: int = 14
) -> DataFrame:
    """Estimated distinct attending and assessed students per class-day.

    Each class-day keeps a HyperLogLog sketch of at most ``2 ** log_size`` buckets, merged
    map-side and at the reducer, so memory per group does not grow with the number of
    students. A sketch lists its first values one by one, which makes small counts
    exact; for large ones the standard error is below 1%. Facts without a class are
    reduced to student-days before it is looked up.
    """
    students = F.hll_sketch_estimate(F.hll_sketch_agg("student_id", log_size))
    att = (
        _with_class(attendance_student_days(fact_attendance), dim)
        .groupBy("class_id", "date")
        .agg(students.alias("a"))
    )
    asm = (
        _with_class(assessment_student_days(fact_assessments), dim)
        .groupBy("class_id", "date")
        .agg(students.alias("s"))
    )
    j = att.join(asm, ["class_id", "date"], "full")
    return j.select(
        "class_id",
        "date",
        F.coalesce("a", F.lit(0)).cast("double").alias("est_students_with_attendance"),
        F.coalesce("s", F.lit(0)).cast("double").alias("est_students_with_assessment"),
    )

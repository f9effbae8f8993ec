"""Silver: the cleaned student dimension and the two facts, plus their rejects.

* ``dim_students`` fills missing text with ``UNKNOWN`` and a missing grade with 0,
  standardizes the enrollment status (trimmed, upper-cased) and flags active
  students. Class ids are kept as stored.
* ``fact_attendance`` keeps rows whose standardized status is PRESENT or ABSENT and
  whose date is known; ``fact_assessments`` keeps rows with a positive maximum, a
  score between 0 and the maximum and a known date. Both attach the student's
  current class by an exact ``student_id`` lookup; unknown students stay with a
  null class (they are reported as orphans and never reach Gold).
* ``silver_rejects`` lists every raw fact row kept out, with the first reason.

The class lookup is a left join of a fact table onto the dimension. A dimension of
up to two million students is copied to every executor, so that no fact is moved; with
a larger one, the rows of students who hold a large share of them are dealt over many tasks. Rollups don't need that: they
reduce the accepted rows to student-days first and look the class up for those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolyard.functions.columns import ACCEPTED_STATUSES, ACTIVE, PRESENT, UNKNOWN, percent_2dp, standard_text
from schoolyard.operators.skewed import look_up


def dim_students(students: DataFrame) -> DataFrame:
    """The student dimension from the raw student table (one row per student)."""
    status = F.coalesce(standard_text("enrollment_status"), F.lit(UNKNOWN))
    return students.select(
        "student_id",
        F.coalesce(F.col("student_name"), F.lit(UNKNOWN)).alias("student_name"),
        F.coalesce(F.col("class_id"), F.lit(UNKNOWN)).alias("class_id"),
        F.coalesce(F.col("grade_level"), F.lit(0)).cast("int").alias("grade_level"),
        status.alias("enrollment_status"),
        (status == F.lit(ACTIVE)).alias("is_active"),
        "updated_at",
    )


def _class_of(facts: DataFrame, dim: DataFrame, record_id: str) -> DataFrame:
    return look_up(facts, dim.select("student_id", "class_id"), "student_id", record_id)


def attendance_reject_reason() -> F.Column:
    status = standard_text("status")
    return (
        F.when(~F.coalesce(status.isin(*ACCEPTED_STATUSES), F.lit(False)), "invalid_status")
        .when(F.col("attendance_date").isNull(), "missing_date")
    )


def assessment_reject_reason() -> F.Column:
    return (
        F.when(~F.coalesce(F.col("max_score") > 0, F.lit(False)), "non_positive_max")
        .when(~F.coalesce(F.col("score") >= 0, F.lit(False)), "negative_score")
        .when(F.col("score") > F.col("max_score"), "score_above_max")
        .when(F.col("assessment_date").isNull(), "missing_date")
    )


def accepted_attendance(attendance: DataFrame) -> DataFrame:
    """Accepted attendance rows with a present flag, before the class lookup."""
    status = standard_text("status")
    return attendance.where(attendance_reject_reason().isNull()).select(
        "attendance_id", "student_id", "attendance_date", status.alias("status"),
        (status == F.lit(PRESENT)).alias("is_present"),
    )


def fact_attendance(attendance: DataFrame, dim: DataFrame) -> DataFrame:
    """Accepted attendance rows with the student's class and a present flag."""
    return _class_of(accepted_attendance(attendance), dim, "attendance_id").select(
        "attendance_id", "student_id", "class_id", "attendance_date", "status", "is_present"
    )


def accepted_assessments(assessments: DataFrame) -> DataFrame:
    """Accepted assessment rows with the score percentage, before the class lookup."""
    return assessments.where(assessment_reject_reason().isNull()).select(
        "assessment_id", "student_id",
        F.coalesce(F.col("subject"), F.lit(UNKNOWN)).alias("subject"),
        "score", "max_score",
        percent_2dp(F.col("score"), F.col("max_score")).alias("score_percentage"),
        "assessment_date",
    )


def fact_assessments(assessments: DataFrame, dim: DataFrame) -> DataFrame:
    """Accepted assessment rows with the student's class and score percentage."""
    return _class_of(accepted_assessments(assessments), dim, "assessment_id").select(
        "assessment_id", "student_id", "class_id", "subject", "score", "max_score",
        "score_percentage", "assessment_date",
    )


def silver_rejects(attendance: DataFrame, assessments: DataFrame) -> DataFrame:
    """Raw fact rows kept out of Silver, each with the first reason that applies."""
    att = attendance.select(
        F.lit("attendance").alias("fact"),
        F.col("attendance_id").alias("record_id"),
        attendance_reject_reason().alias("reason"),
    )
    asm = assessments.select(
        F.lit("assessments").alias("fact"),
        F.col("assessment_id").alias("record_id"),
        assessment_reject_reason().alias("reason"),
    )
    return att.unionByName(asm).where(F.col("reason").isNotNull())


def rejects_summary(rejects: DataFrame, attendance: DataFrame, assessments: DataFrame) -> DataFrame:
    """Rejected rows per fact and reason, and their share of that fact's raw rows."""
    counts = rejects.groupBy("fact", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    totals = (
        attendance.select(F.lit("attendance").alias("fact"))
        .unionByName(assessments.select(F.lit("assessments").alias("fact")))
        .groupBy("fact")
        .agg(F.count(F.lit(1)).alias("_raw"))
    )
    return counts.join(totals, "fact").select(
        "fact", "reason", F.col("rejected").cast("bigint"),
        (F.col("rejected") / F.col("_raw")).cast("double").alias("share"),
    )


"""Reports over the Gold tables and the facts behind them.

Each report is a lazy DataFrame; parameters enter as column literals, never as SQL
text, so a class id holding a quote is just data. Means over class-days are
unweighted, include zero-filled days, and are computed exactly in decimals before
rounding half up. Limited reports sort by the full table key, so the first rows are
well defined; Spark plans sort-plus-limit as a top-k (``TakeOrderedAndProject``)
that keeps only ``limit`` rows per task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolyard.functions.columns import exact_mean_2dp, exact_sum, mean_of_sum_2dp, percent_label
from schoolyard.plans.silver import assessment_reject_reason, attendance_reject_reason
from schoolyard.schemas import CLASS_DAY_COLUMNS


def class_dashboard(class_days: DataFrame, limit: int = 20) -> DataFrame:
    """The first ``limit`` class-days by class and date, rate shown as a percentage."""
    return class_days.orderBy("class_id", "date").limit(limit).select(
        "class_id", "date", "total_students", "present_count", "absent_count",
        (F.col("attendance_rate") * F.lit(100)).cast("decimal(5,2)").alias("attendance_rate_pct"),
        "assessment_count", "avg_score",
    )


def student_sample(summary: DataFrame, limit: int = 20) -> DataFrame:
    """The first ``limit`` students of the summary by student id, every column."""
    return summary.orderBy("student_id").limit(limit)


def class_statistics(class_days: DataFrame) -> DataFrame:
    """Per class: days, mean attendance rate as a percentage, mean score, totals."""
    return (
        class_days.groupBy("class_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_days"),
            exact_mean_2dp(F.col("attendance_rate") * F.lit(100)).alias("avg_attendance_rate_pct"),
            exact_mean_2dp(F.col("avg_score")).alias("overall_avg_score"),
            F.sum("present_count").cast("bigint").alias("total_present"),
            F.sum("absent_count").cast("bigint").alias("total_absent"),
        )
        .orderBy("class_id")
    )


def class_performance(class_days: DataFrame, class_id: str | None = None) -> DataFrame:
    """Every class-day of one class (all classes for None or ''), by class and date."""
    rows = class_days
    if class_id:
        rows = rows.where(F.col("class_id") == F.lit(class_id))
    return rows.select(*CLASS_DAY_COLUMNS).orderBy("class_id", "date")


def class_preview(class_days: DataFrame, limit: int = 10) -> DataFrame:
    """The first ten class-days by class and date."""
    return class_days.select(*CLASS_DAY_COLUMNS).orderBy("class_id", "date").limit(limit)


def student_preview(summary: DataFrame, limit: int = 10) -> DataFrame:
    """The first ten students by class and student id, main columns."""
    return summary.orderBy("class_id", "student_id").limit(limit).select(
        "student_id", "class_id", "student_name", "total_attendance_days", "present_days",
        "attendance_rate", "total_assessments", "avg_score",
    )


def class_history(class_days: DataFrame, class_id: str = "CLASS-01") -> DataFrame:
    """One class's days, newest first, with the rate as a label such as ``89.0%``."""
    return (
        class_days.where(F.col("class_id") == F.lit(class_id))
        .select(
            "class_id", "date", "total_students", "students_with_attendance", "present_count",
            "absent_count", percent_label(F.col("attendance_rate")).alias("attendance_pct"),
            "students_with_assessment", "assessment_count", "avg_score",
        )
        .orderBy(F.desc("date"))
    )


def weekly_attendance(class_days: DataFrame) -> DataFrame:
    """Per class and Monday-started week: present and absent totals, mean rate."""
    return (
        class_days.withColumn("week_start", F.trunc("date", "week"))
        .groupBy("class_id", "week_start")
        .agg(
            F.sum("present_count").cast("bigint").alias("total_present"),
            F.sum("absent_count").cast("bigint").alias("total_absent"),
            exact_mean_2dp(F.col("attendance_rate")).alias("avg_attendance_rate"),
        )
        .orderBy("class_id", "week_start")
    )


def low_attendance(class_days: DataFrame, threshold: Decimal | float | str = Decimal("0.80")) -> DataFrame:
    """Class-days whose stored rate is strictly below ``threshold``, lowest first."""
    limit = F.lit(Decimal(str(threshold)))
    return (
        class_days.where(F.col("attendance_rate") < limit)
        .select("class_id", "date", "attendance_rate", "present_count", "absent_count")
        .orderBy("attendance_rate", "class_id", "date")
    )


def class_score_ranking(class_days: DataFrame) -> DataFrame:
    """Classes by mean daily score over days with assessments, best first."""
    return (
        class_days.where(F.col("assessment_count") > 0)
        .groupBy("class_id")
        .agg(
            exact_mean_2dp(F.col("avg_score")).alias("overall_avg_score"),
            F.count_distinct("date").cast("bigint").alias("days_with_assessments"),
            F.sum("assessment_count").cast("bigint").alias("total_assessments"),
        )
        .orderBy(F.desc("overall_avg_score"), "class_id")
    )


def daily_trend(class_days: DataFrame) -> DataFrame:
    """Per day across classes: active classes, totals and mean rate and score."""
    return (
        class_days.groupBy("date")
        .agg(
            F.count_distinct("class_id").cast("bigint").alias("active_classes"),
            F.sum("present_count").cast("bigint").alias("total_present"),
            F.sum("absent_count").cast("bigint").alias("total_absent"),
            exact_mean_2dp(F.col("attendance_rate")).alias("avg_attendance"),
            exact_mean_2dp(F.col("avg_score")).alias("avg_score"),
        )
        .orderBy("date")
    )


def class_day_lookup(
    class_days: DataFrame, class_id: str = "CLASS-01", date: str | dt.date = "2025-09-03"
) -> DataFrame:
    """The metrics of one class on one day: one row or none."""
    day = date if isinstance(date, dt.date) else dt.date.fromisoformat(date)
    return class_days.where((F.col("class_id") == F.lit(class_id)) & (F.col("date") == F.lit(day))).select(
        *CLASS_DAY_COLUMNS
    )


def class_subject_scores(fact_assessments: DataFrame) -> DataFrame:
    """Per class and subject: assessments, distinct students and mean score percentage.

    Subjects are grouped as stored (case and blanks kept), so spelling variants
    stay visible; facts without a class are left out.
    """
    return (
        fact_assessments.where(F.col("class_id").isNotNull())
        .groupBy("class_id", "subject")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("assessments"),
            F.count_distinct("student_id").cast("bigint").alias("students"),
            exact_mean_2dp(F.col("score_percentage")).alias("avg_score"),
        )
        .orderBy("class_id", "subject")
    )


def class_day_sources(dim: DataFrame, attendance: DataFrame, assessments: DataFrame) -> DataFrame:
    """Per class-day and fact: the loads that its rows came from, with the number of rows.

    ``attendance`` and ``assessments`` are the raw tables; only rows that reach the class-day
    count. They are summed up per student before the class is looked up.
    """
    traced = []
    for fact, rows, reason, day in (
        ("attendance", attendance, attendance_reject_reason(), "attendance_date"),
        ("assessments", assessments, assessment_reject_reason(), "assessment_date"),
    ):
        load = [F.col("_source_file").alias("source_file"), F.col("_ingested_at").alias("loaded_at")]
        per_student = rows.where(reason.isNull()).groupBy("student_id", F.col(day).alias("date"), *load).agg(F.count(F.lit(1)).alias("_n"))
        traced.append(per_student.join(dim.select("student_id", "class_id"), "student_id").withColumn("fact", F.lit(fact)))
    return traced[0].unionByName(traced[1]).groupBy("class_id", "date", "fact", "source_file", "loaded_at").agg(
        F.sum("_n").cast("bigint").alias("row_count"))


def report_cards(
    dim: DataFrame, assessments: DataFrame, from_date: str | dt.date | None = None, to_date: str | dt.date | None = None
) -> DataFrame:
    """Per student and subject: the mean score beside the class's mean, and the student's rank in the class.

    ``assessments`` are accepted rows, with or without a class; both dates are included.
    Subjects are told apart without regard to case and outer blanks. Equal means share a rank.
    """
    span = F.lit(True)
    if from_date is not None:
        span = span & (F.col("assessment_date") >= F.lit(from_date).cast("date"))
    if to_date is not None:
        span = span & (F.col("assessment_date") <= F.lit(to_date).cast("date"))
    subject = F.upper(F.btrim("subject", F.lit(" \t\r\n"))).alias("subject")
    totals = assessments.where(span).groupBy("student_id", subject).agg(
        F.count(F.lit(1)).alias("assessments"), exact_sum(F.col("score_percentage")).alias("_total"))
    cards = totals.join(dim.select("student_id", "class_id", "student_name"), "student_id").withColumn(
        "avg_score", mean_of_sum_2dp(F.col("_total").cast("decimal(30,0)"), F.col("assessments")))
    # A mean has two decimals, so a class has at most 10,001 of them in a subject, however large it is.
    group = ["class_id", "subject"]
    means = cards.groupBy(*group, "avg_score").agg(
        F.count(F.lit(1)).alias("_students"), F.sum("assessments").alias("_n"), F.sum("_total").alias("_total"))
    whole = Window.partitionBy(*group)
    above = whole.orderBy(F.desc("avg_score")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = means.select(
        *group, "avg_score",
        mean_of_sum_2dp(F.sum("_total").over(whole).cast("decimal(30,0)"), F.sum("_n").over(whole)).alias("class_avg"),
        (F.coalesce(F.sum("_students").over(above), F.lit(0)) + 1).cast("int").alias("class_rank"))
    return cards.join(ranked, [*group, "avg_score"]).select(
        "student_id", "subject", "class_id", "student_name", "assessments", "avg_score", "class_avg", "class_rank")


def write_report_cards(cards: DataFrame, folder: str) -> None:
    """Write the cards as Parquet files: a folder for each class, a student's subjects next to each other.

    Classes without a name share the folder ``class=none``.
    """
    named = cards.withColumn("class", F.coalesce(F.when(F.col("class_id") != "", F.col("class_id")), F.lit("none")))
    # Ranges keep a class in few files and cut a very large one between two students.
    dealt = named.repartitionByRange("class", "class_id", "student_id").sortWithinPartitions("class", "class_id", "student_id", "subject")
    dealt.write.partitionBy("class").parquet(folder)

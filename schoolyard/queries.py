"""Named queries over a landing zone: each takes ``(spark, landing_dir)``.

``landing_dir`` is a folder holding the landing tables (see
:mod:`schoolyard.sources.landing`). Read-only queries return one lazy DataFrame
planned from the Parquet scans to the result. Queries that store tables (the
warehouse jobs in :mod:`schoolyard.plans.warehouse`) write under a fresh folder
inside the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolyard.plans import bronze, checks, forecasts, gold, history, reports, silver
from schoolyard.plans.models import Models
from schoolyard.sources import json_docs
from schoolyard.sources.landing import read_landing


def _models(spark: SparkSession, landing_dir: str) -> Models:
    return Models(read_landing(spark, landing_dir))


# ------------------------------------------------------------------ Bronze


def ingest_students(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The raw student table after upserting every roster file in landing order."""
    return _models(spark, landing_dir).students


def ingest_attendance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The raw attendance table after appending every file's unseen ids."""
    return _models(spark, landing_dir).attendance


def ingest_assessments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The raw assessment table after appending every document's unseen ids."""
    return _models(spark, landing_dir).assessments


def load_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landed file: loaded or failed, rows read and added, table total after."""
    return bronze.load_counts(read_landing(spark, landing_dir))


def failed_loads(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Quarantine list: every file whose load fails, with the first failing rule."""
    return bronze.failed_files(read_landing(spark, landing_dir))


def stamp_lineage(spark: SparkSession, landing_dir: str, source_name: str | None = None) -> DataFrame:
    """Every incoming CSV line with its batch's load time and source name."""
    landing = read_landing(spark, landing_dir)
    lines = landing.roster.select("file_name", "line_no").unionByName(
        landing.attendance.select("file_name", "line_no")
    )
    files = landing.files.select("file_name", "dataset", "received_at")
    stamped = bronze.stamp_lineage(lines.join(files, "file_name"), source_name)
    return stamped.select("dataset", "file_name", "line_no", "_ingested_at", "_source_file")


def dedup_latest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per attendance id: the copy from the most recently received file."""
    from schoolyard.operators.keyed import latest_per_key

    landing = read_landing(spark, landing_dir)
    rows = landing.attendance.where(F.col("attendance_id").isNotNull()).join(
        landing.files.select("file_name", "received_at"), "file_name"
    )
    picked = latest_per_key(rows, "attendance_id", ["received_at", "file_name", "line_no"])
    return picked.select(
        "attendance_id", "student_id", "attendance_date", "status", "created_at", "file_name", "line_no"
    )


# ------------------------------------------------------------------ JSON


def parse_assessment_json(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per assessment record, fields as text, for every parsable document."""
    return json_docs.parse_assessment_json(read_landing(spark, landing_dir).docs)


def flatten_assessment_json(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Assessment records with nested ``meta`` fields as top-level columns."""
    return json_docs.flatten_assessment_json(read_landing(spark, landing_dir).docs)


def coerce_assessment_types(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Parsed assessment records cast to the raw table's types."""
    return json_docs.coerce_assessment_types(read_landing(spark, landing_dir).docs)


def assessment_doc_shapes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Census of assessment documents: envelope, parse result, record count."""
    return json_docs.document_shapes(read_landing(spark, landing_dir).docs)


# ------------------------------------------------------------------ Silver


def dim_students(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The cleaned student dimension."""
    return _models(spark, landing_dir).dim_students


def fact_attendance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The cleaned attendance fact."""
    return _models(spark, landing_dir).fact_attendance


def fact_assessments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The cleaned assessment fact."""
    return _models(spark, landing_dir).fact_assessments


def silver_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw fact rows kept out of Silver, with reasons."""
    return _models(spark, landing_dir).silver_rejects


def rejects_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rejected raw fact rows per fact and reason, with their share."""
    m = _models(spark, landing_dir)
    return silver.rejects_summary(m.silver_rejects, m.attendance, m.assessments)


# ------------------------------------------------------------------ Gold


def class_daily_performance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per class and day: class size, attendance and assessment metrics."""
    return _models(spark, landing_dir).class_days


def student_performance_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per student: all-time attendance and assessment metrics."""
    return _models(spark, landing_dir).student_summary


def approx_class_day_students(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sketch-based distinct attending and assessed students per class-day."""
    m = _models(spark, landing_dir)
    return gold.approx_class_day_students(m.dim_students, *m.accepted)


# ------------------------------------------------------------------ reports


def class_dashboard(spark: SparkSession, landing_dir: str, limit: int = 20) -> DataFrame:
    """The first class-days by class and date, attendance shown as a percentage."""
    return reports.class_dashboard(_models(spark, landing_dir).class_days, limit)


def student_sample(spark: SparkSession, landing_dir: str, limit: int = 20) -> DataFrame:
    """The first students of the summary by student id, every column."""
    return reports.student_sample(_models(spark, landing_dir).student_summary, limit)


def class_statistics(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per class: days, mean attendance rate (percent), mean score, present and absent totals."""
    return reports.class_statistics(_models(spark, landing_dir).class_days)


def class_performance(spark: SparkSession, landing_dir: str, class_id: str | None = None) -> DataFrame:
    """Every class-day of one class (all classes when none is given), by class and date."""
    return reports.class_performance(_models(spark, landing_dir).class_days, class_id)


def class_preview(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The first ten class-days by class and date."""
    return reports.class_preview(_models(spark, landing_dir).class_days)


def student_preview(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The first ten students by class and student id, main columns."""
    return reports.student_preview(_models(spark, landing_dir).student_summary)


def class_history(spark: SparkSession, landing_dir: str, class_id: str = "CLASS-01") -> DataFrame:
    """One class's days, newest first, with the rate as a label such as 89.0%."""
    return reports.class_history(_models(spark, landing_dir).class_days, class_id)


def weekly_attendance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per class and Monday-started week: present and absent totals, mean daily rate."""
    return reports.weekly_attendance(_models(spark, landing_dir).class_days)


def low_attendance(spark: SparkSession, landing_dir: str, threshold: str = "0.80") -> DataFrame:
    """Class-days whose stored attendance rate is below the threshold, lowest first."""
    return reports.low_attendance(_models(spark, landing_dir).class_days, threshold)


def class_score_ranking(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Classes by mean daily score over days with assessments, best first."""
    return reports.class_score_ranking(_models(spark, landing_dir).class_days)


def daily_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per day across classes: active classes, present and absent totals, mean rate and score."""
    return reports.daily_trend(_models(spark, landing_dir).class_days)


def class_day_lookup(
    spark: SparkSession, landing_dir: str, class_id: str = "CLASS-01", date: str = "2025-09-03"
) -> DataFrame:
    """The Gold metrics of one class on one day (one row or none)."""
    return reports.class_day_lookup(_models(spark, landing_dir).class_days, class_id, date)


def class_subject_scores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per class and subject: assessment count, students and mean score."""
    return reports.class_subject_scores(_models(spark, landing_dir).fact_assessments)


def late_attendance(spark: SparkSession, landing_dir: str, late_days: int = 7) -> DataFrame:
    """Per attendance file that added rows: the rows it added and those dated more
    than ``late_days`` days before the file was received (late-arriving marks)."""
    added = _models(spark, landing_dir).load("attendance").added_by_file
    late = F.datediff(F.to_date("_ingested_at"), F.col("attendance_date")) > late_days
    return added.groupBy("file_name").agg(
        F.to_date(F.min("_ingested_at")).alias("received_date"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(late).cast("bigint").alias("late_rows"),
        F.min("attendance_date").alias("oldest_date"),
    )


def class_day_sources(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per class-day and fact the loads behind it, so that a suspect figure leads to its file."""
    m = _models(spark, landing_dir)
    return reports.class_day_sources(m.dim_students, m.attendance, m.assessments)


# ------------------------------------------------------------------ over time


def class_stays(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per student and stay in a class: attendance and scores during that stay."""
    m = _models(spark, landing_dir)
    return history.class_stays(bronze.loaded_rows(m.landing, "students"), *m.accepted)


def student_attendance_streaks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per student the longest run of consecutive school days marked absent."""
    m = _models(spark, landing_dir)
    return history.absence_streaks(m.dim_students, m.attendance)


def ignored_corrections(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Values of stored facts that a later file has differently, in vain."""
    return history.ignored_corrections(read_landing(spark, landing_dir))


def missing_marks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Enrolled students without any attendance mark on a school day."""
    m = _models(spark, landing_dir)
    return history.missing_marks(bronze.loaded_rows(m.landing, "students"), m.attendance)


def forecast_absences(spark: SparkSession, landing_dir: str, cutoff: str = "2026-03-01 00:00:00") -> DataFrame:
    """Each active student's expected absence rate from ``cutoff`` on, from the files received before it."""
    m = Models(read_landing(spark, landing_dir).received_before(cutoff))
    active = m.dim_students.where("is_active").select("student_id")
    history_of = m.student_summary.select(
        "student_id", "class_id", F.col("total_attendance_days").alias("days"), F.col("absent_days").alias("absent"))
    return forecasts.expected_absence(history_of.join(active, "student_id", "left_semi"))


# ------------------------------------------------------------------ checks


def check_required_columns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed files missing required CSV columns or JSON keys."""
    return checks.check_required_columns(read_landing(spark, landing_dir))


def check_student_ids(spark: SparkSession, landing_dir: str, pattern: str = r"^S-\d{4}$") -> DataFrame:
    """Per roster file: lines and student ids not matching the id pattern."""
    return checks.check_student_ids(read_landing(spark, landing_dir).roster, pattern)


def check_status_values(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per attendance file: statuses other than PRESENT and ABSENT, with counts."""
    return checks.check_status_values(read_landing(spark, landing_dir).attendance)


def check_score_ranges(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per document: scores above the maximum, negative scores, maxima not positive."""
    return checks.check_score_ranges(read_landing(spark, landing_dir).docs)


def check_dates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per file: date values that are not real YYYY-MM-DD days."""
    return checks.check_dates(read_landing(spark, landing_dir))


def check_class_ids(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stored class ids that are missing or not shaped like CLASS-NN."""
    return checks.check_class_ids(_models(spark, landing_dir).students)


def check_grade_levels(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stored students whose grade level is missing or not positive."""
    return checks.check_grade_levels(_models(spark, landing_dir).students)


def check_orphans(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stored facts whose student is not in the student dimension."""
    m = _models(spark, landing_dir).staged("attendance", "assessments", "dim_students")
    return checks.check_orphans(m.attendance, m.assessments, m.dim_students)


def check_primary_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Null or repeated keys in every landed file and every stored table."""
    return checks.check_primary_keys(_models(spark, landing_dir).staged())


def check_not_null(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Null counts per mandatory Silver and Gold column."""
    return checks.check_not_null(_models(spark, landing_dir).staged())


def check_non_empty(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Row counts of the Silver and Gold tables; raises at the first empty one."""
    return checks.check_non_empty(_models(spark, landing_dir).staged())


def quality_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every quality rule per layer with its violations, severity and result."""
    return checks.quality_report(_models(spark, landing_dir).staged())

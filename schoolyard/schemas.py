"""Table layouts of the three warehouse layers and the columns each feed requires.

Bronze holds the loaded feeds as received (typed, deduplicated by key), Silver the
cleaned dimension and facts, Gold the per-class-day and per-student rollups.
"""

from __future__ import annotations

import re

# Columns each incoming file must carry, in the order of the raw tables.
ROSTER_COLUMNS = ("student_id", "student_name", "class_id", "grade_level", "enrollment_status", "updated_at")
ATTENDANCE_COLUMNS = ("attendance_id", "student_id", "attendance_date", "status", "created_at")
ASSESSMENT_FIELDS = ("assessment_id", "student_id", "subject", "score", "max_score", "assessment_date", "created_at")

FEEDS = ("students", "attendance", "assessments")
FEED_KEYS = {"students": "student_id", "attendance": "attendance_id", "assessments": "assessment_id"}
FEED_COLUMNS = {"students": ROSTER_COLUMNS, "attendance": ATTENDANCE_COLUMNS, "assessments": ASSESSMENT_FIELDS}

# Default pattern of a well-formed student id and class id.
STUDENT_ID_PATTERN = r"^S-\d{4}$"
CLASS_ID_PATTERN = r"^CLASS-\d{2}$"

LINEAGE = "_ingested_at timestamp_ntz, _source_file string"

BRONZE_DDL = {
    "students": "student_id string, student_name string, class_id string, grade_level int, "
    "enrollment_status string, updated_at timestamp_ntz, " + LINEAGE,
    "attendance": "attendance_id string, student_id string, attendance_date date, status string, "
    "created_at timestamp_ntz, " + LINEAGE,
    "assessments": "assessment_id string, student_id string, subject string, score int, max_score int, "
    "assessment_date date, created_at timestamp_ntz, " + LINEAGE,
    # Files whose load failed, with the first failing rule, kept for repair and re-sending.
    "load_failures": "file_name string, dataset string, received_at timestamp_ntz, reason string",
    # Lines (records of JSON documents) left out when a failed file was repaired, each with its fault.
    "rejected_lines": "file_name string, dataset string, line_no int, reason string",
}

SILVER_DDL = {
    "dim_students": "student_id string, student_name string, class_id string, grade_level int, "
    "enrollment_status string, is_active boolean, updated_at timestamp_ntz, _processed_at timestamp_ntz",
    "fact_attendance": "attendance_id string, student_id string, class_id string, attendance_date date, "
    "status string, is_present boolean, _processed_at timestamp_ntz",
    "fact_assessments": "assessment_id string, student_id string, class_id string, subject string, "
    "score int, max_score int, score_percentage decimal(5,2), assessment_date date, _processed_at timestamp_ntz",
    "silver_rejects": "fact string, record_id string, reason string, _processed_at timestamp_ntz",
}

CLASS_DAY_COLUMNS = (
    "class_id", "date", "total_students", "students_with_attendance", "present_count", "absent_count",
    "attendance_rate", "students_with_assessment", "assessment_count", "avg_score",
)

STUDENT_SUMMARY_COLUMNS = (
    "student_id", "class_id", "student_name", "total_attendance_days", "present_days", "absent_days",
    "attendance_rate", "total_assessments", "avg_score", "min_score", "max_score",
)

GOLD_DDL = {
    "class_daily_performance": "class_id string, date date, total_students int, students_with_attendance int, "
    "present_count int, absent_count int, attendance_rate decimal(5,2), students_with_assessment int, "
    "assessment_count int, avg_score decimal(5,2), _created_at timestamp_ntz DEFAULT localtimestamp()",
    "student_performance_summary": "student_id string, class_id string, student_name string, "
    "total_attendance_days int, present_days int, absent_days int, attendance_rate decimal(5,2), "
    "total_assessments int, avg_score decimal(5,2), min_score int, max_score int, "
    "_created_at timestamp_ntz DEFAULT localtimestamp()",
}

LAYERS = {"bronze": BRONZE_DDL, "silver": SILVER_DDL, "gold": GOLD_DDL}

# Tables stored in one folder for each value of a column, so that some values can be written alone.
PARTITIONED_BY = {"class_daily_performance": "date"}

# Primary keys of the stored tables.
TABLE_KEYS = {
    "students": ("student_id",),
    "attendance": ("attendance_id",),
    "assessments": ("assessment_id",),
    "dim_students": ("student_id",),
    "fact_attendance": ("attendance_id",),
    "fact_assessments": ("assessment_id",),
    "class_daily_performance": ("class_id", "date"),
    "student_performance_summary": ("student_id",),
}


def ddl_parts(ddl: str) -> list[str]:
    """The column definitions of a DDL string (commas inside parentheses kept)."""
    return [p.strip() for p in re.split(r",(?![^()]*\))", ddl) if p.strip()]


def ddl_columns(ddl: str) -> list[str]:
    """The column names of a DDL string, in order."""
    return [p.split(" ")[0] for p in ddl_parts(ddl)]

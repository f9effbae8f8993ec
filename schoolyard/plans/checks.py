"""Data-quality rules for the landed files and the three layers.

Row-level rules are grouped aggregates (``count_if`` per file or table), computed
map-side and combined in one pass per input; nothing is collected except where a
rule must stop a run. ``quality_report`` gathers every rule into one table of
violation counts per layer with a severity; the Silver error rules gate the Gold
build (see :mod:`schoolyard.plans.warehouse`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolyard.functions.columns import (
    ACCEPTED_STATUSES,
    full_match,
    header_columns,
    iso_date,
    missing_from,
)
from schoolyard.operators.skewed import look_up
from schoolyard.plans.models import Models
from schoolyard.schemas import (
    ASSESSMENT_FIELDS,
    ATTENDANCE_COLUMNS,
    CLASS_ID_PATTERN,
    ROSTER_COLUMNS,
    STUDENT_ID_PATTERN,
)
from schoolyard.sources.json_docs import document_outcomes, documents, explode_records, record_scores, record_text
from schoolyard.sources.landing import Landing


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


# ------------------------------------------------------------- incoming files


def check_required_columns(landing: Landing) -> DataFrame:
    """Landed files missing required columns (CSV header) or keys (all JSON records)."""
    csv = []
    for dataset, required in (("students", ROSTER_COLUMNS), ("attendance", ATTENDANCE_COLUMNS)):
        f = landing.feed_files(dataset)
        csv.append(f.select("file_name", "dataset", missing_from(header_columns("header"), required).alias("missing")))
    docs = document_outcomes(landing.docs).select("file_name", "missing")
    every_key = F.array(*[F.lit(k) for k in sorted(ASSESSMENT_FIELDS)])
    js = landing.feed_files("assessments").join(docs, "file_name", "left").select(
        "file_name", "dataset", F.coalesce(F.col("missing"), every_key).alias("missing")
    )
    return _union([*csv, js]).where(F.size("missing") > 0)


def check_student_ids(roster_rows: DataFrame, pattern: str = STUDENT_ID_PATTERN) -> DataFrame:
    """Per roster file: its lines and the student ids not matching ``pattern``."""
    return roster_rows.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        _count_if(~full_match("student_id", pattern)).alias("invalid_ids"),
    )


def check_status_values(attendance_rows: DataFrame) -> DataFrame:
    """Per attendance file: each distinct status other than PRESENT/ABSENT, null included."""
    bad = attendance_rows.where(~F.coalesce(F.col("status").isin(*ACCEPTED_STATUSES), F.lit(False)))
    return bad.groupBy("file_name", "status").agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))


def check_score_ranges(docs: DataFrame) -> DataFrame:
    """Per document with records: scores above the maximum, negative, maxima <= 0."""
    return record_scores(docs).groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        _count_if(F.col("score") > F.col("max_score")).alias("above_max"),
        _count_if(F.col("score") < 0).alias("negative"),
        _count_if(F.col("max_score") <= 0).alias("non_positive_max"),
    )


def check_dates(landing: Landing) -> DataFrame:
    """Per attendance file and document: date values that are not real YYYY-MM-DD days."""
    att = landing.attendance.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("values_checked"),
        _count_if(iso_date("attendance_date").isNull()).alias("invalid_dates"),
    ).withColumn("dataset", F.lit("attendance"))
    recs = explode_records(documents(landing.docs, ["assessment_date"]))
    asm = recs.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("values_checked"),
        _count_if(iso_date("_r.assessment_date").isNull()).alias("invalid_dates"),
    ).withColumn("dataset", F.lit("assessments"))
    return _union([att, asm]).where(F.col("invalid_dates") > 0).select(
        "file_name", "dataset", "values_checked", "invalid_dates"
    )


# ------------------------------------------------------------- stored tables


def check_class_ids(students: DataFrame, pattern: str = CLASS_ID_PATTERN) -> DataFrame:
    """Distinct class ids of stored students that are null or badly shaped."""
    bad = students.where(~full_match("class_id", pattern))
    return bad.groupBy("class_id").agg(F.count(F.lit(1)).cast("bigint").alias("students"))


def check_grade_levels(students: DataFrame) -> DataFrame:
    """Stored students whose grade level is null or not positive."""
    return students.where(F.col("grade_level").isNull() | (F.col("grade_level") <= 0)).select(
        "student_id", "grade_level"
    )


def check_orphans(attendance: DataFrame, assessments: DataFrame, dim: DataFrame) -> DataFrame:
    """Stored fact rows whose student is null or not in the student dimension.

    With very many students, the rows of those with a large share are dealt over many tasks.
    """
    keys = dim.select("student_id")
    att = look_up(attendance, keys, "student_id", "attendance_id", "left_anti").select(
        F.lit("attendance").alias("fact"), F.col("attendance_id").alias("record_id"), "student_id"
    )
    asm = look_up(assessments, keys, "student_id", "assessment_id", "left_anti").select(
        F.lit("assessments").alias("fact"), F.col("assessment_id").alias("record_id"), "student_id"
    )
    return att.unionByName(asm)


def key_violations(df: DataFrame, scope: Column, keys: list[str]) -> DataFrame:
    """Key values that are null or repeated within each scope, with their row count."""
    if len(keys) == 1:
        key = F.col(keys[0]).cast("string")
        any_null = F.col(keys[0]).isNull()
    else:
        parts = [F.col(k).cast("string") for k in keys]
        key = F.concat_ws("|", *parts)
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        key = F.when(~any_null, key)
    g = df.select(scope.alias("scope"), key.alias("key_value"), any_null.alias("_null"))
    counted = g.groupBy("scope", "key_value").agg(
        F.count(F.lit(1)).cast("bigint").alias("occurrences"), F.max("_null").alias("_null")
    )
    return counted.where((F.col("occurrences") > 1) | F.col("_null")).select("scope", "key_value", "occurrences")


STORED_TABLES = {
    "ingest_students": ("students", ["student_id"]),
    "ingest_attendance": ("attendance", ["attendance_id"]),
    "ingest_assessments": ("assessments", ["assessment_id"]),
    "dim_students": ("dim_students", ["student_id"]),
    "fact_attendance": ("fact_attendance", ["attendance_id"]),
    "fact_assessments": ("fact_assessments", ["assessment_id"]),
    "class_daily_performance": ("class_days", ["class_id", "date"]),
    "student_performance_summary": ("student_summary", ["student_id"]),
}

LAYER_TABLES = {
    "bronze": ("ingest_students", "ingest_attendance", "ingest_assessments"),
    "silver": ("dim_students", "fact_attendance", "fact_assessments"),
    "gold": ("class_daily_performance", "student_performance_summary"),
}


def check_primary_keys_incoming(landing: Landing) -> DataFrame:
    """Null or repeated keys within each landed file."""
    roster = key_violations(landing.roster, F.col("file_name"), ["student_id"])
    att = key_violations(landing.attendance, F.col("file_name"), ["attendance_id"])
    recs = record_text(explode_records(documents(landing.docs)))
    asm = key_violations(recs, F.col("file_name"), ["assessment_id"])
    return _union([roster, att, asm])


def check_primary_keys_stored(models: Models, tables: tuple[str, ...] | None = None) -> DataFrame:
    """Null or repeated keys in stored tables, scope being the table's query name."""
    names = tables or tuple(STORED_TABLES)
    frames = []
    for name in names:
        attr, keys = STORED_TABLES[name]
        frames.append(key_violations(getattr(models, attr), F.lit(name), keys))
    return _union(frames)


def check_primary_keys(models: Models) -> DataFrame:
    """Null or repeated keys in every landed file and every stored table."""
    return check_primary_keys_incoming(models.landing).unionByName(check_primary_keys_stored(models))


MANDATORY_COLUMNS = {
    "dim_students": ("dim_students", ("student_id", "student_name", "class_id", "grade_level", "enrollment_status")),
    "fact_attendance": ("fact_attendance", ("attendance_id", "attendance_date", "status")),
    "fact_assessments": ("fact_assessments", ("assessment_id", "subject", "score", "max_score", "assessment_date")),
    "class_daily_performance": ("class_days", (
        "class_id", "date", "total_students", "students_with_attendance", "present_count", "absent_count",
        "attendance_rate", "students_with_assessment", "assessment_count", "avg_score",
    )),
    "student_performance_summary": ("student_summary", ("student_id",)),
}


def check_not_null(models: Models, tables: tuple[str, ...] | None = None) -> DataFrame:
    """Nulls per mandatory column of the Silver and Gold tables, zeros included."""
    frames = []
    for name in tables or tuple(MANDATORY_COLUMNS):
        attr, cols = MANDATORY_COLUMNS[name]
        counts = getattr(models, attr).agg(*[_count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])).alias("s")
        )
        frames.append(stacked.select(F.lit(name).alias("table_name"), "s.column_name", "s.null_count"))
    return _union(frames)


NON_EMPTY_ORDER = (
    ("dim_students", "dim_students"),
    ("fact_attendance", "fact_attendance"),
    ("fact_assessments", "fact_assessments"),
    ("class_daily_performance", "class_days"),
    ("student_performance_summary", "student_summary"),
)


def table_counts(models: Models, names: tuple[str, ...] | None = None) -> DataFrame:
    """Row counts of the Silver and Gold tables, in check order (lazy)."""
    frames = []
    for i, (name, attr) in enumerate(NON_EMPTY_ORDER):
        if names and name not in names:
            continue
        frames.append(getattr(models, attr).agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count")
        ).select(F.lit(i).alias("_pos"), F.lit(name).alias("table_name"), "row_count"))
    return _union(frames)


class EmptyTableError(RuntimeError):
    """A table that must hold rows is empty."""


def check_non_empty(models: Models) -> DataFrame:
    """Counts of the five Silver and Gold tables; raises at the first empty one."""
    counts = table_counts(models)
    rows = counts.orderBy("_pos").collect()
    for r in rows:
        if r["row_count"] == 0:
            raise EmptyTableError(f"table {r['table_name']} is empty")
    spark = counts.sparkSession
    return spark.createDataFrame(
        [(r["table_name"], r["row_count"]) for r in rows], "table_name string, row_count bigint"
    )


# ------------------------------------------------------------- report


def _rule(layer: str, rule: str, severity: str, violations: DataFrame) -> DataFrame:
    """``violations`` is a one-row DataFrame with a column ``v``."""
    return violations.select(
        F.lit(layer).alias("layer"),
        F.lit(rule).alias("rule"),
        F.lit(severity).alias("severity"),
        F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations"),
    )


def _score_rules(docs: DataFrame) -> DataFrame:
    """The rules on scores, from one reading of the documents."""
    rules = {"score_above_max": "above_max", "negative_score": "negative", "positive_max_score": "non_positive_max"}
    sums = check_score_ranges(docs).agg(*[F.sum(c).alias(c) for c in rules.values()])
    rows = F.inline(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(c).alias("v")) for rule, c in rules.items()]))
    return sums.select(rows).select(
        F.lit("bronze").alias("layer"), "rule", F.lit("warning").alias("severity"),
        F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations"),
    )


def _sum(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.sum(col).alias("v"))


def _rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("v"))


def layer_rules(models: Models, layer: str) -> DataFrame:
    """The rules of one layer as (layer, rule, severity, violations, passed)."""
    m = models
    if layer == "bronze":
        landing = m.landing
        frames = [
            _rule("bronze", "student_id_pattern", "warning", _sum(check_student_ids(landing.roster), "invalid_ids")),
            _rule("bronze", "accepted_status", "warning", _sum(check_status_values(landing.attendance), "occurrences")),
            _score_rules(landing.docs),
            _rule("bronze", "class_id_format", "warning", _sum(check_class_ids(m.students), "students")),
            _rule("bronze", "positive_grade", "warning", _rows(check_grade_levels(m.students))),
            _rule("bronze", "valid_date", "warning", _sum(check_dates(landing), "invalid_dates")),
            _rule("bronze", "orphan_student", "warning", _rows(check_orphans(m.attendance, m.assessments, m.dim_students))),
            _rule("bronze", "required_columns", "error", _rows(check_required_columns(landing))),
            _rule("bronze", "primary_key", "error", _rows(check_primary_keys_stored(m, LAYER_TABLES["bronze"]))),
        ]
    else:
        tables = LAYER_TABLES[layer]
        counts = table_counts(m, tables)
        frames = [
            _rule(layer, "primary_key", "error", _rows(check_primary_keys_stored(m, tables))),
            _rule(layer, "not_null", "error", _sum(check_not_null(m, tables), "null_count")),
            _rule(layer, "non_empty", "error", counts.agg(F.count_if(F.col("row_count") == 0).alias("v"))),
        ]
        if layer == "silver":
            frames.append(_rule("silver", "silver_rejects", "warning", _rows(m.silver_rejects)))
    return _union(frames).withColumn("passed", F.col("violations") == 0)


def quality_report(models: Models) -> DataFrame:
    """Every rule of every layer with its violation count, severity and result."""
    return _union([layer_rules(models, layer) for layer in ("bronze", "silver", "gold")])


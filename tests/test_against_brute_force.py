"""The set-based Spark loads and models equal a file-by-file replay.

Runs on the sf0.01 landing zone and on its odd copy (nulls in keys, dates and
statuses, files without headers) and compares whole tables row by row.
"""

from __future__ import annotations

import datetime as dt

import pytest

from brute_force import Simulation
from schoolyard.plans import bronze
from schoolyard.plans.models import Models
from schoolyard.schemas import CLASS_DAY_COLUMNS, STUDENT_SUMMARY_COLUMNS
from schoolyard.sources.landing import read_landing


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(df, cols):
    return sorted(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    from data_folders import data_dir

    folder = data_dir(request.param)
    return Models(read_landing(spark, folder)), Simulation(folder)


def test_students_table(case):
    models, sim = case
    cols = ["student_id", "student_name", "class_id", "grade_level", "enrollment_status", "updated_at",
            "_ingested_at", "_source_file"]
    expected = sorted(tuple(r[c] for c in cols) for r in
                      ({**v, "student_id": k} for k, v in sim.students.items()))
    assert _rows(models.students, cols) == expected


def test_attendance_table(case):
    models, sim = case
    cols = ["attendance_id", "student_id", "attendance_date", "status", "created_at", "_ingested_at", "_source_file"]
    expected = sorted(tuple(v[c] for c in cols) for v in sim.attendance.values())
    assert _rows(models.attendance, cols) == expected


def test_assessment_table(case):
    models, sim = case
    cols = ["assessment_id", "student_id", "subject", "score", "max_score", "assessment_date", "created_at",
            "_ingested_at", "_source_file"]
    expected = sorted(tuple(v[c] for c in cols) for v in sim.assessments.values())
    assert _rows(models.assessments, cols) == expected


def test_load_counts(case):
    models, sim = case
    cols = ["file_name", "dataset", "received_at", "status", "reason", "rows_read", "rows_added", "table_total"]
    got = models.load("students").files
    for name in ("attendance", "assessments"):
        got = got.unionByName(models.load(name).files)
    expected = sorted(tuple(o) for o in sim.outcomes)
    assert _rows(got, cols) == expected


def test_class_daily_performance(case):
    models, sim = case
    expected = sorted(tuple(v[c] for c in CLASS_DAY_COLUMNS) for v in sim.class_days().values())
    assert _rows(models.class_days, list(CLASS_DAY_COLUMNS)) == expected


def test_student_summary(case):
    models, sim = case
    expected = sorted(tuple(v[c] for c in STUDENT_SUMMARY_COLUMNS) for v in sim.student_summary().values())
    assert _rows(models.student_summary, list(STUDENT_SUMMARY_COLUMNS)) == expected


def test_failed_files_match_outcomes(case, spark):
    models, sim = case
    got = _rows(bronze.failed_files(models.landing), ["file_name", "reason"])
    expected = sorted((o[0], o[4]) for o in sim.outcomes if o[3] == "failed")
    assert got == expected

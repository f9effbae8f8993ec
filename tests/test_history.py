"""Stays, streaks, ignored corrections and withdrawn loads against a file-by-file replay."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brute_force import Simulation, q2
from data_folders import data_dir
from schoolyard import queries, warehouse_queries
from schoolyard.plans import warehouse as W
from schoolyard.plans.history import CORRECTABLE
from schoolyard.schemas import BRONZE_DDL, FEED_KEYS, ddl_columns
from schoolyard.sources.landing import read_landing


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    folder = data_dir(request.param)
    return folder, Simulation(folder)


def _rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def _stays(sim: Simulation) -> dict:
    """Per student the list of (first day, last day or None, class)."""
    out = {}
    for student, loads in sim.classes.items():
        stays: list = []
        for day, name in sorted(dict(loads).items()):
            if not stays or stays[-1][1] != name:
                stays.append((day, name))
        ends = [day - dt.timedelta(days=1) for day, _ in stays[1:]] + [None]
        out[student] = [(day, end, name) for (day, name), end in zip(stays, ends)]
    return out


def test_stays_in_classes(spark, case):
    folder, sim = case
    _, attendance, assessments = sim.facts()
    expected = []
    for student, stays in _stays(sim).items():
        days, scores = defaultdict(set), defaultdict(list)

        def stay_of(day):
            return max((s[0] for s in stays if s[0] <= day), default=stays[0][0])

        for r in attendance:
            if r["student_id"] == student:
                days[stay_of(r["attendance_date"])].add((r["attendance_date"], r["status"]))
        for r in assessments:
            if r["student_id"] == student:
                scores[stay_of(r["assessment_date"])].append(r["score_percentage"])
        for start, end, name in stays:
            dates = {d for d, _ in days[start]}
            present = sum(s == "PRESENT" for _, s in days[start])
            expected.append((student, start, end, name, len(dates), q2(Decimal(present) / len(dates)) if dates else None,
                             len(scores[start]), q2(sum(scores[start]) / len(scores[start])) if scores[start] else None))
    assert _rows(queries.class_stays(spark, folder)) == sorted(expected, key=str)


def test_longest_absences(spark, case):
    folder, sim = case
    expected = []
    for student, row in sim.dim().items():
        days = defaultdict(bool)
        for r in sim.attendance.values():
            if r["student_id"] == student:
                days[r["attendance_date"]] |= r["status"] is not None and r["status"].strip(" ").upper() == "ABSENT"
        best, run = [], []
        for day in sorted(days):
            run = [*run, day] if days[day] else []
            if run and len(run) >= len(best):
                best = run
        expected.append((student, row["class_id"], row["student_name"], len(best), best[0] if best else None, best[-1] if best else None))
    assert _rows(queries.student_attendance_streaks(spark, folder)) == sorted(expected, key=str)


def test_corrections_that_came_too_late(spark, case):
    folder, sim = case
    expected = []
    for (fact, record), copies in sim.copies.items():
        (first, stored), (last, latest) = copies[0], copies[-1]
        expected += [(fact, record, c, None if stored[c] is None else str(stored[c]), None if latest[c] is None else str(latest[c]), first, last)
                     for c in CORRECTABLE[fact] if stored[c] != latest[c]]
    assert _rows(queries.ignored_corrections(spark, folder)) == sorted(expected, key=str)


def test_withdrawn_files_leave_no_trace(spark, case):
    folder, sim = case
    landing = read_landing(spark, folder)
    wh = W.Warehouse(spark, W.fresh_root(spark), prefix=f"t{uuid.uuid4().hex[:8]}_")
    wh.init_layers()
    W.daily_ingest(wh, landing, warn=False)
    first_day = sim.files["received_at"].min().date()  # full rosters, so that students fall back to later files

    def gone(file) -> bool:
        return file.received_at.date() == first_day or "resend" in file.file_name or file.file_name.endswith("7.json")

    names = [(f.file_name,) for f in sim.files.itertuples(index=False) if gone(f)]
    W.withdraw_files(wh, landing, spark.createDataFrame(names, "file_name string"))
    left = Simulation(folder, gone)
    for dataset, key in FEED_KEYS.items():
        columns = ddl_columns(BRONZE_DDL[dataset])
        expected = [tuple({key: k, **row}[c] for c in columns) for k, row in getattr(left, dataset).items()]
        assert _rows(wh.table("bronze", dataset).select(*columns)) == sorted(expected, key=str)
    assert _rows(wh.models().class_days) == sorted((tuple(r.values()) for r in left.class_days().values()), key=str)
    assert _rows(wh.table("bronze", "load_failures").select("file_name")) == sorted((o[0],) for o in left.outcomes if o[3] == "failed")


def test_withdrawing_a_day_without_files_changes_nothing(spark):
    assert warehouse_queries.withdraw_loads(spark, data_dir("sf0.001"), "1999-01-01").count() == 0


def test_a_query_text_over_all_layers(spark):
    folder = data_dir("sf0.001")
    sim = Simulation(folder)
    summary, grades = sim.student_summary(), defaultdict(lambda: [0, 0, 0])
    for student, row in sim.dim().items():
        if len(row["class_id"]) == 8 and row["class_id"].startswith("CLASS-") and row["class_id"][6:].isdigit():
            for k, n in enumerate((1, summary[student]["present_days"], summary[student]["total_attendance_days"])):
                grades[row["grade_level"]][k] += n
    assert _rows(warehouse_queries.run_custom_query(spark, folder)) == sorted(((g, *n) for g, n in grades.items()), key=str)
    counted = warehouse_queries.run_custom_query(spark, folder, "SELECT count(*) AS `{n}` FROM bronze.students -- 'all'")
    assert counted.select(F.col("`{n}`")).first()[0] == len(sim.students)

"""Missing marks, report cards, sources of class-days, repaired files and forecasts against a file-by-file replay."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from brute_force import Simulation, q2
from data_folders import data_dir
from schoolyard import queries, warehouse_queries
from schoolyard.plans import forecasts
from schoolyard.plans import warehouse as W
from schoolyard.plans.repairs import repair_failed_loads
from schoolyard.schemas import BRONZE_DDL, FEED_KEYS, ddl_columns
from schoolyard.sources.landing import read_landing


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    folder = data_dir(request.param)
    return folder, Simulation(folder)


def _rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def test_days_without_a_mark(spark, case):
    folder, sim = case
    marks = {(r["student_id"], r["attendance_date"]) for r in sim.attendance.values()}
    expected = []
    for day in {d for _, d in marks if d.weekday() < 5}:
        for student, states in sim.states.items():
            row = next((r for loaded, r in reversed(states) if loaded <= day), None)
            if row and (row["enrollment_status"] or "").strip(" ").upper() == "ACTIVE" and (student, day) not in marks:
                expected.append((student, day, *("UNKNOWN" if row[c] is None else row[c] for c in ("class_id", "student_name"))))
    assert _rows(queries.missing_marks(spark, folder)) == sorted(expected, key=str)


def test_loads_behind_class_days(spark, case):
    folder, sim = case
    _, attendance, assessments = sim.facts()
    expected = Counter()
    for fact, rows, key, day, raw in (("attendance", attendance, "attendance_id", "attendance_date", sim.attendance),
                                      ("assessments", assessments, "assessment_id", "assessment_date", sim.assessments)):
        for r in rows:
            if r["class_id"] is not None:
                source = raw[r[key]]
                expected[r["class_id"], r[day], fact, source["_source_file"], source["_ingested_at"]] += 1
    assert _rows(queries.class_day_sources(spark, folder)) == sorted(((*k, n) for k, n in expected.items()), key=str)


@pytest.mark.parametrize("span", [(None, None), ("2025-10-01", "2025-12-31")])
def test_report_cards(spark, case, span):
    folder, sim = case
    dim, _, assessments = sim.facts()
    own, of_class = defaultdict(list), defaultdict(list)
    for r in assessments:
        if r["class_id"] is not None and (span[0] is None or span[0] <= str(r["assessment_date"]) <= span[1]):
            subject = r["subject"].strip(" \t\r\n").upper()
            own[r["student_id"], subject].append(r["score_percentage"])
            of_class[r["class_id"], subject].append(r["score_percentage"])
    means = {k: q2(sum(v) / Decimal(len(v))) for k, v in own.items()}
    expected = []
    for (student, subject), scores in own.items():
        mine, name = means[student, subject], dim[student]["class_id"]
        better = sum(m > mine for (s, sub), m in means.items() if sub == subject and dim[s]["class_id"] == name)
        everyone = of_class[name, subject]
        expected.append((student, subject, name, dim[student]["student_name"], len(scores), mine, q2(sum(everyone) / Decimal(len(everyone))), better + 1))
    assert _rows(warehouse_queries.report_cards(spark, folder, *span)) == sorted(expected, key=str)


def test_repaired_files(spark, case):
    folder, sim = case
    landing, repaired = read_landing(spark, folder), Simulation(folder, repair=True)
    wh = W.Warehouse(spark, W.fresh_root(spark), prefix=f"t{uuid.uuid4().hex[:8]}_")
    wh.init_layers()
    W.daily_ingest(wh, landing, warn=False)
    rescued = _rows(repair_failed_loads(wh, landing))

    failed = {o[0] for o in sim.outcomes if o[3] == "failed"}
    raw = {dataset: getattr(sim, dataset) for dataset in FEED_KEYS}
    assert rescued == sorted(
        ((dataset, key, file, line, raw[dataset].get(key, {}).get("_source_file"))
         for (dataset, key), (file, line) in repaired.origins.items() if file in failed), key=str)
    assert rescued
    for dataset, key in FEED_KEYS.items():
        columns = ddl_columns(BRONZE_DDL[dataset])
        expected = [tuple({key: k, **row}[c] for c in columns) for k, row in getattr(repaired, dataset).items()]
        assert _rows(wh.table("bronze", dataset).select(*columns)) == sorted(expected, key=str)
    assert _rows(wh.models().class_days) == sorted((tuple(r.values()) for r in repaired.class_days().values()), key=str)

    rejected = _rows(wh.table("bronze", "rejected_lines"))
    assert {r[0] for r in rejected} <= failed and len({r[:3] for r in rejected}) == len(rejected)
    again = _rows(repair_failed_loads(wh, landing))
    assert [r[:4] for r in again] == [r[:4] for r in rescued]
    assert _rows(wh.table("bronze", "rejected_lines")) == rejected


def test_absence_forecasts(spark, case):
    folder, _ = case
    cutoff = dt.datetime(2026, 3, 1)
    past = Simulation(folder, lambda file: file.received_at >= cutoff)
    summary = past.student_summary()
    got = {r["student_id"]: r for r in queries.forecast_absences(spark, folder).collect()}
    assert set(got) == {s for s, r in past.dim().items() if r["is_active"]}
    for student, r in got.items():
        assert (r["class_id"], r["history_days"]) == (summary[student]["class_id"], summary[student]["total_attendance_days"])
        assert 0 <= r["expected_absence_rate"] <= 1


def test_forecasts_beat_one_rate_for_all(spark):
    """Judged on the marks that came after the forecast, of students with 20 days of them."""
    folder, day = data_dir("sf0.01"), dt.date(2026, 3, 1)
    later = defaultdict(lambda: defaultdict(bool))
    for r in Simulation(folder).facts()[1]:
        if r["attendance_date"] >= day:
            later[r["student_id"]][r["attendance_date"]] |= r["status"] == "ABSENT"
    past = Simulation(folder, lambda file: file.received_at >= dt.datetime(2026, 3, 1)).student_summary()
    forecast = {r["student_id"]: r["expected_absence_rate"] for r in queries.forecast_absences(spark, folder).collect()}
    common = sum(past[s]["absent_days"] for s in forecast) / sum(past[s]["total_attendance_days"] for s in forecast)
    errors = [(sum(later[s].values()) / len(later[s]) - guess, sum(later[s].values()) / len(later[s]) - common)
              for s, guess in forecast.items() if len(later[s]) >= 20]
    assert len(errors) >= 100
    assert sum(e * e for e, _ in errors) <= 0.6 * sum(e * e for _, e in errors)


def test_short_records_are_drawn_to_the_common_rate(spark):
    rows = [(f"often{i}", "c", 100, 40) for i in range(20)] + [(f"seldom{i}", "c", 100, 0) for i in range(20)] + [("new", "c", 0, 0), ("first", "c", 1, 1)]
    students = spark.createDataFrame(rows, "student_id string, class_id string, days int, absent int")
    rate = {r["student_id"]: r["expected_absence_rate"] for r in forecasts.expected_absence(students).collect()}
    assert rate["seldom0"] < 0.02 and 0.38 < rate["often0"] < 0.4
    assert rate["new"] == pytest.approx(801 / 4001) and rate["new"] < rate["first"] < 0.6
    nobody = forecasts.expected_absence(students.where("days = 0")).collect()
    assert [r["expected_absence_rate"] for r in nobody] == [0.0]
    assert forecasts.expected_absence(students.limit(0)).count() == 0

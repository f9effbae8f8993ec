"""Randomly generated, deliberately messy landing zones: Spark equals the replay.

Every file, id and value here is made up for the test. Each seed writes a small
landing zone with the awkward cases the loads must get right - the same id twice
in one file and across files, re-sent files with changed values, files received at
the same instant (file name breaks the tie), null and blank keys, impossible dates,
missing header columns, every JSON envelope, invalid JSON, non-object records,
fractional and string scores - and the whole pipeline is compared with the plain
Python replay in ``brute_force``.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile

import pandas as pd
import pytest

from brute_force import Simulation
from schoolyard.plans.models import Models
from schoolyard.schemas import CLASS_DAY_COLUMNS, STUDENT_SUMMARY_COLUMNS
from schoolyard.sources.landing import read_landing

ROSTER_HEADER = ["student_id", "student_name", "class_id", "grade_level", "enrollment_status", "updated_at"]
ATT_HEADER = ["attendance_id", "student_id", "attendance_date", "status", "created_at"]


def _maybe(rng, p, value, other=None):
    return other if rng.random() < p else value


def _write_landing(seed: int) -> str:
    rng = random.Random(seed)
    base = dt.datetime(2025, 9, 1, 6, 0, 0)
    files, roster, att, docs = [], [], [], []
    students = [f"S-{i:04d}" for i in range(1, 25)] + ["STU7", "s-0003"]
    classes = ["CLASS-01", "CLASS-02", "class-03", "CLASS-4"]

    def stamp(i):
        # Some files share a received time, so the file name decides their order.
        return base + dt.timedelta(hours=(i // 2) * 7)

    for i in range(6):
        name = f"d0{i % 2}/roster/students_{i}.csv"
        header = list(ROSTER_HEADER)
        if i == 4:
            header = ["class_id", "student_id", "student_name", "enrollment_status", "grade_level", "updated_at", "extra"]
        if i == 5 and seed % 2:
            header = header[:-1]
        files.append((name, "students", stamp(i), ",".join(header)))
        for line in range(1, rng.randint(3, 9)):
            sid = rng.choice(students)
            if rng.random() < 0.04:
                sid = rng.choice([None, " "])
            grade = _maybe(rng, 0.05, rng.choice([" 9", "10", "11", "+3"]), rng.choice(["ten", None, "4.5"]))
            upd = _maybe(rng, 0.1, f"2025-0{rng.randint(1, 9)}-1{rng.randint(0, 9)} 0{rng.randint(0, 9)}:00:00",
                         rng.choice([None, "2025-08-01T07:30:00", "2025-02-30 10:00:00"]))
            roster.append((name, line, sid, _maybe(rng, 0.1, f"Name {line}", None),
                           _maybe(rng, 0.1, rng.choice(classes), None), grade,
                           rng.choice(["ACTIVE", "INACTIVE", "active", " Active ", None]), upd))
    att_ids = [f"ATT-{i:03d}" for i in range(60)]
    for i in range(10):
        name = f"d0{i % 2}/attendance/att_{i}{'_resend' if i % 4 == 3 else ''}.csv"
        header = list(ATT_HEADER)
        if i == 7:
            header = ["student_id", "attendance_id", "status", "attendance_date", "created_at", "period"]
        if i == 8 and seed % 3 == 0:
            header = header[:4]
        files.append((name, "attendance", stamp(i + 1), ",".join(header) if i != 9 or seed % 2 else None))
        for line in range(1, rng.randint(4, 14)):
            aid = rng.choice(att_ids)
            if rng.random() < 0.03:
                aid = rng.choice([None, ""])
            day = _maybe(rng, 0.03, f"2025-09-{rng.randint(1, 28):02d}", rng.choice(["2025-09-35", "09/03/2025", None]))
            created = _maybe(rng, 0.2, f"2025-09-{rng.randint(1, 28):02d}T08:{rng.randint(0, 5)}0:00", None)
            att.append((name, line, aid, _maybe(rng, 0.05, rng.choice(students), None), day,
                        rng.choice(["PRESENT", "ABSENT", "present", " PRESENT ", "LATE", None]), created))
    asm_ids = [f"ASM-{i:03d}" for i in range(40)] + [9000001234]

    def record():
        rec = {
            "assessment_id": rng.choice(asm_ids),
            "student_id": rng.choice(students),
            "subject": rng.choice(["Math", "math ", None, "Science"]),
            "score": rng.choice([rng.randint(0, 100), 25.5, -1, 105, 85.9]),
            "max_score": rng.choice([100, 100, 50, 0]),
            "assessment_date": f"2025-09-{rng.randint(1, 28):02d}",
            "created_at": rng.choice(["2025-09-02T10:00:00", "2025-09-02 09:00:00Z", "2025-09-01T10:00:00+01:00"]),
        }
        if rng.random() < 0.3:
            rec["meta"] = {"term": "T1", "grader": rng.choice([None, {"staff_id": "T-1"}])}
        return rec

    for i in range(9):
        name = f"d00/assessments/doc_{i}.json"
        files.append((name, "assessments", stamp(i + 2), None))
        recs = [record() for _ in range(rng.randint(1, 6))]
        kind = i % 9
        if kind == 0:
            body = json.dumps(recs)
        elif kind == 1:
            body = json.dumps({"data": recs, "assessments": [record()]})
        elif kind == 2:
            body = json.dumps({"assessments": recs})
        elif kind == 3:
            body = json.dumps(recs[0], indent=2)
        elif kind == 4:
            body = json.dumps(recs)[:-5]
        elif kind == 5:
            body = rng.choice(["", "[]", '{"data": null}'])
        elif kind == 6:
            body = json.dumps(recs + [5])
        elif kind == 7:
            recs[0]["score"] = rng.choice(["N/A", None])
            body = json.dumps(recs)
        else:
            recs[-1]["assessment_date"] = "2025-13-01"
            body = json.dumps({"data": recs})
        docs.append((name, body))

    folder = tempfile.mkdtemp(prefix=f"landing-{seed}-")
    pd.DataFrame(files, columns=["file_name", "dataset", "received_at", "header"]).to_parquet(
        os.path.join(folder, "landing_files.parquet"), coerce_timestamps="us")
    pd.DataFrame(roster, columns=["file_name", "line_no", *ROSTER_HEADER]).astype({"line_no": "int32"}).to_parquet(
        os.path.join(folder, "roster_rows.parquet"))
    pd.DataFrame(att, columns=["file_name", "line_no", *ATT_HEADER]).astype({"line_no": "int32"}).to_parquet(
        os.path.join(folder, "attendance_rows.parquet"))
    pd.DataFrame(docs, columns=["file_name", "body"]).to_parquet(os.path.join(folder, "assessment_docs.parquet"))
    return folder


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def _expected(items, cols):
    return sorted((tuple(v[c] for c in cols) for v in items), key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3, 6])
def test_random_landing_matches_replay(spark, seed):
    folder = _write_landing(seed)
    sim = Simulation(folder)
    m = Models(read_landing(spark, folder))
    scols = ["student_id", "student_name", "class_id", "grade_level", "enrollment_status", "updated_at",
             "_ingested_at", "_source_file"]
    assert _rows(m.students, scols) == _expected(({**v, "student_id": k} for k, v in sim.students.items()), scols)
    acols = ["attendance_id", "student_id", "attendance_date", "status", "created_at", "_ingested_at", "_source_file"]
    assert _rows(m.attendance, acols) == _expected(sim.attendance.values(), acols)
    xcols = ["assessment_id", "student_id", "subject", "score", "max_score", "assessment_date", "created_at",
             "_ingested_at", "_source_file"]
    assert _rows(m.assessments, xcols) == _expected(sim.assessments.values(), xcols)
    fcols = ["file_name", "dataset", "received_at", "status", "reason", "rows_read", "rows_added", "table_total"]
    got = m.load("students").files.unionByName(m.load("attendance").files).unionByName(m.load("assessments").files)
    assert _rows(got, fcols) == sorted((tuple(o) for o in sim.outcomes), key=repr)
    assert _rows(m.class_days, list(CLASS_DAY_COLUMNS)) == _expected(sim.class_days().values(), CLASS_DAY_COLUMNS)
    assert _rows(m.student_summary, list(STUDENT_SUMMARY_COLUMNS)) == _expected(
        sim.student_summary().values(), STUDENT_SUMMARY_COLUMNS)

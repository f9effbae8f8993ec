"""Header-bound CSV reading and the streaming ingest, on files the tests write.

Names and ids in these files are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from schoolyard.sources import csv_files


def _write(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_roster_binds_by_header_name(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    _write(root, "d01/roster/a.csv",
           "student_id,student_name,class_id,grade_level,enrollment_status,updated_at\n"
           'S-5120,"van Dijk, Noor",CLASS-05, 4,ACTIVE,2025-09-22T07:50:00\n'
           'S-0002,"Say ""hi""",CLASS-02,ten,Active ,\n')
    _write(root, "d01/roster/b.csv",
           "class_id,student_id,student_name,enrollment_status,grade_level,updated_at,homeroom_teacher\n"
           "CLASS-03,S-0003,Zoë,INACTIVE,9,2025-01-02 08:00:00,Ms X\n")
    _write(root, "d01/roster/c.csv",
           "student_id,student_name,class_id,grade_level,enrollment_status\n"
           "S-0004,No Time,CLASS-04,9,ACTIVE\n")
    rows = csv_files.read_roster_csv(spark, f"{root}/*/roster/*.csv", root=root).collect()
    got = sorted((r["file_name"], r["student_id"], r["student_name"], r["class_id"], r["grade_level"],
                  r["enrollment_status"], r["updated_at"]) for r in rows)
    assert got == [
        ("d01/roster/a.csv", "S-0002", 'Say "hi"', "CLASS-02", None, "Active ", None),
        ("d01/roster/a.csv", "S-5120", "van Dijk, Noor", "CLASS-05", 4, "ACTIVE", dt.datetime(2025, 9, 22, 7, 50)),
        ("d01/roster/b.csv", "S-0003", "Zoë", "CLASS-03", 9, "INACTIVE", dt.datetime(2025, 1, 2, 8)),
    ]


def test_attendance_dates_are_strict(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    _write(root, "d01/attendance/x.csv",
           "student_id,attendance_id,status,attendance_date,created_at,period\n"
           "S-0001,ATT-1, PRESENT ,2025-09-03,2025-09-03T08:00:00,1\n"
           "S-0001,ATT-2,ABSENT,09/03/2025,,2\n"
           "S-0001,ATT-3,ABSENT,2025-09-35,2025-09-03 08:00:00,3\n")
    rows = sorted(csv_files.read_attendance_csv(spark, f"{root}/*/attendance/*.csv", root=root).collect(),
                  key=lambda r: r["attendance_id"])
    assert [(r["attendance_id"], r["status"], r["attendance_date"], r["created_at"]) for r in rows] == [
        ("ATT-1", " PRESENT ", dt.date(2025, 9, 3), dt.datetime(2025, 9, 3, 8)),
        ("ATT-2", "ABSENT", None, None),
        ("ATT-3", "ABSENT", None, dt.datetime(2025, 9, 3, 8)),
    ]


ROSTER = "student_id,student_name,class_id,grade_level,enrollment_status,updated_at"
LONG_NAME = 'Zoë, "Z"\n' + "x" * 200_000


def _folder_of_files() -> str:
    root = tempfile.mkdtemp(prefix="files ")
    _write(root, "d 1/roster/a b.csv", f"{ROSTER},a,b,c\r\n" + 'S-1,"' + LONG_NAME.replace('"', '""') + '",CLASS-01,7,ACTIVE,,1,2,3\r\n\r\nS-2,,CLASS-01,7\r\n')
    _write(root, "d 1/roster/short.csv", "student_id,student_name\nS-3,Nobody\n")
    _write(root, "d 1/attendance/{x}.csv", "status,attendance_date,student_id,attendance_id,created_at\nPRESENT,2025-09-03,S-1,A-1,\nABSENT,2025-09-04,S-1,A-2,\n")
    _write(root, "d 1/assessments/q.json", '[{"assessment_id": "Q", "student_id": "S-1", "subject": null, "score": "3", "max_score": 4.0,'
           ' "assessment_date": "2025-09-03", "created_at": null}]')
    _write(root, "d 1/assessments/broken.json", "[{")
    _write(root, "d 1/readme.txt", "no feed")
    return root


class _Stopped(Exception):
    """Stands for a cluster that is lost right after a write."""

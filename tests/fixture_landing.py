"""A tiny landing zone: four students of two classes, five attendance marks on two days, three quizzes.

All names, ids and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from schoolyard.sources.landing import Landing

FILES = "file_name string, dataset string, received_at timestamp_ntz, header string"
ROSTER = ("file_name string, line_no int, student_id string, student_name string, class_id string, "
          "grade_level string, enrollment_status string, updated_at string")
ATT = ("file_name string, line_no int, attendance_id string, student_id string, attendance_date string, "
       "status string, created_at string")
DOCS = "file_name string, body string"

RECS = """{"data": [
 {"assessment_id": "QZ-HIS-4", "student_id": "S-2101", "subject": "History", "score": 17, "max_score": 20,
  "assessment_date": "2025-09-16", "created_at": "2025-09-16 15:20:00"},
 {"assessment_id": "QZ-PHY-9", "student_id": "S-2103", "subject": "Physics", "score": 33, "max_score": 60,
  "assessment_date": "2025-09-16", "created_at": "2025-09-18 08:05:00"},
 {"assessment_id": "QZ-BIO-2", "student_id": "S-2104", "subject": "Biology", "score": 48, "max_score": 64,
  "assessment_date": "2025-09-17", "created_at": "2025-09-18 08:06:30"}]}"""


def fixture_landing(spark, extra_files=(), extra_roster=(), extra_att=(), extra_docs=()) -> Landing:
    t = dt.datetime(2025, 9, 18, 18, 30, 0)
    files = [
        ("d00/roster/students.csv", "students", t, "student_id,student_name,class_id,grade_level,enrollment_status,updated_at"),
        ("d00/attendance/attendance.csv", "attendance", t, "attendance_id,student_id,attendance_date,status,created_at"),
        ("d00/assessments/assessments.json", "assessments", t, None),
        *extra_files,
    ]
    roster = [
        ("d00/roster/students.csv", 1, "S-2104", "Tomás Ibarra", "CLASS-12", "9", "ACTIVE", "2025-08-28 11:40:12"),
        ("d00/roster/students.csv", 2, "S-2101", "Amara Okafor", "CLASS-07", "6", "ACTIVE", "2025-08-20 09:15:00"),
        ("d00/roster/students.csv", 3, "S-2103", "Mei Tanaka", "CLASS-07", "6", "ACTIVE", "2025-08-20 09:15:00"),
        ("d00/roster/students.csv", 4, "S-2102", "Lars Nygård", "CLASS-07", "6", "ACTIVE", "2025-09-01 16:02:45"),
        *extra_roster,
    ]
    att = [
        ("d00/attendance/attendance.csv", 1, "ATT-710", "S-2101", "2025-09-16", "PRESENT", "2025-09-16 08:31:00"),
        ("d00/attendance/attendance.csv", 2, "ATT-711", "S-2102", "2025-09-16", "ABSENT", "2025-09-16 08:31:00"),
        ("d00/attendance/attendance.csv", 3, "ATT-712", "S-2103", "2025-09-16", "PRESENT", "2025-09-16 08:47:19"),
        ("d00/attendance/attendance.csv", 4, "ATT-713", "S-2104", "2025-09-16", "PRESENT", "2025-09-16 08:29:00"),
        ("d00/attendance/attendance.csv", 5, "ATT-714", "S-2104", "2025-09-17", "ABSENT", "2025-09-17 08:30:00"),
        *extra_att,
    ]
    docs = [("d00/assessments/assessments.json", RECS), *extra_docs]
    return Landing(
        files=spark.createDataFrame(files, FILES),
        roster=spark.createDataFrame(roster, ROSTER),
        attendance=spark.createDataFrame(att, ATT),
        docs=spark.createDataFrame(docs, DOCS),
    )

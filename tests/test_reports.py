"""Reports over a small hand-made class-day table (values made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from schoolyard.plans import reports
from schoolyard.schemas import CLASS_DAY_COLUMNS

SCHEMA = ("class_id string, date date, total_students int, students_with_attendance int, present_count int, "
          "absent_count int, attendance_rate decimal(5,2), students_with_assessment int, assessment_count int, "
          "avg_score decimal(5,2)")


def _days(spark):
    rows = [
        ("CLASS-01", dt.date(2025, 9, 7), 30, 28, 25, 3, D("0.89"), 18, 22, D("74.50")),   # a Sunday
        ("CLASS-01", dt.date(2025, 9, 8), 30, 10, 8, 2, D("0.80"), 0, 0, D("0.00")),       # the next Monday
        ("CLASS-01", dt.date(2025, 9, 9), 30, 0, 0, 0, D("0.00"), 2, 2, D("90.00")),       # assessments only
        ("CLASS-02", dt.date(2025, 9, 8), 12, 12, 9, 3, D("0.75"), 5, 5, D("61.25")),
        ("CLASS-0'1", dt.date(2025, 9, 8), 1, 1, 1, 0, D("1.00"), 0, 0, D("0.00")),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_class_history_label_and_order(spark):
    rows = reports.class_history(_days(spark), "CLASS-01").collect()
    assert [r["date"].day for r in rows] == [9, 8, 7]
    assert [r["attendance_pct"] for r in rows] == ["0.0%", "80.0%", "89.0%"]


def test_weekly_attendance_splits_sunday_and_monday(spark):
    rows = reports.weekly_attendance(_days(spark)).where("class_id = 'CLASS-01'").collect()
    assert [(r["week_start"], r["total_present"], r["avg_attendance_rate"]) for r in rows] == [
        (dt.date(2025, 9, 1), 25, D("0.89")),
        (dt.date(2025, 9, 8), 8, D("0.40")),
    ]


def test_low_attendance_excludes_exact_threshold(spark):
    rows = reports.low_attendance(_days(spark)).collect()
    assert [(r["class_id"], r["attendance_rate"]) for r in rows] == [("CLASS-01", D("0.00")), ("CLASS-02", D("0.75"))]


def test_class_performance_quote_is_data(spark):
    assert reports.class_performance(_days(spark), "CLASS-0'1").count() == 1
    assert reports.class_performance(_days(spark), "CLASS-0'1' OR '1'='1").count() == 0
    assert reports.class_performance(_days(spark), "").count() == 5


def test_class_score_ranking_only_assessed_days(spark):
    rows = reports.class_score_ranking(_days(spark)).collect()
    assert [(r["class_id"], r["overall_avg_score"], r["days_with_assessments"], r["total_assessments"]) for r in rows] == [
        ("CLASS-01", D("82.25"), 2, 24), ("CLASS-02", D("61.25"), 1, 5)]


def test_statistics_and_trend(spark):
    stats = {r["class_id"]: r for r in reports.class_statistics(_days(spark)).collect()}
    c1 = stats["CLASS-01"]
    assert (c1["total_days"], c1["avg_attendance_rate_pct"], c1["overall_avg_score"]) == (3, D("56.33"), D("54.83"))
    trend = {r["date"]: r for r in reports.daily_trend(_days(spark)).collect()}
    d = trend[dt.date(2025, 9, 8)]
    assert (d["active_classes"], d["total_present"], d["avg_attendance"]) == (3, 18, D("0.85"))


def test_dashboard_and_previews(spark):
    dash = reports.class_dashboard(_days(spark), limit=2).collect()
    assert [(r["class_id"], r["attendance_rate_pct"]) for r in dash] == [("CLASS-0'1", D("100.00")), ("CLASS-01", D("89.00"))]
    assert reports.class_preview(_days(spark)).columns == list(CLASS_DAY_COLUMNS)
    one = reports.class_day_lookup(_days(spark), "CLASS-02", "2025-09-08").collect()
    assert len(one) == 1 and one[0]["present_count"] == 9

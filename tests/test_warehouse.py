"""Warehouse jobs on a tiny landing zone: counts, metrics, replay, gates, inserts."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from fixture_landing import fixture_landing
from schoolyard.plans import warehouse as W
from schoolyard.plans.models import Models
from schoolyard.schemas import CLASS_DAY_COLUMNS
from schoolyard.warehouse_queries import DuplicateKeyError, EXAMPLE_CLASS_DAY, insert_class_day


def _wh(spark):
    return W.Warehouse(spark, W.fresh_root(spark), prefix=f"t{uuid.uuid4().hex[:8]}_")


def test_full_run_counts_and_metrics(spark):
    wh = _wh(spark)
    summary = W.warehouse_run(wh, fixture_landing(spark))
    counts = {(r["stage"], r["table_name"]): r["row_count"] for r in summary.counts.collect()}
    assert counts == {
        ("ingestion", "students"): 4, ("ingestion", "attendance"): 5, ("ingestion", "assessments"): 3,
        ("transformation", "dim_students"): 4, ("transformation", "fact_attendance"): 5,
        ("transformation", "fact_assessments"): 3,
        ("analytics", "class_daily_performance"): 3, ("analytics", "student_performance_summary"): 4,
    }
    assert summary.duration >= 0
    days = wh.table("gold", "class_daily_performance").orderBy("class_id", "date").collect()
    assert [tuple(r[c] for c in ("class_id", "total_students", "present_count", "absent_count", "attendance_rate",
                                 "assessment_count", "avg_score")) for r in days] == [
        ("CLASS-07", 3, 2, 1, D("0.67"), 2, D("70.00")),
        ("CLASS-12", 1, 1, 0, D("1.00"), 0, D("0.00")),
        ("CLASS-12", 1, 0, 1, D("0.00"), 1, D("75.00")),
    ]
    assert days[0]["_created_at"] is not None
    lars = wh.table("gold", "student_performance_summary").where("student_id = 'S-2102'").first()
    assert (lars["total_attendance_days"], lars["absent_days"], lars["total_assessments"], lars["avg_score"]) == (1, 1, 0, None)
    tables = {t.name for t in spark.catalog.listTables(wh.db("gold"))}
    assert tables == {"class_daily_performance", "student_performance_summary"}


def test_replay_adds_nothing_and_upsert_replaces(spark):
    wh = _wh(spark)
    landing = fixture_landing(spark)
    W.daily_ingest(wh, landing, warn=False)
    again = {r["dataset"]: r["rows"] for r in W.daily_ingest(wh, landing, warn=False).collect()}
    assert again == {"students": 4, "attendance": 0, "assessments": 0}
    assert wh.table("bronze", "attendance").count() == 5
    # A later file moves a student with an older updated_at (it still wins), changes a
    # stored attendance status (ignored) and adds a late attendance id (accepted).
    t2 = dt.datetime(2025, 10, 1, 6, 0, 0)
    later = fixture_landing(
        spark,
        extra_files=[("d00/roster/students_2.csv", "students", t2, "student_id,student_name,class_id,grade_level,enrollment_status,updated_at"),
                     ("d00/attendance/attendance_2.csv", "attendance", t2, "attendance_id,student_id,attendance_date,status,created_at")],
        extra_roster=[("d00/roster/students_2.csv", 1, "S-2101", "Amara Okafor", "CLASS-12", "6", "ACTIVE", "2025-06-30 12:00:00")],
        extra_att=[("d00/attendance/attendance_2.csv", 1, "ATT-710", "S-2101", "2025-09-16", "ABSENT", None),
                   ("d00/attendance/attendance_2.csv", 2, "ATT-650", "S-2102", "2025-09-02", "PRESENT", None)],
    ).restrict(spark.createDataFrame([("d00/roster/students_2.csv",), ("d00/attendance/attendance_2.csv",)], "file_name string"))
    W.daily_ingest(wh, later, warn=False)
    moved = wh.table("bronze", "students").where("student_id = 'S-2101'").first()
    assert moved["class_id"] == "CLASS-12" and moved["_source_file"] == "students_2.csv"
    assert wh.table("bronze", "students").count() == 4
    att = {r["attendance_id"]: r["status"] for r in wh.table("bronze", "attendance").collect()}
    assert att["ATT-710"] == "PRESENT" and "ATT-650" in att


def test_failed_replace_leaves_table(spark):
    wh = _wh(spark)
    wh.init_layers(("gold",))
    good = Models(fixture_landing(spark)).class_days
    wh.replace("gold", "class_daily_performance", good)
    before = sorted(tuple(r) for r in wh.table("gold", "class_daily_performance").select(*CLASS_DAY_COLUMNS).collect())
    broken = good.withColumn("total_students", (F.col("total_students") / F.lit(0)).cast("int"))
    with pytest.raises(Exception):
        wh.replace("gold", "class_daily_performance", broken)
    after = sorted(tuple(r) for r in wh.table("gold", "class_daily_performance").select(*CLASS_DAY_COLUMNS).collect())
    assert after == before


def test_insert_values_default_and_duplicate(spark):
    wh = _wh(spark)
    wh.init_layers(("gold",))
    wh.replace("gold", "class_daily_performance", Models(fixture_landing(spark)).class_days)
    fresh = {**EXAMPLE_CLASS_DAY, "date": dt.date(2025, 1, 11)}
    insert_class_day(wh, fresh)
    row = wh.table("gold", "class_daily_performance").where("date = DATE'2025-01-11'").first()
    assert row["_created_at"] is not None and row["attendance_rate"] == D("0.89") and row["total_students"] == 30
    n = wh.table("gold", "class_daily_performance").count()
    assert n == 4
    with pytest.raises(DuplicateKeyError):
        insert_class_day(wh, fresh)
    assert wh.table("gold", "class_daily_performance").count() == n


def test_gate_stops_gold_when_silver_fails(spark):
    wh = _wh(spark)
    # Every attendance mark has an invalid status, so the attendance fact is empty.
    landing = fixture_landing(spark)
    bad = landing.attendance.withColumn("status", F.lit("LATE"))
    from schoolyard.sources.landing import Landing

    W.daily_ingest(wh, Landing(landing.files, landing.roster, bad, landing.docs), warn=False)
    wh.init_layers()
    with pytest.raises(W.GateFailed):
        W.rebuild_models(wh)
    assert wh.table("gold", "class_daily_performance").count() == 0


def test_incremental_refresh_equals_rebuild(spark):
    wh = _wh(spark)
    first = fixture_landing(spark)
    W.daily_ingest(wh, first, warn=False)
    W.run_transformations(wh)
    W.run_analytics(wh)
    old = W.silver_snapshot(wh)
    t2 = dt.datetime(2025, 10, 1, 6, 0, 0)
    header = "student_id,student_name,class_id,grade_level,enrollment_status,updated_at"
    full = fixture_landing(
        spark,
        extra_files=[("d00/roster/s2.csv", "students", t2, header),
                     ("d00/attendance/a2.csv", "attendance", t2, "attendance_id,student_id,attendance_date,status,created_at")],
        extra_roster=[("d00/roster/s2.csv", 1, "S-2103", "Mei Tanaka", "CLASS-12", "7", "ACTIVE", "2025-09-30 10:00:00"),
                      ("d00/roster/s2.csv", 2, "S-2177", "Ines Moreau", "CLASS-07", "6", "INACTIVE", "2025-09-30 10:00:00")],
        extra_att=[("d00/attendance/a2.csv", 1, "ATT-690", "S-2104", "2025-09-11", "PRESENT", None)],
    )
    later = full.received_from(t2)
    W.daily_ingest(wh, later, warn=False)
    W.run_transformations(wh)
    W.refresh_class_days(wh, *old)
    got = sorted(tuple(r) for r in wh.table("gold", "class_daily_performance").select(*CLASS_DAY_COLUMNS).collect())
    want = sorted(tuple(r) for r in Models(full).class_days.collect())
    assert got == want


def test_a_new_class_size_recomputes_no_class_day(spark):
    """A student without marks changes the size of their class, not what its days count."""
    wh, first = _wh(spark), fixture_landing(spark)
    W.daily_ingest(wh, first, warn=False)
    W.run_transformations(wh)
    W.run_analytics(wh)
    old = W.silver_snapshot(wh)
    later = dt.datetime(2025, 10, 1, 6, 0, 0)
    header = "student_id,student_name,class_id,grade_level,enrollment_status,updated_at"
    full = fixture_landing(spark, extra_files=[("d00/roster/s2.csv", "students", later, header)],
                           extra_roster=[("d00/roster/s2.csv", 1, "S-2199", "Ravi Lindqvist", "CLASS-07", "7", "ACTIVE", None)])
    W.daily_ingest(wh, full.received_from(later), warn=False)
    W.run_transformations(wh)
    assert W.refresh_class_days(wh, *old) == 0
    got = sorted(tuple(r) for r in wh.table("gold", "class_daily_performance").select(*CLASS_DAY_COLUMNS).collect())
    assert got == sorted(tuple(r) for r in Models(full).class_days.collect())
    assert got != sorted(tuple(r) for r in Models(first).class_days.collect())


def test_adhoc_sql_runs_as_written(spark):
    wh = _wh(spark)
    wh.init_layers(("gold",))
    wh.replace("gold", "class_daily_performance", Models(fixture_landing(spark)).class_days)
    days = f"{wh.db('gold')}.class_daily_performance"
    df, n = wh.run_custom_query(f"SELECT *, '{{gold}} %s' AS t -- {{a}} ; 'b\nFROM {days} WHERE class_id = :c AND class_id RLIKE '[0-9]{{2}}$'", {"c": "CLASS-07"})
    assert n == 1 and df.first()["present_count"] == 2 and df.first()["t"] == "{gold} %s"
    _, none = wh.run_custom_query(f"SELECT * FROM {days} WHERE class_id = :c", {"c": "CLASS-01' OR '1'='1"})
    assert none == 0
    wh.register("staged_days", Models(fixture_landing(spark)).class_days)
    assert wh.query("SELECT count(*) AS n FROM staged_days").first()["n"] == 3

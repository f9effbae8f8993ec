"""Values and files at the edge of what the loads accept."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from schoolyard.functions.columns import exact_mean_2dp, full_match, iso_date
from schoolyard.operators.ordering import running_total
from schoolyard.plans.reports import low_attendance
from schoolyard.sources.csv_files import read_csv_by_header
from schoolyard.sources.json_docs import document_shapes


def test_patterns_match_whole_values(spark):
    rows = spark.createDataFrame([("S-1",), ("S-1\n",), ("S-1zzz",), ("T",), (None,)], "id string")
    assert [r[0] for r in rows.select(full_match("id", r"S-1|T")).collect()] == [True, False, False, True, False]
    days = spark.createDataFrame([("2025-09-03",), ("2025-09-03\n",)], "day string")
    assert [r[0] for r in days.select(iso_date("day")).collect()] == [dt.date(2025, 9, 3), None]


def test_mean_is_rounded_once(spark):
    rows = spark.range(20_001).select(F.when(F.col("id") < 9_999, "0.01").otherwise("0").cast("decimal(5,2)").alias("v"))
    assert rows.agg(exact_mean_2dp(F.col("v"))).first()[0] == Decimal("0.00")
    few = spark.createDataFrame([("a", Decimal("0.01")), ("a", Decimal("0.00")), ("b", None)], "k string, v decimal(5,2)")
    assert dict(few.groupBy("k").agg(exact_mean_2dp(F.col("v"))).collect()) == {"a": Decimal("0.01"), "b": None}


def test_threshold_keeps_its_digits(spark):
    days = spark.createDataFrame([("C", dt.date(2025, 9, 3), Decimal("0.80"), 8, 2)],
                                 "class_id string, date date, attendance_rate decimal(5,2), present_count int, absent_count int")
    assert low_attendance(days, "0.804").count() == 1 and low_attendance(days, "0.80").count() == 0


def test_running_total_over_many_rows(spark):
    rows = spark.range(400_000).select("id", F.hash("id").alias("place"), F.lit(1).alias("n"))
    got = running_total(rows, "n", ["place", "id"], ranges=7).agg(F.count("*"), F.count_distinct("running_total"), F.max("running_total")).first()
    assert tuple(got) == (400_000, 400_000, 400_000)


def test_wide_csv_files_and_names_with_blanks(spark, tmp_path):
    folder = tmp_path / "wide files"
    folder.mkdir()
    names = [f"extra{i}" for i in range(74)] + ["pupil"]
    (folder / "a +b%.csv").write_text(",".join(names) + "\n" + ",".join(map(str, range(75))) + "\n")
    rows = read_csv_by_header(spark, str(folder), ["pupil"], root=str(folder)).collect()
    assert [tuple(r) for r in rows] == [("a +b%.csv", 1, "74")]


def test_documents_hold_one_json_value(spark):
    bodies = {"one": '[{"a": 1}]\n', "two": '{"a": 1}\n{"a": 2}', "text": '[{"a": 1}] xyz', "closed": '[{"a": 1}]] [0', "comma": '{"a": 1}, {"a": 2}'}
    docs = spark.createDataFrame(list(bodies.items()), "file_name string, body string")
    assert {r.file_name: r["shape"] for r in document_shapes(docs).collect()} == {"one": "array", **dict.fromkeys(["two", "text", "closed", "comma"], "invalid")}

"""Assessment documents: envelopes, text values, typing, flattening, load rules.

All documents here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from schoolyard.sources import json_docs as J

REC = ('{"subject": "Geography", "student_id": "S-3320", "assessment_id": "MAP-7", "score": 41, "max_score": 45, '
       '"created_at": "2025-11-21T13:45:10", "assessment_date": "2025-11-20"}')


def _docs(spark, rows):
    return spark.createDataFrame(rows, "file_name string, body string")


def test_shapes(spark):
    docs = _docs(spark, [
        ("arr", f"[{REC}]"),
        ("data", f'{{"data": [{REC}, {REC}], "assessments": []}}'),
        ("asm", f'{{"assessments": [{REC}]}}'),
        ("obj", REC),
        ("bad", '[{"a": 1}'),
        ("empty", ""),
        ("none", "[]"),
        ("nullchosen", '{"data": null}'),
    ])
    got = {r["file_name"]: (r["shape"], r["records"], r["both_keys"]) for r in J.document_shapes(docs).collect()}
    assert got == {
        "arr": ("array", 1, False), "data": ("data", 2, True), "asm": ("assessments", 1, False),
        "obj": ("object", 1, False), "bad": ("invalid", None, False), "empty": ("invalid", None, False),
        "none": ("array", 0, False), "nullchosen": ("data", None, False),
    }


def test_text_values_keep_numbers_as_written(spark):
    long_id = "9" * 41
    docs = _docs(spark, [("d", f'[7, {{"assessment_id": {long_id}, "score": 25.50, "max_score": 1e2, "subject": null, "student_id": true}},'
                               ' {"score": 85.0, "subject": {"a": [1.0, "x"]}, "assessment_id": "\\ud800!"}]')])
    rows = sorted(J.parse_assessment_json(docs).collect(), key=lambda r: r["record_no"])
    assert [(r["record_no"], r["assessment_id"], r["score"], r["max_score"], r["subject"], r["student_id"]) for r in rows] == [
        (2, long_id, "25.50", "1e2", None, "true"), (3, "?!", "85.0", None, '{"a":[1.0,"x"]}', None)]


def test_the_last_of_repeated_keys_counts(spark):
    docs = _docs(spark, [("d", f'{{"data": 1, "data": [{REC[:-1]}, "score": 12}}]}}')])
    assert [(r["shape"], r["score"]) for r in J.parse_assessment_json(docs).collect()] == [("data", "12")]
    assert J.document_outcomes(docs).first()["reason"] is None


def test_a_long_document_is_read_whole(spark):
    comment = "long " * 40_000
    records = ",".join(f'{{"assessment_id": "A-{i}", "comment": "{comment}"}}' for i in range(150))
    docs = _docs(spark, [("small", REC), ("long", f"[{records}]"), ("after", REC)]).coalesce(1)
    assert J.parse_assessment_json(docs).where("file_name = 'long'").count() == 150
    assert J.document_shapes(docs).count() == 3


def test_coerce_truncates_and_flags(spark):
    docs = _docs(spark, [("d", '[{"assessment_id": 7, "score": 85.9, "max_score": -1.5, "assessment_date": "2025-13-01",'
                               ' "created_at": "2025-01-10T01:00:00+01:00"}, {"assessment_id": "x", "score": "N/A"},'
                               ' {"assessment_id": "y", "score": "85", "max_score": "-7"}, {"score": "85.9"}, {"score": 1e2, "max_score": 1e12}]')])
    rows = sorted(J.coerce_assessment_types(docs).collect(), key=lambda r: r["record_no"])
    a, b, c, d, e = rows
    assert (a["assessment_id"], a["score"], a["max_score"], a["assessment_date"]) == ("7", 85, -1, None)
    assert a["created_at"] == dt.datetime(2025, 1, 10, 1, 0, 0)
    assert a["cast_failed"] is True
    assert b["score"] is None and b["cast_failed"] is True
    assert (c["score"], c["max_score"], c["cast_failed"]) == (85, -7, False)
    assert (d["score"], d["cast_failed"]) == (None, True)
    assert (e["score"], e["max_score"], e["cast_failed"]) == (100, None, True)


def test_flatten_nested(spark):
    docs = _docs(spark, [("d", '[{"assessment_id": "A", "meta": {"term": "T1", "kind": "quiz", "grader": {"staff_id": "T-9"}},'
                               ' "comment": "très bien"}, {"assessment_id": "B", "meta": {"term": "T2", "grader": null}},'
                               ' {"assessment_id": "C"}]')])
    got = {r["assessment_id"]: (r["meta_term"], r["meta_kind"], r["meta_grader_staff_id"], r["comment"])
           for r in J.flatten_assessment_json(docs).collect()}
    assert got == {"A": ("T1", "quiz", "T-9", "très bien"), "B": ("T2", None, None, None), "C": (None, None, None, None)}


def test_load_rules(spark):
    no_score = REC.replace('"score": 41, ', "")
    docs = _docs(spark, [
        ("ok", f"[{REC}]"),
        ("invalid", "{"),
        ("scalar_rec", f"[{REC}, 5]"),
        ("none", "[]"),
        ("missing", f"[{no_score}]"),
        ("nullkey", f"[{REC.replace('\"MAP-7\"', 'null')}]"),
        ("badint", f"[{REC.replace('41', '\"N/A\"')}]"),
        ("baddate", f"[{REC.replace('2025-11-20', '2025-11-31')}]"),
        ("badts", f"[{REC.replace('2025-11-21T13:45:10', '21/11/2025 13:45')}]"),
        ("partial_missing", f"[{REC}, {no_score}]"),
        ("text_score", f"[{REC.replace('41', '\"41\"')}]"),
        ("null_time", f"[{REC.replace('\"2025-11-21T13:45:10\"', 'null')}]"),
        ("not_a_number", f"[{REC.replace('41', 'NaN')}]"),
    ])
    got = {r["file_name"]: r["reason"] for r in J.document_outcomes(docs).collect()}
    assert got == {
        "ok": None, "invalid": "invalid_json", "scalar_rec": "invalid_json", "none": "no_records",
        "missing": "missing_column", "nullkey": "null_key", "badint": "bad_integer", "baddate": "bad_date",
        "badts": "bad_timestamp", "partial_missing": "bad_integer", "text_score": None, "null_time": None, "not_a_number": "invalid_json",
    }
    loadable = {r["file_name"] for r in J.loadable_records(docs).collect()}
    assert loadable == {"ok", "text_score", "null_time"}


def test_large_documents_reach_python_a_few_at_a_time(spark):
    """A worker must not hold a whole partition of documents, however many there are."""
    body = F.concat(F.lit('[{"comment": "'), F.repeat(F.lit("x"), 1 << 20), F.lit('"}]'))
    docs = spark.range(0, 12, 1, 1).select(F.col("id").cast("string").alias("file_name"), body.alias("body"))
    parsed = J.documents(docs)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": pa.array([batch.nbytes], pa.int64())})

    assert docs.mapInArrow(sizes, "bytes long").agg(F.max("bytes")).first()[0] <= 2 * J.BATCH_BYTES
    assert parsed.agg(F.sum("records")).first()[0] == 12

"""Assessment JSON documents: envelopes, records, nested fields and typed values.

A document is one of four shapes:

* ``array`` - a top-level array of records;
* ``data`` - an object whose ``data`` key holds the array (wins when ``assessments``
  is present too);
* ``assessments`` - an object whose ``assessments`` key holds the array;
* ``object`` - any other object, taken as one bare record.

Spark's own JSON functions rewrite numbers (``25.50`` becomes ``25.5``, ``1e2`` becomes
``100.0``) and its ``VARIANT`` type refuses repeated keys and large documents. Bodies are
therefore decoded in Arrow batches by :func:`documents`, which keeps every number as
written, takes the last of repeated keys, and hands on only the fields that are asked for.
All rules and casts are column expressions on its rows, one for each document, so no
shuffle is needed to validate a document.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolyard.functions.columns import INTEGER_TEXT, date_time, iso_date
from schoolyard.schemas import ASSESSMENT_FIELDS

INTEGER_FIELDS = ("score", "max_score")
#: Characters of decoded bodies that are returned to Spark at once. Decoded records take many
#: times the room of their text, and every core has a Python worker that holds them.
BATCH_CHARS = 1 << 20
#: Bytes of bodies that a Python worker gets at once (one document at least).
BATCH_BYTES = 4 << 20


class Number(str):
    """A number as written in a document."""

    __slots__ = ()


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is no JSON number")


DECODER = json.JSONDecoder(parse_int=Number, parse_float=Number, parse_constant=_refuse)


def _json(value) -> str:
    """A decoded value as JSON text, numbers as written."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{_json(k)}:{_json(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_json, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _value_at(record: dict, path: list[str]):
    """The value at a path of keys; None where an object on the way is missing or null."""
    for key in path:
        if not isinstance(record, dict):
            return None
        record = record.get(key)
    return record


def _text_of(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return _json(value)


def _strings(texts: list[str | None]) -> pa.Array:
    try:
        return pa.array(texts, pa.string())
    except UnicodeEncodeError:  # an escape may give half of a character, which no text can hold
        return pa.array([t and t.encode("utf-8", "replace").decode() for t in texts], pa.string())


def _chosen(body: str | None) -> tuple[str, list | None, bool, bool]:
    """A body's shape, its records, whether it has both envelope keys, and whether it is JSON."""
    try:
        top = DECODER.decode((body or "").strip(" \t\r\n"))
    except (ValueError, RecursionError):
        return "invalid", None, False, False
    if isinstance(top, list):
        return "array", top, False, True
    if not isinstance(top, dict):
        return "invalid", None, False, True
    both = "data" in top and "assessments" in top
    for key in ("data", "assessments"):
        if key in top:
            return key, top[key] if isinstance(top[key], list) else None, both, True
    return "object", [top], both, True


def _bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str | None]]:
    """Each document's file name and body. A batch is let go before the next one is read."""
    for batch in batches:
        for at in range(len(batch)):
            yield batch.column(0)[at].as_py(), batch.column(1)[at].as_py()
        del batch


def documents(docs: DataFrame, paths: Sequence[str] = ASSESSMENT_FIELDS) -> DataFrame:
    """One row per document: its shape, records and census columns.

    Output columns: ``file_name``, ``shape``, ``records`` (their number; null when invalid or
    the chosen value is not an array), ``both_keys``, ``valid_json``, ``keys`` (the required keys that occur
    in any record) and ``recs``. An element of ``recs`` has the text at each of ``paths``
    (dots lead into nested objects and become ``_`` in the name) and, for the integer
    fields, whether it is a JSON number. It is null for a record that is not an object.

    The session's Arrow batches are limited to :data:`BATCH_BYTES` from here on.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    names = [path.replace(".", "_") for path in paths]
    steps = [path.split(".") for path in paths]
    numeric = [k for k, path in enumerate(paths) if path in INTEGER_FIELDS]
    fields = ", ".join([f"{n}: string" for n in names] + [f"{names[k]}_is_number: boolean" for k in numeric] + ["is_object: boolean"])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        file_names, shapes, sizes, both, valid, keys, found = zip(*rows)
        records = [r if isinstance(r, dict) else None for recs in found for r in recs or ()]
        columns = [[_value_at(r, step) for r in records] for step in steps]
        flags = [[isinstance(v, Number) for v in columns[k]] for k in numeric]
        texts = [[_text_of(v) for v in column] for column in columns]
        is_object = pa.array([r is not None for r in records], pa.bool_())
        struct = pa.StructArray.from_arrays(
            [*map(_strings, texts), *(pa.array(f, pa.bool_()) for f in flags), is_object],
            names=[*names, *(f"{names[k]}_is_number" for k in numeric), "is_object"])
        ends, at = [0], 0
        for recs in found:
            at += len(recs or ())
            ends.append(at)
        return pa.RecordBatch.from_arrays(
            [pa.array(file_names, pa.string()), pa.array(shapes, pa.string()), pa.array(sizes, pa.int64()), pa.array(both, pa.bool_()), pa.array(valid, pa.bool_()),
             pa.array(keys, pa.list_(pa.string())), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), struct)],
            names=["file_name", "shape", "records", "both_keys", "valid_json", "keys", "recs"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars = [], 0
        for name, body in _bodies(batches):
            shape, recs, both, valid = _chosen(body)
            present = set().union(*(r.keys() for r in recs or () if isinstance(r, dict)))
            rows.append((name, shape, None if recs is None else len(recs), both, valid, sorted(present.intersection(ASSESSMENT_FIELDS)), recs))
            chars += len(body or "")
            if chars > BATCH_CHARS:
                del recs
                yield batch_of(rows)
                rows, chars = [], 0
        if rows:
            yield batch_of(rows)

    schema = f"file_name string, shape string, records bigint, both_keys boolean, valid_json boolean, keys array<string>, recs array<struct<{fields}>>"
    return docs.select("file_name", "body").mapInArrow(decode, schema)


def document_shapes(docs: DataFrame) -> DataFrame:
    """Census of documents: envelope shape, record count and both-keys flag."""
    return documents(docs, paths=()).select("file_name", "shape", "records", "both_keys")


def _whole_int(record: Column, name: str) -> Column:
    """A JSON number truncated toward zero, or a string holding an integer, as ``int``; else null."""
    text = record[name]
    number = text.try_cast("double").try_cast("int")
    return F.when(record[f"{name}_is_number"], number).when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def _bad_time(r: Column) -> Column:
    return r["created_at"].isNotNull() & date_time(r["created_at"], allow_offset=True).isNull()


#: What can be wrong with one record, in the order the rules are applied.
RECORD_RULES = {
    "null_key": lambda r: r["assessment_id"].isNull(),
    "bad_integer": lambda r: _whole_int(r, "score").isNull() | _whole_int(r, "max_score").isNull(),
    "bad_date": lambda r: iso_date(r["assessment_date"]).isNull(),
    "bad_timestamp": _bad_time,
}


def record_fault(record: Column) -> Column:
    """The first of :data:`RECORD_RULES` that a record breaks, or null."""
    return F.coalesce(*[F.when(broken(record), name) for name, broken in RECORD_RULES.items()])


def document_checks(docs: DataFrame) -> DataFrame:
    """Per document: census columns plus the load-failure reason, if any.

    Reasons, first that applies: ``invalid_json`` (not valid JSON, not an array or
    object, or a record that is not an object), ``no_records``, ``missing_column``
    (a required key present in no record), ``null_key`` (a record without an
    ``assessment_id``), ``bad_integer`` (``score`` or ``max_score`` neither a JSON number
    nor a string holding an integer, or out of range), ``bad_date``, ``bad_timestamp``
    (a ``created_at`` that is neither null nor a date-time).
    """
    d = documents(docs)

    def any_rec(pred) -> Column:
        return F.coalesce(F.exists("recs", pred), F.lit(False))

    missing = F.array_except(F.array(*[F.lit(k) for k in sorted(ASSESSMENT_FIELDS)]), F.col("keys"))
    reason = (
        F.when((F.col("shape") == "invalid") | any_rec(lambda r: ~r["is_object"]), "invalid_json")
        .when(F.coalesce(F.col("records"), F.lit(0)) == 0, "no_records")
        .when(F.size(missing) > 0, "missing_column")
    )
    for name, broken in RECORD_RULES.items():
        reason = reason.when(any_rec(broken), name)
    return d.select("file_name", "shape", "records", "both_keys", "valid_json", "recs", missing.alias("missing"), reason.alias("reason"))


def document_outcomes(docs: DataFrame) -> DataFrame:
    """:func:`document_checks` without the records: one small row per document."""
    return document_checks(docs).drop("recs")


def loadable_records(docs: DataFrame) -> DataFrame:
    """Records of the documents that pass every load rule (see :func:`document_checks`)."""
    return explode_records(document_checks(docs).where(F.col("reason").isNull()))


def explode_records(checked: DataFrame) -> DataFrame:
    """One row per record of each document, ``record_no`` being its 1-based position.

    ``checked`` is the output of :func:`documents` or :func:`document_checks`. Elements
    that are not objects are dropped.
    """
    rows = checked.select("file_name", "shape", F.posexplode("recs").alias("_pos", "_r"))
    return rows.where("_r.is_object").select("file_name", "shape", (F.col("_pos") + 1).cast("int").alias("record_no"), "_r")


def record_text(records: DataFrame) -> DataFrame:
    """Records with the seven assessment fields as text."""
    return records.withColumns({k: F.col("_r")[k] for k in ASSESSMENT_FIELDS})


def parse_assessment_json(docs: DataFrame) -> DataFrame:
    """One row per record, fields kept as text, for every document that parses."""
    recs = record_text(explode_records(documents(docs)))
    return recs.select("file_name", "record_no", "shape", *ASSESSMENT_FIELDS)


def flatten_assessment_json(
    docs: DataFrame,
    paths: Sequence[str] = ("assessment_id", "meta.term", "meta.kind", "meta.grader.staff_id", "comment"),
) -> DataFrame:
    """Records with the values at ``paths``, nested ones included, as top-level columns.

    Nested paths become column names joined with ``_``; a missing or null object
    on the way gives null.
    """
    recs = explode_records(documents(docs, paths))
    return recs.select("file_name", "record_no", *[F.col("_r")[path.replace(".", "_")].alias(path.replace(".", "_")) for path in paths])


def typed_records(records: DataFrame) -> DataFrame:
    """Records (from :func:`explode_records`) cast to the raw assessment types.

    Ids and text stay text (a JSON number becomes its digits); ``score`` and
    ``max_score`` are JSON numbers truncated toward zero or strings holding an integer,
    anything else null; ``assessment_date`` must be a real ``YYYY-MM-DD`` day;
    ``created_at`` accepts a space or ``T`` and drops a trailing ``Z`` or offset without
    converting. ``cast_failed`` marks a record where a non-null input gave a null output.
    """
    r = F.col("_r")
    typed = {
        "assessment_id": r["assessment_id"],
        "student_id": r["student_id"],
        "subject": r["subject"],
        "score": _whole_int(r, "score"),
        "max_score": _whole_int(r, "max_score"),
        "assessment_date": iso_date(r["assessment_date"]),
        "created_at": date_time(r["created_at"], allow_offset=True),
    }
    failed = F.lit(False)
    for k in ASSESSMENT_FIELDS:
        failed = failed | (r[k].isNotNull() & typed[k].isNull())
    return records.withColumns(typed).withColumn("cast_failed", failed)


def record_scores(docs: DataFrame) -> DataFrame:
    """``score`` and ``max_score`` of every record as in :func:`typed_records`. No other field is taken from the documents."""
    records = explode_records(documents(docs, INTEGER_FIELDS))
    return records.select("file_name", *[_whole_int(F.col("_r"), name).alias(name) for name in INTEGER_FIELDS])


def coerce_assessment_types(docs: DataFrame) -> DataFrame:
    """Every parsed record with its values cast to the raw table's types."""
    recs = typed_records(explode_records(documents(docs)))
    return recs.select("file_name", "record_no", *ASSESSMENT_FIELDS, "cast_failed")

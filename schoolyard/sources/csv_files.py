"""Read roster and attendance CSV files into typed rows.

A required column is taken from the place that its name has in a file's own header. Extra
columns are dropped, and a file whose header lacks a required column yields no rows. See
:mod:`schoolyard.sources.raw_files` for how files are read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from schoolyard.functions.columns import date_time, iso_date, trimmed_int
from schoolyard.schemas import ATTENDANCE_COLUMNS, ROSTER_COLUMNS
from schoolyard.sources.raw_files import BATCH_LINES, bound_lines, csv_records, read_raw


def read_csv_by_header(
    spark: SparkSession,
    paths: str | Sequence[str],
    required: Sequence[str],
    root: str | None = None,
) -> DataFrame:
    """Raw text rows of CSV files with ``required`` columns bound by header name.

    Output: ``file_name`` (path relative to ``root`` when given), ``line_no`` and
    one text column per required name. Files may have any number of columns.
    """
    names = ["file_name", "line_no", *required]
    kinds = [pa.string(), pa.int32(), *[pa.string()] * len(required)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(rows: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)

        rows: list[list] = []
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                records = csv_records(content.as_py())
                header = [cell.strip(" ") for cell in next(records, [])]
                if not set(required) <= set(header):
                    continue
                for line_no, fields in enumerate(bound_lines(records, header, required), 1):
                    rows.append([name.as_py(), line_no, *fields])
                    if len(rows) == BATCH_LINES:
                        yield packed(rows)
                        rows = []
        if rows:
            yield packed(rows)

    schema = "file_name string, line_no int, " + ", ".join(f"{name} string" for name in required)
    return read_raw(spark.read, paths, root).select("file_name", "content").mapInArrow(read, schema)


def read_roster_csv(spark: SparkSession, paths: str | Sequence[str], root: str | None = None) -> DataFrame:
    """Typed roster rows: ``grade_level`` int after trimming, ``updated_at`` parsed."""
    raw = read_csv_by_header(spark, paths, ROSTER_COLUMNS, root)
    return raw.select(
        "file_name", "student_id", "student_name", "class_id",
        trimmed_int("grade_level").alias("grade_level"), "enrollment_status",
        date_time("updated_at").alias("updated_at"),
    )


def read_attendance_csv(spark: SparkSession, paths: str | Sequence[str], root: str | None = None) -> DataFrame:
    """Typed attendance rows: real ``YYYY-MM-DD`` dates and parsed timestamps."""
    raw = read_csv_by_header(spark, paths, ATTENDANCE_COLUMNS, root)
    return raw.select(
        "file_name", "attendance_id", "student_id",
        iso_date("attendance_date").alias("attendance_date"), "status",
        date_time("created_at").alias("created_at"),
    )

"""Bronze: load the three feeds into raw tables, file by file in landing order.

Files load in order of ``received_at``, then ``file_name``; a file that breaks a rule
fails whole and changes nothing. Loading N files one after another is equivalent
to one set-based pass, which is how every load here runs:

* a file's fate depends only on its own lines, so each file is checked by one
  grouped aggregate (combined map-side) and failed files are dropped;
* **students** are upserted: each student's stored row comes from the *last* loaded
  file holding it (within a file the greatest ``updated_at``, nulls lowest, then the
  highest ``line_no``), whatever its ``updated_at``;
* **attendance** and **assessments** are insert-if-absent: an id's stored row comes
  from the *first* loaded file holding it (within a file the least ``created_at``,
  then the lowest line or record), and later copies are ignored.

Both picks are one aggregate per key (see :mod:`schoolyard.operators.keyed`). Each
load also reports what every file did (rows read, rows added, table total after
it), with the running total computed by :func:`schoolyard.operators.ordering.running_total`.
Loading on top of an existing table gives the same result as replaying all files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolyard.functions.columns import (
    base_name,
    date_time,
    header_columns,
    is_blank,
    iso_date,
    missing_from,
    trimmed_int,
)
from schoolyard.operators.keyed import pick_per_key
from schoolyard.operators.ordering import running_total
from schoolyard.operators.skewed import copied_if_small
from schoolyard.schemas import ASSESSMENT_FIELDS, ATTENDANCE_COLUMNS, BRONZE_DDL, FEED_KEYS, ROSTER_COLUMNS, ddl_columns
from schoolyard.sources.json_docs import document_outcomes, loadable_records, typed_records
from schoolyard.sources.landing import Landing

# Why a file fails, in the order the rules are applied (JSON documents check
# invalid_json and no_records before missing_column).
FAIL_REASONS = (
    "missing_column", "invalid_json", "no_records", "null_key", "bad_integer", "bad_date", "bad_timestamp",
)

#: Columns that mark a CSV line which breaks one of the rules for lines.
LINE_FLAGS = ("_null_key", "_bad_integer", "_bad_date", "_bad_timestamp")


def bronze_columns(dataset: str) -> list[str]:
    return ddl_columns(BRONZE_DDL[dataset])


@dataclass
class FeedLoad:
    """What a load of one feed produced.

    ``table`` is the raw table after the load, ``added`` the rows it writes (for
    facts the appended rows; for students the upserted rows), ``outcomes`` one row per
    landed file of the feed with ``status`` ('loaded'/'failed'), ``reason``,
    ``rows_read`` and ``rows_added``. ``files`` adds the ``table_total`` after each file; it
    is computed when first read. ``added_by_file`` is ``added`` with the full ``file_name`` each row came from.
    """

    dataset: str
    table: DataFrame
    added: DataFrame
    added_by_file: DataFrame
    outcomes: DataFrame
    existing: DataFrame | None

    @cached_property
    def files(self) -> DataFrame:
        return _with_totals(self.outcomes, self.existing)


def stamp_lineage(rows: DataFrame, source_name: str | None = None) -> DataFrame:
    """Add ``_ingested_at`` (the file's ``received_at``) and ``_source_file``.

    ``_source_file`` is ``source_name`` when given, else the file's base name.
    """
    source = F.lit(source_name) if source_name is not None else base_name("file_name")
    return rows.withColumns({
        "_ingested_at": F.col("received_at").cast("timestamp_ntz"),
        "_source_file": source,
    })


# --------------------------------------------------------------------------- lines


def roster_lines(landing: Landing) -> DataFrame:
    """Roster lines typed, with the per-line rule flags."""
    r = landing.roster
    return r.select(
        "file_name", "line_no", "student_id", "student_name", "class_id",
        trimmed_int("grade_level").alias("grade_level"),
        "enrollment_status",
        date_time("updated_at").alias("updated_at"),
        is_blank("student_id").alias("_null_key"),
        trimmed_int("grade_level").isNull().alias("_bad_integer"),
        F.lit(False).alias("_bad_date"),
        (F.col("updated_at").isNotNull() & date_time("updated_at").isNull()).alias("_bad_timestamp"),
    )


def attendance_lines(landing: Landing) -> DataFrame:
    """Attendance lines typed, with the per-line rule flags."""
    a = landing.attendance
    return a.select(
        "file_name", "line_no", "attendance_id", "student_id",
        iso_date("attendance_date").alias("attendance_date"),
        "status",
        date_time("created_at").alias("created_at"),
        is_blank("attendance_id").alias("_null_key"),
        F.lit(False).alias("_bad_integer"),
        iso_date("attendance_date").isNull().alias("_bad_date"),
        (F.col("created_at").isNotNull() & date_time("created_at").isNull()).alias("_bad_timestamp"),
    )


def csv_file_outcomes(files: DataFrame, lines: DataFrame, required: tuple[str, ...]) -> DataFrame:
    """Per CSV file: the first failing rule (or null) and its data-line count.

    Rules, first that applies: the header lacks a required column, a line has a
    blank key, a bad integer, a bad date or a bad timestamp.
    """
    stats = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_read"),
        *[F.max(F.col(f).cast("int")).alias(f) for f in LINE_FLAGS],
    )
    f = files.join(stats, "file_name", "left")
    missing = missing_from(header_columns("header"), required)
    reason = (
        F.when(F.size(missing) > 0, "missing_column")
        .when(F.col("_null_key") == 1, "null_key")
        .when(F.col("_bad_integer") == 1, "bad_integer")
        .when(F.col("_bad_date") == 1, "bad_date")
        .when(F.col("_bad_timestamp") == 1, "bad_timestamp")
    )
    return f.select(
        "file_name", "dataset", "received_at",
        reason.alias("reason"),
        F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint").alias("rows_read"),
    )


def student_file_outcomes(landing: Landing) -> DataFrame:
    return csv_file_outcomes(landing.feed_files("students"), roster_lines(landing), ROSTER_COLUMNS)


def attendance_file_outcomes(landing: Landing) -> DataFrame:
    return csv_file_outcomes(landing.feed_files("attendance"), attendance_lines(landing), ATTENDANCE_COLUMNS)


def assessment_file_outcomes(landing: Landing) -> DataFrame:
    """Per document: the first failing rule (or null) and the records found."""
    checked = document_outcomes(landing.docs)
    files = landing.feed_files("assessments")
    c = checked.select("file_name", "reason", "valid_json", "records")
    f = files.join(c, "file_name", "left")
    rows_read = F.when(F.col("valid_json"), F.coalesce(F.col("records"), F.lit(0)))
    return f.select(
        "file_name", "dataset", "received_at",
        # A landed file with no document row at all cannot be parsed either.
        F.when(F.col("valid_json").isNull(), "invalid_json").otherwise(F.col("reason")).alias("reason"),
        rows_read.cast("bigint").alias("rows_read"),
    )


OUTCOMES = {"students": student_file_outcomes, "attendance": attendance_file_outcomes, "assessments": assessment_file_outcomes}
#: The column that numbers a file's rows.
LINE_NUMBERS = {"students": "line_no", "attendance": "line_no", "assessments": "record_no"}


def failed_files(landing: Landing) -> DataFrame:
    """Every landed file whose load fails, with the first failing rule."""
    allf = reduce(DataFrame.unionByName, [outcomes(landing) for outcomes in OUTCOMES.values()])
    return allf.where(F.col("reason").isNotNull()).select("file_name", "dataset", "received_at", "reason")


# --------------------------------------------------------------------------- loads


def loaded_rows(landing: Landing, dataset: str, loaded: DataFrame | None = None) -> DataFrame:
    """The typed rows of a feed's files that load, with ``received_at``.

    These are all candidates for the raw table. ``loaded`` (``file_name, received_at``)
    names the CSV files known to pass; without it they are checked.
    """
    if dataset == "assessments":
        # Records are checked and typed in the task that read their document; only the
        # narrow typed records meet the per-file table in a join.
        records = typed_records(loadable_records(landing.docs)).select("file_name", "record_no", *ASSESSMENT_FIELDS)
        return records.join(landing.feed_files(dataset).select("file_name", "received_at"), "file_name")
    lines = (roster_lines if dataset == "students" else attendance_lines)(landing)
    if loaded is None:
        loaded = OUTCOMES[dataset](landing).where(F.col("reason").isNull())
    # No line of these files breaks a rule, so the flags are not carried on.
    return lines.drop(*LINE_FLAGS).join(loaded.select("file_name", "received_at"), "file_name")


def stored_rows(rows: DataFrame, dataset: str, extra: Sequence[Column] = ()) -> DataFrame:
    """The candidate that an empty raw table would hold of each key after loading all files."""
    files = ["received_at", "file_name"]
    if dataset == "students":
        return pick_per_key(rows, "student_id", [*files, "updated_at", "line_no"], latest=True, extra=extra)
    order = [*files, F.col("created_at").isNull(), "created_at", LINE_NUMBERS[dataset]]
    return pick_per_key(rows, FEED_KEYS[dataset], order, latest=False, extra=extra)


def _file_outcomes(checked: DataFrame, added_by_file: DataFrame) -> DataFrame:
    return checked.join(added_by_file, "file_name", "left").select(
        "file_name", "dataset", "received_at",
        F.when(F.col("reason").isNull(), "loaded").otherwise("failed").alias("status"),
        "reason", "rows_read", F.coalesce(F.col("rows_added"), F.lit(0)).cast("bigint").alias("rows_added"),
    )


def _with_totals(outcomes: DataFrame, existing: DataFrame | None) -> DataFrame:
    existing_total = existing.count() if existing is not None else 0
    summed = running_total(outcomes, "rows_added", ["received_at", "file_name"], out="_cum")
    return summed.select(*outcomes.columns, (F.col("_cum") + F.lit(existing_total)).cast("bigint").alias("table_total"))


def _count_by(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy(F.col(col).alias("file_name")).agg(F.count(F.lit(1)).alias("rows_added"))


def _stage(df: DataFrame, stage: bool) -> DataFrame:
    # A reliable checkpoint in the shared checkpoint folder: computed once, durable
    # if an executor is lost, and independent of the table it is later written to.
    return df.checkpoint(eager=True) if stage else df


def _loadable(outcomes: DataFrame, stage: bool) -> DataFrame:
    """The files that pass. Once they are known, lines look their file up without a shuffle."""
    passed = outcomes.where(F.col("reason").isNull()).select("file_name", "received_at")
    return copied_if_small(passed) if stage else passed


def load_students(
    landing: Landing,
    existing: DataFrame | None = None,
    source_name: str | None = None,
    stage: bool = False,
) -> FeedLoad:
    """Upsert every roster file onto ``existing`` (or an empty table).

    With ``stage`` the per-file outcomes and the picked rows are checkpointed, so
    the table write and the per-file report share one computation.
    """
    outcomes = _stage(student_file_outcomes(landing), stage)
    rows = loaded_rows(landing, "students", _loadable(outcomes, stage))
    first_file = F.min(F.struct(F.col("received_at"), F.col("file_name"))).getField("file_name")
    kept = stored_rows(rows, "students", [first_file.alias("_first_file")])
    kept = _stage(stamp_lineage(kept, source_name), stage)
    cols = bronze_columns("students")
    if existing is None:
        new_ids = kept
        table = kept.select(*cols)
    else:
        new_ids = kept.join(existing.select("student_id"), "student_id", "left_anti")
        table = existing.select(*cols).join(kept.select("student_id"), "student_id", "left_anti").unionByName(
            kept.select(*cols)
        )
    return FeedLoad("students", table, kept.select(*cols), kept.select(*cols, "file_name"),
                    _file_outcomes(outcomes, _count_by(new_ids, "_first_file")), existing)


def _append_facts(
    dataset: str,
    landing: Landing,
    existing: DataFrame | None,
    source_name: str | None,
    stage: bool,
) -> FeedLoad:
    outcomes, key = _stage(OUTCOMES[dataset](landing), stage), FEED_KEYS[dataset]
    first = stamp_lineage(stored_rows(loaded_rows(landing, dataset, _loadable(outcomes, stage)), dataset), source_name)
    cols = bronze_columns(dataset)
    if existing is None:
        new = _stage(first, stage)
        table = new.select(*cols)
    else:
        new = _stage(first.join(existing.select(key), key, "left_anti"), stage)
        table = existing.select(*cols).unionByName(new.select(*cols))
    return FeedLoad(dataset, table, new.select(*cols), new.select(*cols, "file_name"),
                    _file_outcomes(outcomes, _count_by(new, "file_name")), existing)


def load_attendance(
    landing: Landing,
    existing: DataFrame | None = None,
    source_name: str | None = None,
    stage: bool = False,
) -> FeedLoad:
    """Append every attendance id not stored yet; the first loaded copy wins."""
    return _append_facts("attendance", landing, existing, source_name, stage)


def load_assessments(
    landing: Landing,
    existing: DataFrame | None = None,
    source_name: str | None = None,
    stage: bool = False,
) -> FeedLoad:
    """Append every assessment id not stored yet; the first loaded copy wins."""
    return _append_facts("assessments", landing, existing, source_name, stage)


LOADERS = {"students": load_students, "attendance": load_attendance, "assessments": load_assessments}


def load_counts(landing: Landing) -> DataFrame:
    """Per landed file: loaded or failed, rows read, rows added, table total after."""
    cols = ["file_name", "dataset", "received_at", "status", "rows_read", "rows_added", "table_total"]
    return reduce(DataFrame.unionByName, [load(landing).files.select(*cols) for load in LOADERS.values()])

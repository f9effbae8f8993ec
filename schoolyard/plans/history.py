"""What the loaded files say over time, beyond the rows that the tables keep.

The raw tables hold one row per key. The landed files still have every other copy, which
answers questions about the past: in which class a student was when, which corrections a
load ignored, and what a table would hold without some files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolyard.functions.columns import ABSENT, ACTIVE, UNKNOWN, mean_of_sum_2dp, ratio_2dp, standard_text
from schoolyard.operators.keyed import latest_per_key
from schoolyard.operators.periods import during
from schoolyard.plans import bronze, gold
from schoolyard.schemas import FEED_KEYS
from schoolyard.sources.landing import Landing


def _at_day_end(roster: DataFrame, *columns: Column) -> DataFrame:
    """Per student and ``day`` with a roster file: columns of the row stored when the day's files are loaded."""
    order = ["received_at", "file_name", "updated_at", "line_no"]
    rows = roster.select("student_id", F.to_date("received_at").alias("day"), *columns, *order)
    return latest_per_key(rows, ["student_id", "day"], order)


def class_periods(roster: DataFrame) -> DataFrame:
    """Per student and stay in a class: ``from_date``, ``to_date`` (null for the last) and ``class_id``.

    ``roster`` has the candidate rows of the student table. Of a day's files the last one
    counts. A stay begins on the day that brings another class than the day before it.
    """
    on_day = _at_day_end(roster, F.coalesce("class_id", F.lit(UNKNOWN)).alias("class_id"))
    # A student has one row for each day with a roster file, however many lines they are on.
    days = Window.partitionBy("student_id").orderBy("day")
    changed = on_day.withColumn("_before", F.lag("class_id").over(days)).where(~F.col("class_id").eqNullSafe(F.col("_before")))
    return changed.select("student_id", F.col("day").alias("from_date"), F.date_sub(F.lead("day").over(days), 1).alias("to_date"), "class_id")


def class_stays(roster: DataFrame, attendance: DataFrame, assessments: DataFrame) -> DataFrame:
    """Attendance and scores of each student's stays in a class.

    ``attendance`` and ``assessments`` are accepted rows. Those dated before a student's
    first stay count in it.
    """
    stays = class_periods(roster)
    first = F.min("from_date").over(Window.partitionBy("student_id")) == F.col("from_date")
    periods = stays.select("student_id", "from_date", F.when(~first, F.col("from_date")).alias("_start"), F.col("to_date").alias("_end"))
    stay = ["student_id", "from_date"]
    att = during(gold.attendance_student_days(attendance), periods, "student_id", "date", "_start", "_end").groupBy(*stay).agg(
        F.count(F.lit(1)).alias("days"), F.sum("present").alias("present"))
    asm = during(gold.assessment_student_days(assessments), periods, "student_id", "date", "_start", "_end").groupBy(*stay).agg(
        F.sum("assessments").alias("n"), F.sum("total").cast("decimal(30,0)").alias("total"))
    zero = F.lit(0)
    return stays.join(att, stay, "left").join(asm, stay, "left").select(
        "student_id", "from_date", "to_date", "class_id",
        F.coalesce("days", zero).cast("int").alias("attendance_days"),
        ratio_2dp(F.col("present"), F.col("days")).alias("attendance_rate"),
        F.coalesce("n", zero).cast("int").alias("assessments"),
        mean_of_sum_2dp(F.col("total"), F.col("n")).alias("avg_score"),
    )


def absence_streaks(dim: DataFrame, attendance: DataFrame) -> DataFrame:
    """Per student the longest run of school days that are all marked absent, the latest of several.

    A student's school days are the dates of their stored marks, whatever the status, so
    weekends and holidays don't end a run.
    """
    absent = F.coalesce(standard_text("status") == F.lit(ABSENT), F.lit(False))
    days = attendance.groupBy("student_id", F.col("attendance_date").alias("day")).agg(F.max(absent.cast("int")).alias("absent"))
    # Within a run of absent days, the number of other days so far stays the same.
    so_far = Window.partitionBy("student_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    runs = days.withColumn("_run", F.sum(1 - F.col("absent")).over(so_far)).where("absent = 1").groupBy("student_id", "_run").agg(
        F.count(F.lit(1)).alias("days"), F.max("day").alias("last_day"), F.min("day").alias("first_day"))
    longest = runs.groupBy("student_id").agg(F.max(F.struct("days", "last_day", "first_day")).alias("_longest"))
    return dim.join(longest, "student_id", "left").select(
        "student_id", "class_id", "student_name",
        F.coalesce("_longest.days", F.lit(0)).cast("int").alias("longest_absence"),
        F.col("_longest.first_day").alias("first_day"), F.col("_longest.last_day").alias("last_day"))


def missing_marks(roster: DataFrame, attendance: DataFrame) -> DataFrame:
    """School days on which a student was enrolled but has no mark, with the class and name of that day.

    ``roster`` has the candidate rows of the student table and ``attendance`` the stored
    marks. School days are the Mondays to Fridays with any mark. Whether a student is
    enrolled follows from the roster files received up to the end of the day.
    """
    rows = _at_day_end(
        roster, F.coalesce(standard_text("enrollment_status") == F.lit(ACTIVE), F.lit(False)).alias("_enrolled"),
        *[F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in ("class_id", "student_name")])
    next_day = F.lead("day").over(Window.partitionBy("student_id").orderBy("day"))
    periods = rows.withColumn("_next", next_day).where("_enrolled")
    # One short list, however many marks there are: a date occurs in it once.
    school_days = attendance.where(F.weekday("attendance_date") < 5).agg(F.collect_set("attendance_date")).scalar()
    due = periods.withColumn("_days", school_days).select(
        "student_id",
        F.explode(F.filter("_days", lambda d: (d >= F.col("day")) & (F.col("_next").isNull() | (d < F.col("_next"))))).alias("date"),
        "class_id", "student_name")
    marked = attendance.select("student_id", F.col("attendance_date").alias("date")).distinct()
    return due.join(marked, ["student_id", "date"], "left_anti")


#: Columns of the facts that a later file may try to correct.
CORRECTABLE = {
    "attendance": ("student_id", "attendance_date", "status"),
    "assessments": ("student_id", "subject", "score", "max_score", "assessment_date"),
}


def ignored_corrections(landing: Landing) -> DataFrame:
    """Per stored fact row and column: the value that the last loaded file has instead.

    The stored copy of a row comes from the first file with its id, the latest from the last.
    Both are found by one aggregate, combined before the shuffle.
    """
    found = []
    for fact, columns in CORRECTABLE.items():
        rows, line = bronze.loaded_rows(landing, fact), F.col(bronze.LINE_NUMBERS[fact])
        copy = F.struct("file_name", *columns).alias("row")
        time = F.col("created_at")
        first = F.min(F.struct("received_at", "file_name", time.isNull().alias("no_time"), time, line, copy))["row"]
        # Of the last file it is still the row with the earliest time, then the first line.
        last = F.max(F.struct("received_at", "file_name", time.isNotNull().alias("has_time"), (-F.unix_micros(time.cast("timestamp"))).alias("time"), (-line).alias("line"), copy))["row"]
        both = rows.groupBy(F.col(FEED_KEYS[fact]).alias("record_id")).agg(first.alias("stored"), last.alias("latest"))
        values = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"stored.{c}").cast("string").alias("stored_value"), F.col(f"latest.{c}").cast("string").alias("latest_value"))
            for c in columns])
        differ = F.filter(values, lambda v: ~v["stored_value"].eqNullSafe(v["latest_value"]))
        found.append(both.select(F.lit(fact).alias("fact"), "record_id", F.explode(differ).alias("_v"), "stored.file_name", F.col("latest.file_name").alias("_latest")).select(
            "fact", "record_id", "_v.*", F.col("file_name").alias("stored_file"), F.col("_latest").alias("latest_file")))
    return reduce(DataFrame.unionByName, found)


def without_files(landing: Landing, dataset: str, stored: DataFrame, gone: DataFrame, failed: DataFrame) -> DataFrame:
    """A raw table as it would be if the files ``gone`` had never been loaded.

    Only keys that those files have are looked up again in the other files, where the next
    best copy takes over; all other rows stay as they are. ``failed`` names the files known
    to have failed.
    """
    key = FEED_KEYS[dataset]
    loaded = landing.feed_files(dataset).join(failed.select("file_name"), "file_name", "left_anti")
    rows = bronze.loaded_rows(landing, dataset, loaded)
    withdrawn = gone.select("file_name")
    keys = rows.join(withdrawn, "file_name", "left_semi").select(key).distinct().checkpoint()
    others = rows.join(withdrawn, "file_name", "left_anti").join(keys, key, "left_semi")
    next_best = bronze.stamp_lineage(bronze.stored_rows(others, dataset))
    return stored.join(keys, key, "left_anti").select(*stored.columns).unionByName(next_best.select(*stored.columns))

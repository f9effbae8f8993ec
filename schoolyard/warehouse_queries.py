"""Named queries that run warehouse jobs: each takes ``(spark, landing_dir)``.

Every call builds a fresh warehouse in a new folder under the session's shared
``spark.checkpoint.dir`` (catalog databases get a matching unique prefix), runs
the job over the landing zone, and returns a DataFrame describing the result.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schoolyard.plans import bronze, checks, repairs, reports, warehouse
from schoolyard.plans.models import Models
from schoolyard.plans.warehouse import Warehouse
from schoolyard.schemas import CLASS_DAY_COLUMNS, FEED_KEYS
from schoolyard.sources.landing import Landing, read_landing
from schoolyard.sources.raw_files import read_folder


log = logging.getLogger(__name__)


def new_warehouse(spark: SparkSession) -> Warehouse:
    tag = uuid.uuid4().hex[:10]
    return Warehouse(spark, warehouse.fresh_root(spark), prefix=f"w{tag}_")


def _landing(spark: SparkSession, landing_dir: str) -> Landing:
    return read_landing(spark, landing_dir)


# ------------------------------------------------------------------ single tables


def _ingested(spark: SparkSession, landing_dir: str, dataset: str) -> DataFrame:
    """Load one feed into a new raw table, with its warnings and counts, and return the table."""
    wh, landing = new_warehouse(spark), _landing(spark, landing_dir)
    wh.init_layers(("bronze",))
    warehouse.warn_bronze(landing, dataset)
    added = warehouse.ingest(wh, landing, dataset).rows_added
    log.info("%s: %d rows added", dataset, added)
    return wh.table("bronze", dataset)


def ingest_students(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store the raw student table: every roster file upserted in landing order."""
    return _ingested(spark, landing_dir, "students")


def ingest_attendance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store the raw attendance table: every file's unseen ids appended."""
    return _ingested(spark, landing_dir, "attendance")


def ingest_assessments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store the raw assessment table: every document's unseen ids appended."""
    return _ingested(spark, landing_dir, "assessments")


def _stored(spark: SparkSession, landing_dir: str, layer: str, table: str, model: str, *staged: str) -> DataFrame:
    """Store one table of a layer, with its audit time, and return its other columns.

    ``staged`` names tables that building it reads more than once.
    """
    wh = new_warehouse(spark)
    wh.init_layers((layer,))
    models = Models(_landing(spark, landing_dir))
    wh.replace(layer, table, getattr(models.staged(*staged) if staged else models, model))
    return getattr(wh.models(), model)


def dim_students(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store the cleaned student dimension."""
    return _stored(spark, landing_dir, "silver", "dim_students", "dim_students")


def fact_attendance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store the cleaned attendance fact."""
    return _stored(spark, landing_dir, "silver", "fact_attendance", "fact_attendance", "attendance", "dim_students")


def fact_assessments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store the cleaned assessment fact."""
    return _stored(spark, landing_dir, "silver", "fact_assessments", "fact_assessments", "assessments", "dim_students")


def silver_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store the raw fact rows kept out of Silver, with reasons."""
    return _stored(spark, landing_dir, "silver", "silver_rejects", "silver_rejects")


def class_daily_performance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store the class-day table."""
    return _stored(spark, landing_dir, "gold", "class_daily_performance", "class_days")


def student_performance_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store the student summary."""
    return _stored(spark, landing_dir, "gold", "student_performance_summary", "student_summary")


def failed_loads(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store the list of files whose load fails, with the first failing rule."""
    wh = new_warehouse(spark)
    wh.init_layers(("bronze",))
    wh.append("bronze", "load_failures", bronze.failed_files(_landing(spark, landing_dir)))
    return wh.table("bronze", "load_failures")


# ------------------------------------------------------------------ jobs


def daily_ingest(spark: SparkSession, landing_dir: str, then_rebuild: bool = True) -> DataFrame:
    """Create Bronze, load the three feeds in turn, then start the model rebuild.

    The rebuild is a job of its own: its failure (a failed gate or an empty table)
    is logged and does not undo or fail the ingestion.
    """
    wh = new_warehouse(spark)
    result = warehouse.daily_ingest(wh, _landing(spark, landing_dir)).collect()
    if then_rebuild:
        try:
            warehouse.rebuild_models(wh)
        except (warehouse.GateFailed, checks.EmptyTableError) as err:
            log.warning("model rebuild after ingestion failed: %s", err)
    return spark.createDataFrame(result, "dataset string, files_loaded bigint, files_failed bigint, rows bigint")


def run_transformations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the feeds, then rebuild Silver from the stored raw tables."""
    wh = new_warehouse(spark)
    warehouse.daily_ingest(wh, _landing(spark, landing_dir))
    return warehouse.run_transformations(wh)


def run_analytics(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the feeds and build Silver, then rebuild Gold from the stored Silver."""
    wh = new_warehouse(spark)
    warehouse.daily_ingest(wh, _landing(spark, landing_dir))
    warehouse.run_transformations(wh)
    return warehouse.run_analytics(wh)


def rebuild_models(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the feeds, then run the gated model rebuild."""
    wh = new_warehouse(spark)
    warehouse.daily_ingest(wh, _landing(spark, landing_dir))
    return warehouse.rebuild_models(wh)


def warehouse_run(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The whole daily run; returns rows per stage and table."""
    wh = new_warehouse(spark)
    return warehouse.warehouse_run(wh, _landing(spark, landing_dir)).counts


def warehouse_from_files(
    spark: SparkSession, folder: str, manifest: DataFrame | None = None, source_name: str | None = None
) -> DataFrame:
    """Load a folder of CSV and JSON files, build Silver and Gold, and return the student summary.

    ``manifest`` gives each file's feed and time of receipt (see
    :func:`schoolyard.sources.raw_files.described`).
    """
    wh = new_warehouse(spark)
    warehouse.daily_ingest(wh, read_folder(spark, folder, manifest), source_name=source_name)
    warehouse.run_transformations(wh)
    warehouse.run_analytics(wh)
    return wh.models().student_summary


def refresh_class_daily_incremental(
    spark: SparkSession, landing_dir: str, cutoff: str | dt.datetime = "2026-03-01 00:00:00"
) -> DataFrame:
    """Build everything from files received before ``cutoff``, load the rest, and
    update only the affected Gold class-days; returns the updated Gold table."""
    when = cutoff if isinstance(cutoff, dt.datetime) else dt.datetime.fromisoformat(cutoff)
    landing = _landing(spark, landing_dir)
    wh = new_warehouse(spark)
    warehouse.daily_ingest(wh, landing.received_before(when), warn=False)
    warehouse.run_transformations(wh)
    warehouse.run_analytics(wh)
    old_facts = warehouse.silver_snapshot(wh)
    warehouse.daily_ingest(wh, landing.received_from(when), warn=False)
    warehouse.run_transformations(wh)
    warehouse.refresh_class_days(wh, *old_facts)
    return wh.table("gold", "class_daily_performance").select(*CLASS_DAY_COLUMNS)


def withdraw_loads(spark: SparkSession, landing_dir: str, received_on: str | dt.date = "2025-10-03") -> DataFrame:
    """Build the warehouse, take all files received on one day out of it again, and list the
    class-days that this changes, with their figures before and after."""
    landing, wh = _landing(spark, landing_dir), new_warehouse(spark)
    wh.init_layers()
    warehouse.daily_ingest(wh, landing, warn=False)
    warehouse.run_transformations(wh)
    warehouse.run_analytics(wh)
    # The folder of this version stays as it is when another one takes its place.
    stored = wh.table("gold", "class_daily_performance")
    before = spark.read.schema(stored.schema).parquet(wh.location("gold", "class_daily_performance"))
    warehouse.withdraw_files(wh, landing, landing.files.where(F.to_date("received_at") == F.lit(received_on).cast("date")))
    return changed_class_days(before, wh.models().class_days)


def repair_failed_loads(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build the warehouse, rescue the good lines of its failed files, and list the raw rows this gives."""
    landing, wh = _landing(spark, landing_dir), new_warehouse(spark)
    wh.init_layers()
    warehouse.daily_ingest(wh, landing, warn=False)
    return repairs.repair_failed_loads(wh, landing)


def report_cards(
    spark: SparkSession, landing_dir: str, from_date: str | dt.date | None = None, to_date: str | dt.date | None = None
) -> DataFrame:
    """Write every class's report cards to files and return them."""
    models = Models(_landing(spark, landing_dir)).staged("dim_students")
    folder = warehouse.fresh_root(spark, "report-cards")
    cards = reports.report_cards(models.dim_students, models.accepted[1], from_date, to_date)
    reports.write_report_cards(cards, folder)
    log.info("report cards are in %s", folder)
    return spark.read.schema(cards.schema).parquet(folder).select(*cards.columns)


def changed_class_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Class-days that differ in any column between two states, or exist in only one."""
    keys, shown = ["class_id", "date"], ["total_students", "present_count", "absent_count", "assessment_count", "avg_score"]
    sides = [side.select(*keys, F.struct(*[c for c in CLASS_DAY_COLUMNS if c not in keys]).alias(name)) for side, name in ((old, "_old"), (new, "_new"))]
    both = sides[0].join(sides[1], keys, "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
    return both.select(*keys, *[F.col(f"_{age}.{c}").alias(f"{age}_{c}") for c in shown for age in ("old", "new")])


#: Attendance per grade level over students of well-formed classes.
ATTENDANCE_BY_GRADE = """
SELECT d.grade_level, count(*) AS students, sum(s.present_days) AS present_days,
       sum(s.total_attendance_days) AS total_attendance_days
FROM silver.dim_students d JOIN gold.student_performance_summary s ON s.student_id = d.student_id
WHERE d.class_id RLIKE '^CLASS-[0-9]{2}$'
GROUP BY d.grade_level
"""


def run_custom_query(spark: SparkSession, landing_dir: str, sql: str = ATTENDANCE_BY_GRADE) -> DataFrame:
    """Store all layers under their plain names, then run any one query text over them.

    The databases ``bronze``, ``silver`` and ``gold`` of the session's catalog then hold the
    tables of this landing zone. The number of rows is logged.
    """
    wh = Warehouse(spark, warehouse.fresh_root(spark))
    wh.init_layers()
    models = Models(_landing(spark, landing_dir))
    for dataset in FEED_KEYS:
        wh.replace("bronze", dataset, getattr(models, dataset))
    warehouse.run_transformations(wh)
    warehouse.run_analytics(wh)
    rows, n = wh.run_custom_query(sql)
    log.info("the query returned %d rows", n)
    return rows


# The literal class-day inserted by :func:`insert_values` unless another is given.
EXAMPLE_CLASS_DAY = {
    "class_id": "CLASS-01", "date": dt.date(2025, 1, 10), "total_students": 30,
    "students_with_attendance": 28, "present_count": 25, "absent_count": 3,
    "attendance_rate": Decimal("0.89"), "students_with_assessment": 18, "assessment_count": 22,
    "avg_score": Decimal("74.50"),
}


class DuplicateKeyError(ValueError):
    """An insert would repeat a stored primary key."""


def insert_class_day(wh: Warehouse, row: dict) -> None:
    """Insert one literal row into Gold's class-day table; ``_created_at`` takes its
    column default. Fails, leaving the table unchanged, if the key exists."""
    spark = wh.spark
    table = wh.table("gold", "class_daily_performance")
    exists = table.where((F.col("class_id") == F.lit(row["class_id"])) & (F.col("date") == F.lit(row["date"])))
    if exists.limit(1).count():
        raise DuplicateKeyError(f"class-day {row['class_id']} {row['date']} already stored")
    cols = [c for c in CLASS_DAY_COLUMNS]
    marks = ", ".join(f":{c}" for c in cols)
    spark.sql(
        f"INSERT INTO {wh.name('gold', 'class_daily_performance')} ({', '.join(cols)}) VALUES ({marks})",
        args={c: row[c] for c in cols},
    )
    spark.catalog.refreshTable(f"{wh.db('gold')}.class_daily_performance")


def insert_values(spark: SparkSession, landing_dir: str, row: dict | None = None) -> DataFrame:
    """Store the Gold class-day table, insert one literal row, return the table."""
    wh = new_warehouse(spark)
    wh.init_layers(("gold",))
    models = Models(_landing(spark, landing_dir))
    wh.replace("gold", "class_daily_performance", models.class_days)
    insert_class_day(wh, row or EXAMPLE_CLASS_DAY)
    return wh.table("gold", "class_daily_performance").select(*CLASS_DAY_COLUMNS)


# ------------------------------------------------------------------ replay


def _pinned(df: DataFrame) -> DataFrame:
    """The same rows, read from the files the table holds now (no copy)."""
    return df.sparkSession.read.parquet(*df.inputFiles()) if df.inputFiles() else df.limit(0)


def late_replay(spark: SparkSession, landing_dir: str, late_days: int = 7) -> DataFrame:
    """Load every file, then load every file again on top; compare the tables."""
    landing = _landing(spark, landing_dir)
    wh = new_warehouse(spark)
    warehouse.daily_ingest(wh, landing, warn=False)
    first = {d: _pinned(wh.table("bronze", d)) for d in FEED_KEYS}
    warehouse.daily_ingest(wh, landing, warn=False)
    rows = []
    for dataset, key in FEED_KEYS.items():
        a, b = first[dataset], wh.table("bronze", dataset)
        cols = a.columns
        same = reduce(lambda x, y: x & y, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in cols])
        diff = a.alias("a").join(b.alias("b"), F.col(f"a.{key}") == F.col(f"b.{key}"), "full").where(~same)
        if dataset == "students":
            late = F.lit(None).cast("bigint")
        else:
            day = "attendance_date" if dataset == "attendance" else "assessment_date"
            late = F.count_if(F.datediff(F.to_date("_ingested_at"), F.col(day)) > late_days)
        stats = a.agg(F.count(F.lit(1)).alias("n"), late.alias("late")).first()
        rows.append((dataset, stats["n"], b.count(), diff.count(), stats["late"]))
    return spark.createDataFrame(
        rows, "dataset string, rows_first_pass bigint, rows_after_replay bigint, changed_rows bigint, late_rows bigint"
    )


# ------------------------------------------------------------------ roster changes


def roster_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per loaded roster file: students already stored whose class, status, grade
    or name it changed, with the class and status before and after."""
    landing = _landing(spark, landing_dir)
    outcomes = bronze.student_file_outcomes(landing)
    lines = bronze.roster_lines(landing)
    ok = outcomes.where(F.col("reason").isNull()).select("file_name", "received_at")
    rows = lines.join(ok, "file_name")
    from schoolyard.operators.keyed import latest_per_key

    kept = latest_per_key(rows, ["file_name", "student_id"], ["updated_at", "line_no"])
    w = Window.partitionBy("student_id").orderBy("received_at", "file_name")
    fields = ["class_id", "enrollment_status", "grade_level", "student_name"]
    prev = kept.select(
        "file_name", "student_id", *fields,
        *[F.lag(c).over(w).alias(f"_old_{c}") for c in fields],
        F.lag(F.lit(1)).over(w).alias("_seen"),
    )
    changed = reduce(lambda x, y: x | y, [~F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in fields])
    return prev.where(F.col("_seen").isNotNull() & changed).select(
        "file_name", "student_id",
        F.col("_old_class_id").alias("old_class_id"), F.col("class_id").alias("new_class_id"),
        F.col("_old_enrollment_status").alias("old_status"), F.col("enrollment_status").alias("new_status"),
    )


# ------------------------------------------------------------------ overview


OVERVIEW_TABLES = (
    ("bronze", "students", "students"),
    ("bronze", "attendance", "attendance"),
    ("bronze", "assessments", "assessments"),
    ("silver", "dim_students", "dim_students"),
    ("silver", "fact_attendance", "fact_attendance"),
    ("silver", "fact_assessments", "fact_assessments"),
    ("gold", "class_daily_performance", "class_days"),
    ("gold", "student_performance_summary", "student_summary"),
)


def table_overview(models) -> DataFrame:
    """Row counts of the eight warehouse tables (lazy)."""
    frames = [
        getattr(models, attr).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count"
        )
        for layer, table, attr in OVERVIEW_TABLES
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_samples(models, n: int = 3) -> dict[str, DataFrame]:
    """A few rows of each Bronze and Silver table, keyed ``layer.table``."""
    return {
        f"{layer}.{table}": getattr(models, attr).limit(n)
        for layer, table, attr in OVERVIEW_TABLES
        if layer != "gold"
    }


def layer_overview(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Row counts of all eight tables across the three layers; three rows of each Bronze and Silver table are logged."""
    wh = new_warehouse(spark)
    warehouse.daily_ingest(wh, _landing(spark, landing_dir), warn=False)
    warehouse.run_transformations(wh)
    warehouse.run_analytics(wh)
    for name, rows in table_samples(wh.models()).items():
        log.info("%s: %s", name, [row.asDict() for row in rows.collect()])
    return table_overview(wh.models())

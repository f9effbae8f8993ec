"""The stored warehouse: three catalog databases and the jobs that fill them.

Tables are Parquet tables in the session catalog (``bronze``, ``silver`` and
``gold`` databases, optionally with a name prefix so several warehouses can share
one session). Parquet tables enforce no keys and overwriting a folder that is being
read destroys it, so every table is *versioned*:

* ``replace`` writes a complete new version into a fresh folder and, only after the
  write has committed, points the catalog table at it (``ALTER TABLE ... SET
  LOCATION``). A rebuild that fails leaves the table as it was.
* ``append`` adds files to the current version (Spark's commit protocol makes the
  append all-or-nothing).
* ``replace_partitions`` writes only some dates of a table stored by date. The new files are
  complete before they take the place of the old ones.

Loads stage their result with a reliable ``checkpoint()`` in the shared
``spark.checkpoint.dir`` before touching a table, so a lost executor never
recomputes a load against a table that has already changed.

Jobs:

* :meth:`Warehouse.init_layers` - create missing databases and tables;
* :func:`ingest` / :func:`daily_ingest` - load landed files into Bronze;
* :func:`run_transformations` - rebuild Silver from Bronze;
* :func:`run_analytics` - rebuild Gold from Silver;
* :func:`rebuild_models` - Silver, its error rules as a gate, Gold, Gold rules,
  non-empty check;
* :func:`warehouse_run` - the whole daily run;
* :func:`withdraw_files` - undo the load of some files in all layers;
* :func:`refresh_class_days` - update only the class-days a later batch affects.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from schoolyard.plans import bronze, checks, gold, history, silver
from schoolyard.schemas import CLASS_DAY_COLUMNS, FEEDS, LAYERS, PARTITIONED_BY, ddl_columns, ddl_parts

log = logging.getLogger(__name__)
T = TypeVar("T")

#: Odd statuses named in the log, the most frequent first.
STATUSES_SHOWN = 10


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (set by the cluster); raises when unset.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def fresh_root(spark: SparkSession, name: str = "warehouse") -> str:
    """A new, unused folder under the shared folder for one warehouse."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def side_by_side(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run steps that don't need each other at the same time; return their results in order.

    A load or a small table takes many short Spark jobs, which leave most cores idle.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


class GateFailed(RuntimeError):
    """A layer's error rules failed, so the next layer was not built."""


@dataclass
class Warehouse:
    """Versioned Parquet tables of the three layers under ``root``."""

    spark: SparkSession
    root: str
    prefix: str = ""

    def db(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"`{self.db(layer)}`.`{table}`"

    def init_layers(self, layers: tuple[str, ...] = ("bronze", "silver", "gold")) -> None:
        """Create the layer databases and their tables where missing."""
        for layer in layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.db(layer)}` LOCATION '{self.root}/{layer}'")
            for table, ddl in LAYERS[layer].items():
                if self.spark.catalog.tableExists(f"{self.db(layer)}.{table}"):
                    continue
                path = self._new_version_path(layer, table)
                empty = self.spark.createDataFrame([], self._plain_schema(ddl))
                self._partitioned(table, empty.write).mode("errorifexists").parquet(path)
                self._create(layer, table, ddl, path)

    def _create(self, layer: str, table: str, ddl: str, path: str) -> None:
        by = f"PARTITIONED BY ({PARTITIONED_BY[table]})" if table in PARTITIONED_BY else ""
        # Partitions are found in the table's folder, not listed in the catalog: a new version brings its own.
        setting = "spark.sql.hive.manageFilesourcePartitions"
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, "false")
        try:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(layer, table)} ({ddl}) USING parquet {by} LOCATION '{path}'")
        finally:
            self.spark.conf.set(setting, before)

    @staticmethod
    def _partitioned(table: str, writer: DataFrameWriter) -> DataFrameWriter:
        return writer.partitionBy(PARTITIONED_BY[table]) if table in PARTITIONED_BY else writer

    @staticmethod
    def _plain_schema(ddl: str) -> str:
        # Drop column defaults: they belong to the catalog table, not to the files.
        return ", ".join(p.split(" DEFAULT ")[0] for p in ddl_parts(ddl))

    def _new_version_path(self, layer: str, table: str) -> str:
        stamp = dt.datetime.now().strftime("%Y%m%d%H%M%S%f")
        return f"{self.root}/{layer}/{table}/v{stamp}-{uuid.uuid4().hex[:6]}"

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def location(self, layer: str, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}").where(
            "col_name = 'Location'"
        ).collect()
        return rows[0]["data_type"]

    def note(self, layer: str, table: str, key: str) -> str | None:
        """A note kept with the table, or None."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(layer, table)}").where(F.col("key") == key).collect()
        return rows[0]["value"] if rows else None

    def set_note(self, layer: str, table: str, key: str, value: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(layer, table)} SET TBLPROPERTIES ('{key}' = '{value}')")

    def _stamped(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        cols = ddl_columns(LAYERS[layer][table])
        audit = {"_processed_at", "_created_at", "_ingested_at", "_source_file"}
        fill = {c: F.localtimestamp() for c in cols if c in ("_processed_at", "_created_at") and c not in df.columns}
        out = df.withColumns(fill) if fill else df
        missing = [c for c in cols if c not in out.columns and c not in audit]
        if missing:
            raise ValueError(f"{layer}.{table}: missing columns {missing}")
        return out.select(*cols)

    def replace(self, layer: str, table: str, df: DataFrame) -> int:
        """Write ``df`` as a new version of the table; return the rows written."""
        path = self._new_version_path(layer, table)
        n = self._write(layer, table, df, "errorifexists", path)
        self.spark.sql(f"ALTER TABLE {self.name(layer, table)} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(f"{self.db(layer)}.{table}")
        return n

    def append(self, layer: str, table: str, df: DataFrame) -> int:
        """Append ``df`` to the table's current version; return the rows added."""
        n = self._write(layer, table, df, "append", self.location(layer, table))
        self.spark.catalog.refreshTable(f"{self.db(layer)}.{table}")
        return n

    def replace_partitions(self, layer: str, table: str, df: DataFrame) -> int:
        """Put ``df`` in place of the partitions that it has rows of; return the rows written.

        ``df`` may read the table itself. Partitions without a row in ``df`` stay.
        """
        n = self._write(layer, table, df, "overwrite", self.location(layer, table), partitionOverwriteMode="dynamic")
        self.spark.catalog.refreshTable(f"{self.db(layer)}.{table}")
        return n

    def _write(self, layer: str, table: str, df: DataFrame, mode: str, path: str, **options: str) -> int:
        obs = Observation(f"rows_{layer}_{table}_{uuid.uuid4().hex[:6]}")
        rows = self._stamped(layer, table, df)
        if table in PARTITIONED_BY:  # bring the rows of a partition together, so that it has few files
            rows = rows.hint("rebalance", PARTITIONED_BY[table])
        counted = rows.observe(obs, F.count(F.lit(1)).alias("n"))
        self._partitioned(table, counted.write).mode(mode).options(**options).parquet(path)
        return int(obs.get["n"])

    def models(self, landing=None) -> "StoredModels":
        return StoredModels(self, landing)

    # Ad-hoc SQL over the layers. The session's catalog finds the tables, so the text runs as
    # written. Values are bound as named parameters (``:name`` markers), never pasted into it.

    def register(self, name: str, df: DataFrame) -> None:
        """Make a batch visible to SQL as a session view named ``name``."""
        df.createOrReplaceTempView(name)

    def query(self, statement: str, args: dict | None = None) -> DataFrame:
        """Run a query over the catalog tables, which go by names such as ``silver.dim_students``
        (with this warehouse's prefix, if it has one, before the layer)."""
        return self.spark.sql(statement, args=args) if args else self.spark.sql(statement)

    def run_custom_query(self, statement: str, args: dict | None = None) -> tuple[DataFrame, int]:
        """A query's rows (lazy) and their count."""
        df = self.query(statement, args)
        return df, df.count()

    def execute(self, statement: str, args: dict | None = None) -> None:
        """Run a statement for its effect (DDL or an insert)."""
        self.query(statement, args).collect()


class StoredModels:
    """The stored tables under the attribute names the checks expect."""

    def __init__(self, wh: Warehouse, landing=None):
        self.wh = wh
        self.landing = landing

    students = property(lambda s: s.wh.table("bronze", "students"))
    attendance = property(lambda s: s.wh.table("bronze", "attendance"))
    assessments = property(lambda s: s.wh.table("bronze", "assessments"))
    dim_students = property(lambda s: s.wh.table("silver", "dim_students").drop("_processed_at"))
    fact_attendance = property(lambda s: s.wh.table("silver", "fact_attendance").drop("_processed_at"))
    fact_assessments = property(lambda s: s.wh.table("silver", "fact_assessments").drop("_processed_at"))
    silver_rejects = property(lambda s: s.wh.table("silver", "silver_rejects").drop("_processed_at"))
    class_days = property(lambda s: s.wh.table("gold", "class_daily_performance").select(*CLASS_DAY_COLUMNS))
    student_summary = property(
        lambda s: s.wh.table("gold", "student_performance_summary").drop("_created_at")
    )


# ----------------------------------------------------------------- Bronze jobs


@dataclass(frozen=True)
class IngestResult:
    """One feed's load: per-file outcomes and the rows it wrote (both staged,
    durable DataFrames), and the number of rows added."""

    dataset: str
    files: DataFrame
    rows_added: int
    written: DataFrame


def record_failures(wh: Warehouse, outcomes: DataFrame) -> int:
    """Append failed files not recorded yet to ``bronze.load_failures``."""
    failed = outcomes.where(F.col("status") == "failed").select("file_name", "dataset", "received_at", "reason")
    new = failed.join(wh.table("bronze", "load_failures").select("file_name"), "file_name", "left_anti")
    return wh.append("bronze", "load_failures", new)


def ingest(wh: Warehouse, landing, dataset: str, source_name: str | None = None) -> IngestResult:
    """Load one feed's landed files onto its Bronze table and list failed ones in ``bronze.load_failures``."""
    result = load_feed(wh, landing, dataset, source_name)
    record_failures(wh, result.files)
    return result


def load_feed(wh: Warehouse, landing, dataset: str, source_name: str | None = None) -> IngestResult:
    """:func:`ingest` without the list of failed files. Different feeds can be loaded at the same time.

    Students are upserted (a new table version), facts appended. The load is staged
    (checkpointed) first, so the table write and the per-file report read the same durable
    result, computed once. ``source_name`` is stored as ``_source_file`` in place of each
    file's base name.
    """
    existing = wh.table("bronze", dataset)
    load = bronze.LOADERS[dataset](landing, existing, source_name, stage=True)
    files = load.outcomes.checkpoint(eager=True)
    if dataset == "students":
        wh.replace("bronze", "students", load.table)
        added = int(files.agg(F.coalesce(F.sum("rows_added"), F.lit(0))).first()[0])
    else:
        added = wh.append("bronze", dataset, load.added)
    return IngestResult(dataset, files, added, load.added)


def warn_bronze(landing, dataset: str) -> None:
    """Log the load warnings of a feed (bad ids, odd statuses, odd scores)."""
    if dataset == "students":
        n = checks.check_student_ids(landing.roster).agg(F.sum("invalid_ids")).first()[0] or 0
        if n:
            log.warning("students: %d student ids do not match the expected pattern", n)
    elif dataset == "attendance":
        odd = checks.check_status_values(landing.attendance).groupBy("status").agg(F.sum("occurrences").alias("n"))
        for r in odd.orderBy(F.desc("n"), "status").limit(STATUSES_SHOWN).collect():
            log.warning("attendance: %d marks have the status %r", r["n"], r["status"])
    else:
        r = checks.check_score_ranges(landing.docs).agg(F.sum("above_max"), F.sum("negative")).first()
        if (r[0] or 0) or (r[1] or 0):
            log.warning("assessments: %s scores above max_score, %s negative scores", r[0], r[1])


def daily_ingest(wh: Warehouse, landing, warn: bool = True, source_name: str | None = None) -> DataFrame:
    """Create Bronze if needed and load the three feeds in turn.

    A feed without files is skipped with a warning; a failed file does not stop the
    others. Returns one row per feed: files loaded and failed, and rows (read for
    students, added for the facts).
    """
    wh.init_layers(("bronze",))
    spark = wh.spark
    out = []
    for dataset in FEEDS:
        if landing.feed_files(dataset).limit(1).count() == 0:
            log.warning("%s: no landed files, feed skipped", dataset)
            out.append((dataset, 0, 0, 0))
            continue
        if warn:
            warn_bronze(landing, dataset)
        res = ingest(wh, landing, dataset, source_name)
        measure = "rows_read" if dataset == "students" else "rows_added"
        r = res.files.agg(
            F.count_if(F.col("status") == "loaded").alias("ok"),
            F.count_if(F.col("status") == "failed").alias("bad"),
            F.sum(F.when(F.col("status") == "loaded", F.col(measure))).alias("rows"),
        ).first()
        out.append((dataset, int(r["ok"]), int(r["bad"]), int(r["rows"] or 0)))
    return spark.createDataFrame(out, "dataset string, files_loaded bigint, files_failed bigint, rows bigint")


# ----------------------------------------------------------------- models


def run_transformations(wh: Warehouse) -> DataFrame:
    """Rebuild the three Silver tables (and the rejects) from the stored Bronze."""
    wh.init_layers(("bronze", "silver"))
    students = wh.table("bronze", "students")
    attendance = wh.table("bronze", "attendance")
    assessments = wh.table("bronze", "assessments")
    dim = silver.dim_students(students)
    students_stored = wh.replace("silver", "dim_students", dim)
    dim_stored = wh.table("silver", "dim_students")
    att, asm, _ = side_by_side(
        wh.spark,
        lambda: wh.replace("silver", "fact_attendance", silver.fact_attendance(attendance, dim_stored)),
        lambda: wh.replace("silver", "fact_assessments", silver.fact_assessments(assessments, dim_stored)),
        lambda: wh.replace("silver", "silver_rejects", silver.silver_rejects(attendance, assessments)),
    )
    counts = [("dim_students", students_stored), ("fact_attendance", att), ("fact_assessments", asm)]
    return wh.spark.createDataFrame(counts, "table_name string, row_count bigint")


def run_analytics(wh: Warehouse) -> DataFrame:
    """Rebuild the two Gold tables from the stored Silver tables."""
    wh.init_layers(("silver", "gold"))
    m = wh.models()
    dim, att, asm = m.dim_students, m.fact_attendance, m.fact_assessments
    days = gold.attendance_student_days(att).checkpoint(eager=True)
    class_days, summary = side_by_side(
        wh.spark,
        lambda: wh.replace("gold", "class_daily_performance", gold.class_daily_performance(dim, att, asm, days)),
        lambda: wh.replace("gold", "student_performance_summary", gold.student_performance_summary(dim, att, asm, days)),
    )
    counts = [("class_daily_performance", class_days), ("student_performance_summary", summary)]
    return wh.spark.createDataFrame(counts, "table_name string, row_count bigint")


def gate(wh: Warehouse, layer: str, landing=None) -> DataFrame:
    """Run a layer's rules; raise :class:`GateFailed` when an error rule fails."""
    rules = checks.layer_rules(wh.models(landing), layer).collect()
    failed = [r["rule"] for r in rules if r["severity"] == "error" and not r["passed"]]
    for r in rules:
        if r["severity"] == "warning" and not r["passed"]:
            log.warning("%s rule %s: %d violations", layer, r["rule"], r["violations"])
    if failed:
        raise GateFailed(f"{layer} error rules failed: {failed}")
    return wh.spark.createDataFrame(rules)


def rebuild_models(wh: Warehouse) -> DataFrame:
    """Silver, its error rules, then Gold, its rules and the non-empty check."""
    silver_counts = run_transformations(wh).collect()
    gate(wh, "silver")
    gold_counts = run_analytics(wh).collect()
    gate(wh, "gold")
    checks.check_non_empty(wh.models())
    rows = [("transformation", r["table_name"], r["row_count"]) for r in silver_counts]
    rows += [("analytics", r["table_name"], r["row_count"]) for r in gold_counts]
    return wh.spark.createDataFrame(rows, "stage string, table_name string, row_count bigint")


@dataclass
class RunSummary:
    """Result of a whole run: per stage and table counts, and timings."""

    counts: DataFrame
    start_time: dt.datetime
    end_time: dt.datetime

    @property
    def duration(self) -> float:
        return (self.end_time - self.start_time).total_seconds()


def warehouse_run(wh: Warehouse, landing, source_name: str | None = None) -> RunSummary:
    """The whole daily run: layers, the three loads, Silver, gate, Gold, checks.

    For a folder of CSV and JSON files, ``landing`` comes from
    :func:`schoolyard.sources.raw_files.read_folder`.
    """
    start = dt.datetime.now()
    wh.init_layers()
    ingested = daily_ingest(wh, landing, source_name=source_name).collect()
    rebuilt = rebuild_models(wh).collect()
    rows = [("ingestion", r["dataset"], r["rows"]) for r in ingested]
    rows += [(r["stage"], r["table_name"], r["row_count"]) for r in rebuilt]
    end = dt.datetime.now()
    log.info("warehouse run took %.1fs", (end - start).total_seconds())
    counts = wh.spark.createDataFrame(rows, "stage string, table_name string, row_count bigint")
    return RunSummary(counts, start, end)


# ----------------------------------------------------------------- withdrawal


def withdraw_files(wh: Warehouse, landing, gone: DataFrame) -> None:
    """Take loaded files out of the raw tables and bring Silver and Gold up to date.

    ``landing`` still has all files; ``gone`` names those to withdraw. They also leave the
    list of failed loads.
    """
    gone = gone.select("file_name").checkpoint()
    failures = wh.table("bronze", "load_failures")
    for dataset in FEEDS:
        wh.replace("bronze", dataset, history.without_files(landing, dataset, wh.table("bronze", dataset), gone, failures))
    wh.replace("bronze", "load_failures", failures.join(gone, "file_name", "left_anti"))
    run_transformations(wh)
    run_analytics(wh)


# ----------------------------------------------------------------- incremental Gold


def _fingerprints(facts: DataFrame, day: str, name: str) -> DataFrame:
    """Per class-day, a value that changes when any of its fact rows comes, goes or changes."""
    row = F.xxhash64(*facts.columns)
    value = F.struct(F.count(F.lit(1)), F.bit_xor(row), F.sum(F.shiftrightunsigned(row, 32)))
    return facts.where(F.col("class_id").isNotNull()).groupBy("class_id", F.col(day).alias("date")).agg(value.alias(name))


def affected_class_days(old_att: DataFrame, new_att: DataFrame, old_asm: DataFrame, new_asm: DataFrame) -> DataFrame:
    """(class_id, date) pairs whose facts differ between two Silver states.

    New facts touch their own class-day; a student whose class changed takes their facts
    from all class-days of the old class to those of the new one. Each state is reduced to
    its class-days by hash, so no fact is looked up in the other state.
    """
    pairs = []
    for old, new, day in ((old_att, new_att, "attendance_date"), (old_asm, new_asm, "assessment_date")):
        both = _fingerprints(old, day, "_old").join(_fingerprints(new, day, "_new"), ["class_id", "date"], "full")
        pairs.append(both.where(~F.col("_old").eqNullSafe(F.col("_new"))).select("class_id", "date"))
    return pairs[0].unionByName(pairs[1]).distinct()


def refresh_class_days(wh: Warehouse, old_att: DataFrame, old_asm: DataFrame) -> int:
    """Update ``gold.class_daily_performance`` for the class-days changed since the
    given (durable) Silver facts; other rows are kept as stored. Returns the
    number of class-days recomputed."""
    m = wh.models()
    return recompute_class_days(wh, affected_class_days(old_att, m.fact_attendance, old_asm, m.fact_assessments))


def recompute_class_days(wh: Warehouse, affected: DataFrame) -> int:
    """Recompute the given (class_id, date) pairs of Gold's class-day table from the
    stored Silver tables. Returns the pair count.

    Of the other class-days, those of a class whose size changed get the new size, and the rest
    stay as stored. Only dates with a change are written. A date keeps at least one class-day, as
    loads never take facts away.
    """
    m = wh.models()
    dim, new_att, new_asm = m.dim_students, m.fact_attendance, m.fact_assessments
    affected = affected.select("class_id", "date").distinct().checkpoint(eager=True)
    att = new_att.join(affected.withColumnRenamed("date", "attendance_date"), ["class_id", "attendance_date"], "left_semi")
    asm = new_asm.join(affected.withColumnRenamed("date", "assessment_date"), ["class_id", "assessment_date"], "left_semi")
    fresh = gold.class_daily_performance(dim, att, asm).withColumn("_created_at", F.localtimestamp())

    sizes = gold.class_sizes(dim).select("class_id", F.col("total_students").cast("int").alias("_size"))
    size = F.coalesce("_size", F.lit(0))
    resized = ~F.col("total_students").eqNullSafe(size)
    stored = wh.table("gold", "class_daily_performance").join(sizes, "class_id", "left").withColumn("_resized", resized)
    kept = stored.join(affected, ["class_id", "date"], "left_anti").withColumns({
        "total_students": size,
        "_created_at": F.when(F.col("_resized"), F.localtimestamp()).otherwise(F.col("_created_at")),
    })
    dates = affected.select("date").unionByName(stored.where("_resized").select("date")).distinct()
    kept = kept.join(dates, "date", "left_semi").select(*CLASS_DAY_COLUMNS, "_created_at")
    wh.replace_partitions("gold", "class_daily_performance", kept.unionByName(fresh))
    return affected.count()


def silver_snapshot(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """The current Silver facts, pinned to their stored versions."""
    att, asm = (wh.spark.read.parquet(wh.location("silver", t)).drop("_processed_at") for t in ("fact_attendance", "fact_assessments"))
    return att, asm

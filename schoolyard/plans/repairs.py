"""Rescue the good lines of files that failed over a few bad ones.

A load refuses a whole file when one of its lines has a blank key or a bad integer, date or
time. A repair leaves such lines out and brings the raw tables to the state they would have
if the files had come without them, in their usual order: an older roster overwrites no newer
one, and a fact that was stored from a later file gives way to the repaired file's copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolyard.plans import bronze
from schoolyard.plans.warehouse import Warehouse, run_analytics, run_transformations
from schoolyard.schemas import ASSESSMENT_FIELDS, FEED_KEYS, FEEDS
from schoolyard.sources.json_docs import RECORD_RULES, document_checks, explode_records, record_fault, typed_records
from schoolyard.sources.landing import Landing

#: Reasons of a failed load that lie in single lines.
LINE_FAULTS = tuple(RECORD_RULES)


def lines_with_faults(landing: Landing, dataset: str) -> DataFrame:
    """The typed lines (or records) of a feed's files with ``received_at`` and their first ``fault``, null for good ones."""
    if dataset == "assessments":
        records = explode_records(document_checks(landing.docs))
        lines = typed_records(records).select("file_name", "record_no", *ASSESSMENT_FIELDS, record_fault(F.col("_r")).alias("fault"))
    else:
        lines = (bronze.roster_lines if dataset == "students" else bronze.attendance_lines)(landing)
        lines = lines.withColumn("fault", F.coalesce(*[F.when(F.col(f"_{name}"), name) for name in LINE_FAULTS]))
        lines = lines.drop(*[f"_{name}" for name in LINE_FAULTS])
    return lines.join(landing.feed_files(dataset).select("file_name", "received_at"), "file_name")


def repair_failed_loads(wh: Warehouse, landing: Landing) -> DataFrame:
    """Repair the files in ``bronze.load_failures`` that have bad lines, and bring all layers up to date.

    ``landing`` has all files loaded so far. Bad lines go to ``bronze.rejected_lines``. Returns
    one row per raw row that now comes from a repaired file: its id, file and line, and the
    source of the row stored before. Files with other faults stay failed. A second repair
    changes nothing; repair again after files were reloaded or withdrawn.
    """
    failures = wh.table("bronze", "load_failures")
    faulty = landing.restrict(failures.where(F.col("reason").isin(*LINE_FAULTS)))
    rescued = [_repair(wh, landing, faulty, failures, dataset) for dataset in FEEDS]
    run_transformations(wh)
    run_analytics(wh)
    return rescued[0].unionByName(rescued[1]).unionByName(rescued[2])


def _repair(wh: Warehouse, landing: Landing, faulty: Landing, failures: DataFrame, dataset: str) -> DataFrame:
    key, line = FEED_KEYS[dataset], bronze.LINE_NUMBERS[dataset]
    lines = lines_with_faults(faulty, dataset).checkpoint()
    bad = lines.where("fault IS NOT NULL").select("file_name", F.lit(dataset).alias("dataset"), F.col(line).alias("line_no"), F.col("fault").alias("reason"))
    wh.append("bronze", "rejected_lines", bad.join(wh.table("bronze", "rejected_lines"), ["file_name", "line_no"], "left_anti"))

    # Only ids that the good lines have can change. All files compete for these again.
    good = lines.where("fault IS NULL").drop("fault")
    keys = good.select(key).distinct()
    loaded = landing.feed_files(dataset).join(failures.select("file_name"), "file_name", "left_anti")
    others = bronze.loaded_rows(landing, dataset, loaded).join(keys, key, "left_semi").select(*good.columns)
    stored = wh.table("bronze", dataset)
    best = bronze.stamp_lineage(bronze.stored_rows(others.unionByName(good), dataset))
    before = stored.select(key, F.col("_source_file").alias("old_source"))
    best = best.join(before, key, "left").checkpoint()
    wh.replace("bronze", dataset, stored.join(best.select(key), key, "left_anti").select(*stored.columns).unionByName(best.select(*stored.columns)))
    return best.join(faulty.files.select("file_name"), "file_name", "left_semi").select(
        F.lit(dataset).alias("dataset"), F.col(key).alias("record_id"), "file_name", F.col(line).alias("line_no"), "old_source")

"""Keyed picks, running totals and lookups against brute force, including a hot key."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from schoolyard.operators import skewed
from schoolyard.operators.keyed import _ordered_row, first_per_key, latest_per_key, upsert
from schoolyard.operators.ordering import running_total
from schoolyard.operators.skewed import heavy_keys, join_skewed
from schoolyard.plans import bronze, checks
from schoolyard.schemas import ATTENDANCE_COLUMNS
from schoolyard.sources import landing
from schoolyard.sources.landing import read_landing


def test_pick_per_key_with_hot_key_and_nulls(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = "HOT" if i % 3 == 0 else f"k{rng.randint(0, 200)}"
        ts = None if rng.random() < 0.1 else rng.randint(0, 50)
        rows.append((key, ts, i))
    df = spark.createDataFrame(rows, "k string, ts int, line int").repartition(7)
    latest = {r["k"]: r["line"] for r in latest_per_key(df, "k", [F.col("ts"), F.col("line")]).collect()}
    first = {r["k"]: r["line"] for r in first_per_key(df, "k", [F.col("ts").isNull(), F.col("ts"), F.col("line")]).collect()}
    by_key = {}
    for k, ts, line in rows:
        by_key.setdefault(k, []).append((ts, line))
    for k, items in by_key.items():
        # Greatest: nulls lowest.
        assert latest[k] == max(items, key=lambda t: (t[0] is not None, t[0] or 0, t[1]))[1]
        # Least: nulls last.
        assert first[k] == min(items, key=lambda t: (t[0] is None, t[0] or 0, t[1]))[1]


def test_columns_of_the_order_are_shuffled_once(spark):
    rows = spark.createDataFrame([("a", 2, "x", 1), ("a", 1, "y", 2), ("b", None, "z", 3)], "k string, ts int, v string, line int")
    first = first_per_key(rows, "k", ["ts", "line"])
    assert first.columns == ["k", "ts", "v", "line"]
    assert sorted(tuple(r) for r in first.collect()) == [("a", 1, "y", 2), ("b", None, "z", 3)]
    picked = rows.groupBy("k").agg(F.min(_ordered_row(["ts", "line"], ["v"])).alias("row")).schema["row"].dataType
    assert picked.simpleString() == "struct<_o0:int,_o1:int,_row:struct<v:string>>"


def test_lines_of_loaded_files_carry_no_flags(spark, sf0001):
    """Attendance is sorted and shuffled whole, so each needless column costs."""
    assert set(bronze.loaded_rows(read_landing(spark, sf0001), "attendance").columns) == {"file_name", "line_no", "received_at", *ATTENDANCE_COLUMNS}


def test_upsert_replaces_and_keeps(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v int")
    batch = spark.createDataFrame([("b", 20), ("c", 30)], "id string, v int")
    assert sorted(tuple(r) for r in upsert(target, batch, "id").collect()) == [("a", 1), ("b", 20), ("c", 30)]


def test_running_total_matches_cumsum(spark):
    rng = random.Random(3)
    rows = [(g, i, rng.randint(0, 9)) for g in ("x", "y") for i in range(500)]
    df = spark.createDataFrame(rows, "g string, seq int, v int")
    out = running_total(df, "v", ["seq"], by=["g"], out="t", ranges=5)
    got = {(r["g"], r["seq"]): r["t"] for r in out.collect()}
    for g in ("x", "y"):
        total = 0
        for (gg, i, v) in rows:
            if gg == g:
                total += v
                assert got[(g, i)] == total


def test_rows_of_heavy_keys_are_dealt_over_tasks(spark):
    rng = random.Random(11)
    keys = ["HOT"] * 2000 + ["LOST"] * 1000 + [None] * 1500 + [f"k{rng.randint(0, 900)}" for _ in range(1500)]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, k string").repartition(5)
    names = {"HOT": "h", **{f"k{i}": str(i) for i in range(0, 900, 2)}}
    other = spark.createDataFrame(list(names.items()), "k string, name string")
    assert {r["k"] for r in heavy_keys(rows, "k", 10).collect()} == {"HOT", "LOST"}

    joined = join_skewed(rows, other, "k", "id", one_in=10)
    assert joined.columns == ["k", "id", "name"]
    assert sorted((r["id"], r["k"], r["name"]) for r in joined.collect()) == [(i, k, names.get(k)) for i, k in enumerate(keys)]
    lost = join_skewed(rows, other, "k", "id", "left_anti", one_in=10)
    assert sorted(r["id"] for r in lost.collect()) == [i for i, k in enumerate(keys) if k not in names]

    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        hot = joined.select("*").where("k = 'HOT' OR k IS NULL").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(hot) > 3 and max(r["count"] for r in hot) < 1750  # of 3500


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rows_are_not_moved_for_a_small_table(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "a")], "id long, k string")
    other = spark.createDataFrame([("a", "x"), ("c", "y")], "k string, name string")
    for most in (2, 1):  # copied, then dealt over tasks
        monkeypatch.setattr(skewed, "COPIED_ROWS", most)
        found = skewed.look_up(rows, other, "k", "id")
        assert sorted((r["id"], r["name"]) for r in found.collect()) == [(1, "x"), (2, None), (3, None), (4, "x")]
        assert ("_part" in plan_of(found)) == (most == 1)
        assert sorted(r["id"] for r in skewed.look_up(rows, other, "k", "id", "left_anti").collect()) == [2, 3]


def test_lines_are_not_moved_to_their_files(spark, sf0001):
    zone = read_landing(spark, sf0001)
    passed = bronze._loadable(bronze.attendance_file_outcomes(zone).checkpoint(), True)
    assert "strategy=broadcast" in plan_of(bronze.loaded_rows(zone, "attendance", passed))


def test_score_rules_read_the_documents_once(spark, sf0001):
    rules = checks._score_rules(read_landing(spark, sf0001).docs)
    assert plan_of(rules).count("MapInArrow") == 1
    assert {r["rule"] for r in rules.collect()} == {"score_above_max", "negative_score", "positive_max_score"}


def test_larger_shuffles_get_more_tasks(spark, sf001):
    """The rows that one task sorts must not grow with the table."""
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        read_landing(spark, sf001)
        wide = spark.range(0, 3_000_000, 1, 8).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
        tasks = wide.repartition("id").select(F.spark_partition_id().alias("task"), "text").groupBy("task").agg(F.count("text").alias("n"))
        assert tasks.agg(F.max("n")).first()[0] < 400_000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_a_larger_table_has_more_shuffle_partitions(spark):
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(setting, None)
    try:
        found = []
        for splits in (1, 300):
            landing.divide_shuffles(spark.range(0, 600, 1, splits))
            found.append(int(spark.conf.get(setting)))
        assert found[0] >= int(spark.conf.get("spark.sql.shuffle.partitions")) and found[1] >= 300 * landing.PARTS_PER_SPLIT
    finally:
        spark.conf.set(setting, before) if before else spark.conf.unset(setting)

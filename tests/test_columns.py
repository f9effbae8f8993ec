"""Column helpers: strict parsing and half-up decimal arithmetic."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from schoolyard.functions import columns as C


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("o")).first()["o"]


def test_iso_date(spark):
    for text, want in [("2025-09-03", dt.date(2025, 9, 3)), ("2025-09-35", None), ("2025-13-01", None),
                       ("09/03/2025", None), ("2024-02-29", dt.date(2024, 2, 29)), ("2025-9-3", None), (None, None)]:
        assert _one(spark, C.iso_date("v"), text) == want, text


def test_date_time(spark):
    want = dt.datetime(2025, 9, 3, 10, 11, 12)
    assert _one(spark, C.date_time("v"), "2025-09-03 10:11:12") == want
    assert _one(spark, C.date_time("v"), "2025-09-03T10:11:12") == want
    assert _one(spark, C.date_time("v"), "2025-09-03T10:11:12Z") is None
    assert _one(spark, C.date_time("v", allow_offset=True), "2025-09-03T10:11:12+01:00") == want
    assert _one(spark, C.date_time("v"), "2025-09-03 25:11:12") is None


def test_trimmed_int(spark):
    for text, want in [(" 4", 4), ("ten", None), ("4.0", None), ("12 ", 12), (None, None)]:
        assert _one(spark, C.trimmed_int("v"), text) == want, text


def test_rates_round_half_up(spark):
    df = spark.createDataFrame([(25, 28), (23, 40), (0, 0), (1, 8)], "a int, b int")
    got = [r[0] for r in df.select(C.ratio_2dp(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("0.89"), Decimal("0.58"), None, Decimal("0.13")]


def test_percent_label(spark):
    df = spark.createDataFrame([(Decimal("0.89"),), (Decimal("1.00"),), (Decimal("0.00"),)], "r decimal(5,2)")
    assert [r[0] for r in df.select(C.percent_label(F.col("r"))).collect()] == ["89.0%", "100.0%", "0.0%"]


def test_exact_mean(spark):
    df = spark.createDataFrame([(Decimal("0.33"),), (Decimal("0.34"),), (Decimal("0.34"),), (Decimal("0.34"),)],
                               "r decimal(5,2)")
    # (0.33 + 3 * 0.34) / 4 = 0.3375 -> 0.34
    assert df.agg(C.exact_mean_2dp(F.col("r"))).first()[0] == Decimal("0.34")

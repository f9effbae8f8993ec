"""A blocked Bloom filter of a column, built by Spark and small enough to broadcast."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A block has eight 32-bit words, and a value sets one bit in each.
WORDS = 8
VALUES_PER_BLOCK = 16
#: 64 MB of filter at most; with more values, more others pass it too.
MAX_BLOCKS = 1 << 21


def value_hashes(value: Column) -> tuple[Column, Column]:
    """Two independent hashes: one picks the block, the other gives five bits for each word."""
    return F.xxhash64(value), F.xxhash64(F.lit("bits"), value)


def _fill(values: DataFrame, column: str) -> np.ndarray:
    """``words[block, word]``, sized by the number of values."""
    blocks, n = 1, values.count()
    while blocks * VALUES_PER_BLOCK < n and blocks < MAX_BLOCKS:
        blocks *= 2
    where, bits = value_hashes(F.col(column))
    one = F.lit(1).cast("long")
    places = [F.shiftright(bits, 5 * i).bitwiseAND(F.lit(31)).cast("int") for i in range(WORDS)]
    words = [F.bit_or(F.call_function("shiftleft", one, place)).alias(f"w{i}") for i, place in enumerate(places)]
    filled = np.zeros((blocks, WORDS), np.uint32)
    rows = values.groupBy(F.pmod(where, F.lit(blocks)).alias("block")).agg(*words).toPandas()  # MAX_BLOCKS rows at most
    filled[rows["block"].to_numpy(int)] = rows.drop(columns="block").to_numpy(np.int64).astype(np.uint32)
    return filled


def shared_filter(values: DataFrame, column: str) -> Broadcast:
    """The filter of a column's values, for ``passes``."""
    return values.sparkSession.sparkContext.broadcast(_fill(values, column))


def passes(words: np.ndarray, where: pd.Series, bits: pd.Series) -> np.ndarray:
    """Which of the values with these ``value_hashes`` the filter may contain."""
    found = words[np.mod(where.to_numpy(np.int64), len(words))]
    at = (bits.to_numpy(np.int64)[:, None] >> (5 * np.arange(WORDS))) & 31
    return ((found >> at.astype(np.uint32)) & 1).all(axis=1)


def may_contain(values: DataFrame, column: str) -> Callable[[Column], Column]:
    """A test that is true for every value of the column, and false for most others."""
    shared = shared_filter(values, column)

    @F.pandas_udf("boolean")
    def possible(where: pd.Series, bits: pd.Series) -> pd.Series:
        return pd.Series(passes(shared.value, where, bits))

    return lambda value: possible(*value_hashes(value))

"""Small helpers for DataFrames that pass through Python."""

from __future__ import annotations

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def schema_with(frame: DataFrame, more: str) -> StructType:
    """The columns of ``frame`` followed by those of a DDL text."""
    return StructType(frame.schema.fields + StructType.fromDDL(more).fields)


def compressed_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key, _packed``: the texts' UTF-8 bytes, compressed for a shuffle. Null texts are empty."""

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        packer = zstandard.ZstdCompressor(level=3)
        return pd.Series([packer.compress((t or "").encode()) for t in texts], dtype=object)

    return docs.select(F.col(key), pack(text).alias("_packed"))


def unpacked(packed: pd.Series) -> list[bytes]:
    """The bytes that ``compressed_texts`` packed."""
    reader = zstandard.ZstdDecompressor()
    return [reader.decompress(p) for p in packed]

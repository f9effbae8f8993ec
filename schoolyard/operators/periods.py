"""Join dated rows with the period that they fall in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def during(rows: DataFrame, periods: DataFrame, key: str, at: str, start: str, end: str) -> DataFrame:
    """Rows with the columns of the ``periods`` of their ``key`` that contain the date ``at``.

    ``start`` and ``end`` are included; a null one leaves the period open on that side. Every
    row meets all periods of its key, so reduce the rows of hot keys first.
    """
    begun = F.col(start).isNull() | (F.col(start) <= F.col(at))
    not_over = F.col(end).isNull() | (F.col(at) <= F.col(end))
    return rows.join(periods, key).where(begun & not_over)

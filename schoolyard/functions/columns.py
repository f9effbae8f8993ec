"""Column expressions shared by the loads, checks and models.

Every helper returns a ``pyspark.sql.Column``. They compile into the JVM plan and
stay inside whole-stage code generation, so no value is ever handed to Python row
by row. Parsing is strict and never raises: ANSI mode is on, so every cast that
may fail is a ``try_cast`` behind a shape check.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shapes accepted by the loaders.
ISO_DATE = r"\A\d{4}-\d{2}-\d{2}\z"
DATE_TIME = r"\A\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"
DATE_TIME_WITH_OFFSET = r"\A\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:Z|[+-]\d{2}:\d{2})?\z"
#: Characters of a date-time before its offset.
WALL_CLOCK = 19
INTEGER_TEXT = r"\A[+-]?\d+\z"

# Attendance statuses that Silver accepts, after trimming and upper-casing.
PRESENT = "PRESENT"
ABSENT = "ABSENT"
ACCEPTED_STATUSES = (PRESENT, ABSENT)
ACTIVE = "ACTIVE"
UNKNOWN = "UNKNOWN"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: str | Column) -> Column:
    """``YYYY-MM-DD`` naming a real calendar day as a date, else null."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def date_time(c: str | Column, allow_offset: bool = False) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` (space or ``T``) as ``timestamp_ntz``, else null.

    With ``allow_offset`` a trailing ``Z`` or ``+HH:MM``/``-HH:MM`` is accepted and
    dropped without converting the wall-clock time.
    """
    c = col(c)
    pattern = DATE_TIME_WITH_OFFSET if allow_offset else DATE_TIME
    return F.when(c.rlike(pattern), F.substring(c, 1, WALL_CLOCK).try_cast("timestamp_ntz"))


def trimmed_int(c: str | Column) -> Column:
    """Integer text, blanks around it allowed, as ``int``; null when not an integer."""
    t = F.trim(col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def is_blank(c: str | Column) -> Column:
    """True for null, empty or all-blank text."""
    c = col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def base_name(c: str | Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.regexp_extract(col(c), r"[^/]*$", 0)


def standard_text(c: str | Column) -> Column:
    """Trimmed and upper-cased text, as used for statuses."""
    return F.upper(F.trim(col(c)))


def full_match(c: str | Column, pattern: str) -> Column:
    """Whole-value, case-sensitive regex match; null counts as no match."""
    return F.coalesce(col(c).rlike(rf"\A(?:{pattern})\z"), F.lit(False))


def header_columns(header: str | Column) -> Column:
    """A CSV header line as an array of column names with blanks trimmed."""
    return F.transform(F.split(col(header), ",", -1), lambda x: F.trim(x))


def missing_from(names: Column, required: tuple[str, ...]) -> Column:
    """Required names absent from an array column, in ascending order."""
    req = F.array(*[F.lit(r) for r in sorted(required)])
    return F.filter(req, lambda r: ~F.coalesce(F.array_contains(names, r), F.lit(False)))


def ratio_2dp(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as ``decimal(5,2)``, rounded half up; null on zero."""
    q = F.try_divide(numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)"))
    return F.round(q, 2).cast("decimal(5,2)")


def percent_2dp(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as ``decimal(5,2)``, rounded half up; null on zero."""
    q = F.try_divide((part.cast("decimal(20,0)") * F.lit(100)), whole.cast("decimal(20,0)"))
    return F.round(q, 2).cast("decimal(5,2)")


def exact_mean_2dp(values: Column) -> Column:
    """Unweighted mean of a column of up to four decimals, rounded half up once.

    The sum is exact, and the division is one of whole numbers, so nothing is rounded
    before the last step.
    """
    return mean_of_sum_2dp(exact_sum(values), F.count(values))


def exact_sum(values: Column) -> Column:
    """Sum of a column of up to four decimals, in ten-thousandths; such sums can be summed again."""
    return F.sum((values.cast("decimal(16,4)") * F.lit(10_000)).cast("decimal(20,0)"))


def mean_of_sum_2dp(total: Column, n: Column) -> Column:
    """Mean of ``n`` values from their :func:`exact_sum`, rounded half up; null for none."""
    cents = F.call_function("div", F.abs(total) * F.lit(2) + n * F.lit(100), n * F.lit(200)).cast("decimal(18,0)")
    mean = (F.when(total < 0, -cents).otherwise(cents) * F.lit(Decimal("0.01"))).cast("decimal(5,2)")
    return F.when(n > 0, mean)


def percent_label(rate: Column) -> Column:
    """A 0-1 rate as text with one decimal and a ``%`` sign: 0.89 gives ``89.0%``."""
    pct = F.round(rate.cast("decimal(10,4)") * F.lit(100), 1).cast("decimal(10,1)")
    return F.concat(pct.cast("string"), F.lit("%"))

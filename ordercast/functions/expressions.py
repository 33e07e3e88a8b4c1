"""Column expressions shared by the warehouse models and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year hour:minute, with or without zero padding.
FEED_TIMESTAMP_FORMAT = "M/d/yyyy H:mm"

# Scale used when money and ratios are summed exactly.
MONEY = "decimal(30,8)"
# Width used for integer sums and counts in exact ratios.
WHOLE = "decimal(20,0)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_feed_timestamp(c: str | Column) -> Column:
    """Parse ``M/d/yyyy H:mm`` text into a wall-clock ``timestamp_ntz``.

    Returns NULL for anything else: impossible dates such as ``2/30/2021``,
    ISO text, junk, empty strings.  ``try_to_timestamp`` decides validity
    (NULL instead of an error), and the value comes from ``to_timestamp_ntz``,
    which reads the wall clock as written: a time inside a daylight-saving gap
    of the session time zone is kept, not shifted.  Both are native parsers,
    several times faster than matching a regular expression first.
    """
    s = col_of(c)
    fmt = F.lit(FEED_TIMESTAMP_FORMAT)
    return F.when(F.try_to_timestamp(s, fmt).isNotNull(), F.to_timestamp_ntz(s, fmt))


def is_late(status: str | Column) -> Column:
    """1 when the delivery status is exactly 'Late delivery', else 0 (NULL gives 0)."""
    return F.when(col_of(status) == F.lit("Late delivery"), F.lit(1)).otherwise(F.lit(0))


def is_on_time(actual: str | Column, scheduled: str | Column) -> Column:
    """1 when actual shipping days are at most the scheduled days, else 0.

    Not the complement of :func:`is_late`: a cancelled line can be on time by
    days and a NULL day count gives 0 in both flags.
    """
    return F.when(col_of(actual) <= col_of(scheduled), F.lit(1)).otherwise(F.lit(0))


def monday_on_or_before(d: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.next_day(F.date_sub(col_of(d).cast("date"), 7), "Mon")


def week_start(ts: str | Column) -> Column:
    """Monday 00:00 of the week holding a wall-clock time, as ``timestamp_ntz``.

    Computed on dates, so no session time zone is involved (``date_trunc``
    would return a zoned timestamp).
    """
    return monday_on_or_before(ts).cast("timestamp_ntz")


def quarter_start(d: str | Column) -> Column:
    return F.trunc(col_of(d), "quarter")


def month_start(d: str | Column) -> Column:
    return F.trunc(col_of(d), "month")


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money or ratio column (decimal), NULL when all inputs are NULL.

    Exact sums make rounded totals independent of partitioning and of the
    order in which partial sums meet.
    """
    return F.sum(col_of(c).cast(MONEY))


def exact_mean(c: str | Column) -> Column:
    """Exact mean of a numeric column as a decimal (NULL over no values)."""
    x = col_of(c)
    return F.sum(x.cast(MONEY)) / F.count(x).cast(WHOLE)


def exact_int_mean(c: str | Column) -> Column:
    """Exact mean of an integer column as a decimal with 18 places."""
    x = col_of(c)
    return F.sum(x).cast(WHOLE) / F.count(x).cast(WHOLE)


def exact_pct(flag: str | Column) -> Column:
    """100 times the mean of a 0/1 flag, exact, as a decimal."""
    x = col_of(flag)
    return (F.sum(x) * 100).cast(WHOLE) / F.count(x).cast(WHOLE)


def round_half_up(c: Column, places: int) -> Column:
    """Round half away from zero and return a double.

    Apply it to exact decimals (from the helpers above); on a double, Spark
    rounds its shortest decimal representation.
    """
    return F.round(c, places).cast("double")


def round_half_even(c: Column, places: int) -> Column:
    """Round half to even and return a double."""
    return F.bround(c, places).cast("double")

"""Date and time expressions.

Exports store dates as text.  A text counts as a time only if it is exactly
``yyyy-MM-dd HH:mm:ss`` and names a real calendar time; anything else
(null, empty, ``NaT``, ``2025-02-30 10:00:00``, ``24:61``) gives null.
Parsing builds the value from its parts, so it does not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_US = 86_400_000_000
HALF_DAY_US = 43_200_000_000

# Text layout of the export dates: 'yyyy-MM-dd HH:mm:ss', 24-hour clock.
EXACT_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_exact_timestamp(text) -> Column:
    """``timestamp_ntz`` from an exact ``yyyy-MM-dd HH:mm:ss`` text, else null."""
    s = _c(text)
    def part(pos: int, length: int) -> Column:
        return F.substring(s, pos, length).cast("int")

    made = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2),
                                    part(12, 2), part(15, 2), part(18, 2))
    return F.when(s.rlike(EXACT_DATE_TEXT), made)


def date_text_class(text) -> Column:
    """'valid', 'null', 'empty' or 'bad' for a date text."""
    s = _c(text)
    return (F.when(s.isNull(), F.lit("null"))
            .when(s == "", F.lit("empty"))
            .when(parse_exact_timestamp(s).isNotNull(), F.lit("valid"))
            .otherwise(F.lit("bad")))


def micros_between(start, end) -> Column:
    """Exact difference ``end - start`` in microseconds (bigint)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def floor_div(num, den: int) -> Column:
    """Integer division rounded toward minus infinity (``div`` truncates)."""
    n = _c(num)
    return ((n - F.pmod(n, F.lit(den))) / F.lit(den)).cast("bigint")


def nearest_days(start, end) -> Column:
    """Whole days from ``start`` to ``end``, to the nearest day, half a day up.

    ``floor((end - start + 12h) / 24h)`` on the exact difference: 1 day
    11:59:59 gives 1, 1 day 12:00:00 gives 2, -6 hours 0, -18 hours -1.
    """
    return floor_div(micros_between(start, end) + F.lit(HALF_DAY_US), DAY_US)


def time_of_day(ts) -> Column:
    """Time-of-day text ``HH:mm:ss.SSSSSS`` of a timestamp."""
    return F.date_format(_c(ts), "HH:mm:ss.SSSSSS")


def day_of_month_slot(day, sub_day, modulus: int = 30) -> Column:
    """Difference of the days of month of two dates, modulo ``modulus``, never negative."""
    return F.pmod(F.dayofmonth(_c(day)) - F.dayofmonth(_c(sub_day)), F.lit(modulus))

"""Calendar functions over the purchase timestamp text.

The extract stores the purchase time as text.  Only two shapes name a moment:
``yyyy-MM-dd`` (midnight) and ``yyyy-MM-dd HH:mm:ss``, and only when the date
and time are real.  Anything else (NULL, '', junk words, impossible days)
yields NULL.  Every function here is a built-in column expression, so it stays
inside whole-stage codegen and does not depend on the session's ANSI or time
zone settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted purchase-time shapes: a date, optionally followed by a 24-hour time.
MOMENT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def purchase_moment(ts: Column | str) -> Column:
    """Local date-time (TIMESTAMP_NTZ) named by the text, or NULL."""
    ts = _col(ts)
    return F.when(ts.rlike(MOMENT_PATTERN), ts.try_cast("timestamp_ntz"))


def purchase_date(ts: Column | str) -> Column:
    """Calendar date (DATE) named by the text, or NULL."""
    ts = _col(ts)
    return F.when(ts.rlike(MOMENT_PATTERN), F.to_date(ts.try_cast("timestamp_ntz")))


def date_key(d: Column | str) -> Column:
    """Integer key yyyyMMdd of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_text(d: Column | str) -> Column:
    """The month of a date as 'yyyy-MM'."""
    return F.date_format(_col(d), "yyyy-MM")


def calendar_columns(d: Column | str) -> list[Column]:
    """The nine date-dimension attributes of a date, in table order."""
    d = _col(d)
    return [
        date_key(d).alias("date_key"),
        d.cast("string").alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        F.dayofweek(d).alias("day_of_week"),
        F.weekofyear(d).alias("week_of_year"),
    ]

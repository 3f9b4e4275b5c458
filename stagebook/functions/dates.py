"""Day-first date parsing and accounting period helpers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST_FORMAT = "dd-MM-yyyy"
_DAY_FIRST_PATTERN = r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z"


def parse_day_first(text: Column) -> Column:
    """Parse a strict DD-MM-YYYY string as a Gregorian date, returning null for invalid input."""
    day = text.substr(1, 2)
    month = text.substr(4, 2)
    year = text.substr(7, 4)
    is_well_formed = text.rlike(_DAY_FIRST_PATTERN) & (year != "0000")
    return F.when(is_well_formed, F.concat_ws("-", year, month, day).try_cast("date"))


def day_first_parse_status(text: Column) -> Column:
    """Return ``ok`` or the reason parsing fails: ``missing``, ``malformed`` or ``impossible``."""
    return (
        F.when(text.isNull(), "missing")
        .when(~text.rlike(_DAY_FIRST_PATTERN), "malformed")
        .when(parse_day_first(text).isNull(), "impossible")
        .otherwise("ok")
    )


def first_of_next_month(date_col: Column | str) -> Column:
    return F.add_months(F.trunc(date_col, "month"), 1)


def in_period(start: date | None, end: date | None) -> Column:
    """Check whether ``dat`` is between ``start`` and ``end`` inclusive. ``None`` leaves that side unbounded."""
    start_condition = F.lit(True) if start is None else F.col("dat") >= start
    return start_condition if end is None else start_condition & (F.col("dat") <= end)

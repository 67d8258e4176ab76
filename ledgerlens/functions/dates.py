"""Date parsing and month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip_ws

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"


def parse_date(raw: Column) -> Column:
    """A real calendar date written as yyyy-MM-dd or M/d/yyyy, else null.

    The shape is checked first, so the cast only sees candidates; impossible
    days such as 2025-02-30 come back null.  A cast to a date takes a fraction
    of the time of a parser with a pattern.
    """
    text = strip_ws(raw)
    return (F.when(text.rlike(ISO_DATE), text.try_cast("date"))
             .when(text.rlike(US_DATE), F.regexp_replace(text, US_DATE, "$3-$1-$2").try_cast("date")))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def month_label(month: Column) -> Column:
    """'Jan 2025': English three-letter month and four-digit year."""
    return F.date_format(month, "MMM yyyy")


def month_key(month: Column) -> Column:
    """'2025-01'."""
    return F.date_format(month, "yyyy-MM")

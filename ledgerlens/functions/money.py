"""Parsing raw amount text into exact money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.config import MONEY
from ledgerlens.functions.text import strip_ws

# A plain decimal numeral: optional sign, digits with an optional fraction (or
# a fraction alone), optional exponent.  Thousands separators, brackets,
# currency signs and words never match.
NUMERAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_amount(raw: Column) -> Column:
    """Money value of a raw amount, or null when it is not a usable numeral.

    The cast rounds half away from zero to cents and yields null when the
    rounded value does not fit ``decimal(18,2)`` (17 or more integer digits).
    """
    text = strip_ws(raw)
    return F.when(text.rlike(NUMERAL), text.try_cast(MONEY))

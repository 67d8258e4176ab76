"""Column-level expressions shared by the operators (all JVM-side built-ins)."""

from ledgerlens.functions.dates import month_key, month_label, month_start, parse_date
from ledgerlens.functions.money import parse_amount
from ledgerlens.functions.text import (file_type, header_names, missing_token,
                                       null_if_missing, strip_ws)

__all__ = ["file_type", "header_names", "missing_token", "month_key", "month_label",
           "month_start", "null_if_missing", "parse_amount", "parse_date", "strip_ws"]

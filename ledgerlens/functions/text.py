"""String column expressions used while cleaning uploads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.config import MISSING_TOKENS

# The Unicode white-space characters: tab to carriage return, the four ASCII
# separator controls, space, next line, no-break space, ogham space mark,
# en quad to hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
UNICODE_WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                       + "".join(chr(c) for c in range(0x2000, 0x200B))
                       + "\u2028\u2029\u202f\u205f\u3000")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; ``F.trim`` only drops spaces.

    A character-set trim, not a regular expression, so it stays cheap on
    every cell of every line.
    """
    return F.btrim(c, F.lit(UNICODE_WHITE_SPACE))


def missing_token(c: Column) -> Column:
    """True when a raw cell holds no value: null, empty, or exactly NA, N/A or null."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(c: Column) -> Column:
    """The raw cell, or null when it is one of the missing-value tokens."""
    return F.when(~missing_token(c), c)


def file_type(file_name: Column) -> Column:
    """Text after the last dot, lower-cased; null when the name has no dot."""
    return F.when(file_name.contains("."), F.lower(F.substring_index(file_name, ".", -1)))


def header_names(header_line: Column) -> Column:
    """Header split on every comma, each name trimmed; empty pieces are kept."""
    return F.transform(F.split(header_line, ",", -1), strip_ws)

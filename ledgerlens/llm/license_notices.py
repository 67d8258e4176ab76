"""License notices in texts, found even where they were copied with small errors.

A notice is searched as normalised words: A-Z in lower case, and everything but
letters, digits and other scripts as one space.  If at most k characters of it were
inserted, deleted or replaced, then of k + 1 pieces at least one is still intact.
So exact search for all pieces of all notices at once finds every candidate place,
and only there a bounded-error match decides.  Short phrases allow no errors; they
are one piece.

No text leaves its task.  Defined results for odd input: null and empty texts have
no words and no places; repeated rows get equal results; an empty table gives an
empty result.  Texts of any length are searched as a whole.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.workers import kept


class Notice(NamedTuple):
    """A text to search for, the license it stands for, and how many wrong characters it may have."""

    label: str
    text: str
    errors: int = 0


PHRASES = (
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license"),
)
# Sentences by which the licenses themselves ask to be named, and usual short forms.
NOTICES = (
    Notice("apache", "licensed under the apache license version 2 0", 3),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 6),
    Notice("cc-by", "this work is licensed under a creative commons attribution", 4),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", 6),
    Notice("gpl", "licensed under the gnu general public license", 3),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", 5),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 5),
    Notice("mit", "released under the mit license", 1),
    Notice("mpl", "subject to the terms of the mozilla public license", 3),
)

# Bytes of UTF-8 text: A-Z become small, ASCII characters other than letters and digits become spaces.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
PLACE = pa.struct([("label", pa.string()), ("notice", pa.string()), ("errors", pa.int32()), ("first_word", pa.int64()),
                   ("start", pa.int64()), ("end", pa.int64())])
FOUND = ("id bigint, n_words bigint, places array<struct<label:string,notice:string,errors:int,first_word:bigint,"
         "start:bigint,end:bigint>>")


def pieces(text: str, errors: int) -> list[tuple[int, str]]:
    """The text cut into errors + 1 pieces of nearly equal length, each with its offset."""
    cuts = [i * len(text) // (errors + 1) for i in range(errors + 2)]
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]


class NoticeSearch:
    """Finds notices in normalised text; a notice begins and ends with a whole word."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices = notices
        self.patterns = [regex.compile(f"(?b)(?<= )(?:{regex.escape(n.text, literal_spaces=True)}){{e<={n.errors}}}(?= )")
                         for n in notices]
        self.seeds = ahocorasick.Automaton()
        wanted: dict[str, list[tuple[int, int]]] = {}
        for number, notice in enumerate(notices):
            for offset, piece in pieces(f" {notice.text} ", notice.errors):
                wanted.setdefault(piece, []).append((number, offset))
        for piece, owners in wanted.items():
            self.seeds.add_word(piece, (len(piece), owners))
        self.seeds.make_automaton()

    def windows(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(notice, start, end) of the stretches that hold a seed of the notice; overlapping ones are joined."""
        starts: dict[int, list[int]] = {}
        for last, (length, owners) in self.seeds.iter(text):
            for number, offset in owners:
                starts.setdefault(number, []).append(last + 1 - length - offset)
        for number, begins in starts.items():
            notice = self.notices[number]
            open_from = open_to = None
            for begin in sorted(set(begins)):
                low, high = max(0, begin - notice.errors), begin + len(notice.text) + 2 + notice.errors
                # Neighbours share at most the space between them, so only places that overlap by more are joined.
                if open_to is not None and low < open_to - 1:
                    open_to = high
                    continue
                if open_to is not None:
                    yield number, open_from, open_to
                open_from, open_to = low, high
            yield number, open_from, open_to

    def places(self, text: str) -> list[tuple[int, int, int, int]]:
        """(start, end, notice, errors) of every place in order; the spaces around it are left out."""
        found = set()
        for number, low, high in self.windows(text):
            for match in self.patterns[number].finditer(text, low, high):
                found.add((match.start(), match.end(), number, sum(match.fuzzy_counts)))
        return sorted(found)


def notices_in(text: str | None, search: NoticeSearch) -> tuple[int, list[dict]]:
    """The number of words and all places of one text; start and end count code points of the text as given."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).decode("utf-8", "surrogatepass").split(" ")
    words = [w for w in words if w]
    found = search.places(f" {' '.join(words)} ") if words else []
    if not found:
        return len(words), []
    starts = list(accumulate((len(w) + 1 for w in words), initial=1))
    spans = [m.span() for m in WORD.finditer(text)]
    places = []
    for start, end, number, errors in found:
        first, last = bisect.bisect_right(starts, start) - 1, bisect.bisect_left(starts, end) - 1
        notice = search.notices[number]
        places.append({"label": notice.label, "notice": notice.text, "errors": errors, "first_word": first,
                       "start": spans[first][0], "end": spans[last][1]})
    return len(words), places


def find_notices(docs: DataFrame, notices: Sequence[Notice] = PHRASES + NOTICES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words`` and ``places``.

    A place has the license's label, the notice found, its number of wrong
    characters, its first word (from 0) and its span in code points, end exclusive.
    """
    notices = tuple(notices)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = kept(("notices", notices), lambda: NoticeSearch(notices))
        for batch in batches:
            found = [notices_in(text.as_py(), finder) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([places for _, places in found], pa.list_(PLACE))], names=["id", "n_words", "places"])

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(search, FOUND).withColumnRenamed("id", id_col))

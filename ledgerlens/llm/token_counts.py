"""Exact token counts of every prefix of a text, for byte-level BPE vocabularies.

Questions such as "how many tokens has this text", "where must it be cut to fit
512 tokens" or "how many tokens are left after this heading" all ask for the
token count of a prefix.  This module stores that count for every prefix once, so
none of them needs the tokenizer again.

The counts come from dynamic programming over a word piece: the encoding of a
prefix ends in exactly one token t, and the rest of it is the encoding of the
prefix before t.  So the last token of each prefix is the one token that ends
there and whose boundary with the previous last token survives merging.  A
boundary between two tokens survives if their joined text encodes to just these
two; these answers are remembered.

Stored form: one signed byte per character, the change of the count when that
character is added (a longer prefix can have fewer tokens).  Running sums give
the counts.  Where the text around a cut decides how it is split into pieces
(inside a run of white space, after an apostrophe, inside a special token), the
count of the piece's own prefix is stored; totals of whole texts are always those
of the tokenizer.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.workers import kept

# How byte-level BPE vocabularies split text into pieces before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = regex.compile(r"\s")
# Single spaces without other white space beside them; white-space pieces can reach over all others.
WORD_ENDS = regex.compile(r"(?<=\S) (?=\S)")
LIMIT = 512
REMEMBERED = 700_000
SCHEMA = "id bigint, n_bytes bigint, n_tokens bigint, fit_chars bigint, steps binary"


def byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves, the others follow from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Remembered(dict):
    """Results of a function by argument; starts again when it holds too many."""

    def __init__(self, make: Callable[[str], bytes | None]):
        self.make = make

    def __missing__(self, key: str) -> bytes | None:
        if len(self) > REMEMBERED:
            self.clear()
        value = self[key] = self.make(key)
        return value


class PrefixCounter:
    """Token counts of prefixes under one vocabulary file (the JSON text of a BPE tokenizer)."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        symbols = byte_symbols()
        to_bytes = lambda token: bytes(symbols[c] for c in token)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.rank = {(to_bytes(a), to_bytes(b)): i for i, (a, b) in enumerate(pairs)}
        self.tokens = {a + b for a, b in self.rank} | {bytes([b]) for b in range(256)}
        self.longest = max(map(len, self.tokens))
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.split_special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.pieces = regex.compile(PIECES)
        self.survives: dict[tuple[bytes, bytes], bool] = {}
        self.prefixes: dict[bytes, tuple[int, bytes]] = {b"": (0, b"")}
        # None for words with white space beside the space that cuts them off.
        self.first_words = Remembered(lambda word: None if SPACE.match(word[-1:]) else self.steps(word))
        self.words = Remembered(
            lambda word: None if not word or SPACE.match(word) or SPACE.match(word[-1]) else self.steps(" " + word))

    def merge(self, data: bytes) -> list[bytes]:
        """Plain byte-pair merging: join the pair of lowest rank until none is left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            best = min(zip(parts, parts[1:]), key=lambda p: self.rank.get(p, len(self.rank)))
            if best not in self.rank:
                break
            joined, i = [], 0
            while i < len(parts):
                if tuple(parts[i:i + 2]) == best:
                    joined.append(parts[i] + parts[i + 1])
                    i += 2
                else:
                    joined.append(parts[i])
                    i += 1
            parts = joined
        return parts

    def fits(self, left: bytes, right: bytes) -> bool:
        pair = (left, right)
        if pair not in self.survives:
            if len(self.survives) > REMEMBERED:
                self.survives.clear()
            self.survives[pair] = self.merge(left + right) == [left, right]
        return self.survives[pair]

    def prefix(self, data: bytes) -> tuple[int, bytes]:
        """Token count and last token of a prefix whose own prefixes are known."""
        for start in range(max(0, len(data) - self.longest), len(data)):
            token = data[start:]
            if token in self.tokens:
                count, last = self.prefixes[data[:start]]
                if not start or self.fits(last, token):
                    return count + 1, token
        raise ValueError(f"no token ends {data!r}")

    def piece_counts(self, data: bytes) -> list[int]:
        """Token counts of the prefixes of one piece, from length 0 to all of it.

        Words share beginnings, so prefixes are remembered across pieces.
        """
        if len(self.prefixes) > REMEMBERED:
            self.prefixes = {b"": (0, b"")}
        counts, prefixes = [0], self.prefixes
        for end in range(1, len(data) + 1):
            part = data[:end]
            found = prefixes.get(part)
            if found is None:
                found = prefixes[part] = self.prefix(part)
            counts.append(found[0])
        return counts

    def steps(self, text: str) -> bytes:
        """Changes of the count per character of a text without special tokens."""
        core = text[1:] if text.startswith(" ") else text
        out = []
        for piece in [text] if core.isascii() and core.isalpha() else self.pieces.findall(text):
            data = piece.encode()
            counts = self.piece_counts(data)
            if len(data) > len(piece):  # keep the counts at ends of characters
                counts = [c for i, c in enumerate(counts) if i == len(data) or data[i] & 0xC0 != 0x80]
            out += [(b - a) & 0xFF for a, b in zip(counts, counts[1:])]
        return bytes(out)

    def text_steps(self, text: str) -> bytes:
        """Changes of the count for a whole text, reusing those of words seen before.

        Pieces never reach over a space between two characters that are no white
        space, except that it begins the next one.
        """
        if self.split_special and any(s in text for s in self.special):
            parts = self.split_special.split(text)
            return b"".join(self.special_steps(p) if i % 2 else self.text_steps(p) for i, p in enumerate(parts))
        first, *rest = text.split(" ")
        counted = [self.first_words[first], *map(self.words.__getitem__, rest)]
        if None in counted:
            first, *rest = WORD_ENDS.split(text)
            counted = [self.steps(first),
                       *(self.steps(" " + word) if SPACE.search(word) else self.words[word] for word in rest)]
        return b"".join(counted)

    def special_steps(self, token: str) -> bytes:
        inside = np.frombuffer(self.steps(token), dtype=np.int8)[:-1]
        return np.append(inside, np.int8(1 - inside.sum())).tobytes()


def prefix_counts(steps: bytes) -> np.ndarray:
    """Token counts of all prefixes, by number of characters from 0."""
    return np.concatenate([[0], np.cumsum(np.frombuffer(steps, dtype=np.int8), dtype=np.int64)])


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = LIMIT) -> DataFrame:
    """One row per document: id, n_bytes (UTF-8), n_tokens, fit_chars and ``steps`` (see prefix_counts).

    ``fit_chars`` is the length of the longest prefix of at most ``limit`` tokens.
    Null text counts as empty: 0 bytes, 0 tokens.  Repeated rows are counted each.
    """
    vocabulary = Path(tokenizer_path).read_text(encoding="utf-8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = kept(("prefix counter", vocabulary), lambda: PrefixCounter(vocabulary))
        for batch in batches:
            sizes, totals, fits, steps = [], [], [], []
            for text in batch.column("text").to_pylist():
                stored = counter.text_steps(text or "")
                counts = prefix_counts(stored)
                total = int(counts[-1])
                sizes.append(len((text or "").encode()))
                totals.append(total)
                fits.append(len(stored) if total <= limit else int(np.flatnonzero(counts <= limit)[-1]))
                steps.append(stored)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64()),
                 pa.array(fits, pa.int64()), pa.array(steps, pa.binary())],
                names=["id", "n_bytes", "n_tokens", "fit_chars", "steps"])

    counted = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return counted.mapInArrow(count, SCHEMA).withColumnRenamed("id", id_col)

"""Spelling variants against all pairs of words; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerlens.llm.spelling_variants import spelling_variants, word_counts

COUNTS = "word string, n bigint"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:])


def plain(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("letters", ["ab", "abcdefgé", "aßñz"])
def test_equals_all_pairs(spark, letters):
    rng = random.Random(letters)
    words = {"".join(rng.choice(letters) for _ in range(rng.choice([5, 5, 6, 7, 8, 11]))) for _ in range(150)}
    words |= {w[:i] + w[i + 1:] for w in list(words) for i in [rng.randrange(len(w))] if len(w) > 5}
    counts = {w: rng.choice([3, 3, 4, 6, 12, 40, 100]) for w in words}
    got = spelling_variants(spark.createDataFrame(list(counts.items()), COUNTS)).collect()
    assert {tuple(r) for r in got} == plain(counts) and len(got) == len(counts)


def test_long_chain_and_one_common_beginning(spark):
    chain = {"begin" + "x" * i: 3 * 2**i for i in range(12)}
    crowd = {f"begin{a}{b}{c}": 3 for a in "stuvw" for b in "stuvw" for c in "stuvw"}
    got = spelling_variants(spark.createDataFrame(list((chain | crowd).items()), COUNTS)).collect()
    assert {tuple(r) for r in got} == plain(chain | crowd)
    assert next(r.root for r in got if r.word == "begin") == "begin" + "x" * 11


def test_counts_whole_texts_of_odd_documents(spark, documents):
    texts = [None, "", "Straße STRASSE, straße! abcd élan' Élan élancé", "again " * 50_000, "again", "again"]
    expected = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").encode().lower().decode()) if len(w) >= 5)
    got = word_counts(documents([(1, t, None) for t in texts]), least_count=1).collect()
    assert dict(map(tuple, got)) == dict(expected)


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], COUNTS)).collect() == []

"""License notices against plain search; all texts are made up for the tests."""

from __future__ import annotations

import random
import re

from ledgerlens.llm.license_notices import NOTICES, PHRASES, Notice, find_notices
from ledgerlens.llm.queries import license_labels

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SHOWN = "permission is hereby granted free of charge to any person obtaining a copy"


def plain(text, phrases):
    words = WORD.findall((text or "").encode().lower().decode())
    return len(words), sorted((i, p.text) for p in phrases for i in range(len(words))
                              if words[i:i + len(p.text.split())] == p.text.split())


def odd_texts():
    rng = random.Random(3)
    parts = "GNU general public license Apache cc BY mit nc é 中文 İ x 2".split()
    made = ["".join(rng.choice(parts) + rng.choice([" ", "-", ", ", "\n", " "]) for _ in range(rng.randint(0, 60)))
            for _ in range(300)]
    return [None, "", " \n", "cc by cc by cc by", "mit license " * 20_000, *made]


def test_exact_phrases_equal_plain_search(spark, documents):
    texts = odd_texts()
    got = {r.doc_id: r for r in find_notices(documents([(i, t, "a") for i, t in enumerate(texts)])).collect()}
    known = {p.text for p in PHRASES}
    for i, text in enumerate(texts):
        places = sorted((p.first_word, p.notice) for p in got[i].places if p.notice in known)
        assert (got[i].n_words, places) == plain(text, PHRASES)
        for place in got[i].places:
            assert place.errors or " ".join(WORD.findall(text[place.start:place.end].lower())) == place.notice


def test_every_notice_is_found_with_its_allowed_errors(spark, documents):
    rng, rows, expected = random.Random(5), [], {}
    for number, notice in enumerate(NOTICES * 20):
        damaged = list(notice.text)
        for at in rng.sample(range(1, len(damaged) - 1), notice.errors):
            if damaged[at] != " ":
                damaged[at] = rng.choice(["", "q", damaged[at] + "q"])
        text = f"Über {''.join(damaged).upper()}! End"
        rows.append((number, text, "a"))
        expected[number] = notice.label
    got = find_notices(documents(rows)).collect()
    assert all(expected[r.doc_id] in {p.label for p in r.places} for r in got)


def test_one_error_too_many_is_no_place(spark, documents):
    notice = Notice("mit", SHOWN, 2)
    texts = [SHOWN.replace("hereby", "herby").replace("charge", "charg"),
             SHOWN.replace("hereby", "herby").replace("charge", "charg").replace("person", "persn"), "pre" + SHOWN]
    got = {r.doc_id: r.places for r in find_notices(documents([(i, t, "a") for i, t in enumerate(texts)]), [notice]).collect()}
    assert [p.errors for p in got[0]] == [2] and got[1] == [] and got[2] == []


def test_query_over_a_folder(spark, documents, tmp_path):
    rows = [(1, "Released under the MIT Licence. See Apache-License, apache license", "a"), (2, None, None), (2, None, None)]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(license_labels(spark, str(tmp_path)).collect())
    assert got[0][:7] == (1, 10, 2, 6, 8, "apache", "apache,mit") and got[0].score == 1
    assert [tuple(r) for r in got[1:]] == [(2, 0, 0, None, None, "", "", 0.0, "")] * 2


def test_empty_table(spark, documents):
    assert find_notices(documents([(1, "x", "a")]).limit(0)).count() == 0

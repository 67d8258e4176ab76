"""Corpus operators against plain Python on small, odd inputs (all texts are made up for the tests)."""

from __future__ import annotations

import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import (length_buckets, ngram_join, quality_rules, revisits, secret_scans, source_mix, token_counts,
                            token_files, url_filters, vector_search)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
rng = random.Random(7)
VOCABULARY = ["the", "The", "ing", "ñandú", "ción", "été", "12", "a", "don't", "***", "<|endoftext|>", "中文", "x," * 3]


def text_of(n: int) -> str:
    return "".join(rng.choice(VOCABULARY) + rng.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(n))


ODD = [(1, None, "a"), (2, "", "a"), (3, "   \n", None), (None, "one two", "b"), (5, text_of(3000), "b"), (6, "x", "c"),
       (6, "x", "c"), (7, "a b a b a b a b", "c"), *[(10 + i, text_of(rng.randint(1, 90)), rng.choice("abc")) for i in range(30)]]


def test_quality_measures_match_plain_counts(documents):
    got = quality_rules.score_quality(documents(ODD)).collect()
    expected = Counter()
    for doc_id, text, _ in ODD:
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expected[(doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                  len(lines) - len(set(lines)), len(inside))] += 1
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
                   for r in got) == expected
    assert not any(r.kept for r in got if r.base_failed)


def components(rows, length, percent):
    sets = []
    for _, text, _ in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set())
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        shared = len(sets[a] & sets[b])
        if sets[a] and 100 * shared >= percent * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    return Counter((rows[i][0], len(sets[i]), min(rows[j][0] for j in range(len(rows)) if group[j] == group[i]))
                   for i in range(len(rows)))


@pytest.mark.parametrize(("length", "percent", "tile"), [(4, 85, 1500), (5, 80, 1500), (5, 80, 7)])
def test_linked_documents_match_all_pairs(documents, monkeypatch, length, percent, tile):
    monkeypatch.setattr(ngram_join, "TILE", tile)  # small tiles make large neighbourhoods of these rows
    base = [f"w{rng.randint(0, 400)}" for _ in range(120)]
    rows = [(r[0], r[1], r[2]) for r in ODD if r[0] is not None]
    for i in range(60):  # near copies with one to six changed words
        words = list(base)
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = f"v{rng.randint(0, 9)}"
        rows.append((100 + i, " ".join(words), "d"))
    got = ngram_join.similar_documents(documents(rows), length, percent).collect()
    expected = components(rows, length, percent)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected


def test_token_counts_and_files_match_the_tokenizers(documents, tokenizer):
    counting = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for r in token_counts.count_tokens(documents(ODD), tokenizer("byte_bpe_50k.json"), limit=20).collect():
        texts = {t or "" for i, t, _ in ODD if i == r.doc_id}
        assert (r.n_bytes, r.n_tokens) in {(len(t.encode()), len(counting.encode(t).ids)) for t in texts}
    storing = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rows = [r for r in ODD if r[0] not in (None, 6)]
    stored = token_files.write_token_file(documents(rows), tokenizer("word_bpe_49k.json"), 2)
    start, expected = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*storing.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_documents(stored).collect())) == expected


def test_white_space_runs_of_several_kinds_count_as_the_tokenizer_does(documents, tokenizer):
    counting = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    texts = ["Home \xa0 \xa0 About \xa0 \xa0 Contact", " \xa0 a", "a \xa0 ", "a\n b \t c  d", "a \x1c b \u2003 's"]
    texts += ["".join(rng.choice(["a", "Home", "'s", "1", " ", " ", "\xa0", "\n", "\u2003", "<|endoftext|>"]) for _ in range(40))
              for _ in range(200)]
    counted = token_counts.count_tokens(documents([(i, t, "a") for i, t in enumerate(texts)]), tokenizer("byte_bpe_50k.json"))
    assert {r.doc_id: r.n_tokens for r in counted.collect()} == {i: len(counting.encode(t).ids) for i, t in enumerate(texts)}


def test_mix_reaches_targets_without_a_third_copy(documents):
    rows = source_mix.mix_sources(documents(ODD), block_words=50).collect()
    assert len(rows) == len(ODD) and all(r.taken <= 2 * r.size for r in rows)
    by_source = {r.source: (r.target, sum(x.taken for x in rows if x.source == r.source)) for r in rows}
    assert all(abs(target - taken) <= 1 for target, taken in by_source.values())


def test_small_sources_reach_their_targets_beside_a_huge_one(documents):
    rows = [(i, "w " * 1000, "m") for i in range(60)] + [(100 + i, "w " * 5, f"{'az'[i % 2]}{i}") for i in range(30)]
    mixed = source_mix.mix_sources(documents(rows), block_words=10).collect()
    taken = Counter()
    for r in mixed:
        taken[r.source, r.target] += r.taken
    assert len(taken) == 31 and all(abs(target - words) <= 1 for (_, target), words in taken.items())


def test_secret_positions_match_plain_matching(documents):
    rows = [(1, 'token = "abcdef12" 😀 TOKEN: abc, secret: token=abcdefgh', "a"), (2, None, "a"), (3, "", "b"),
            (4, "AKIA" + "A1" * 10 + " " + "0f" * 12 + " password=" + "ab" * 14, "b")]
    found = secret_scans.with_spans(documents(rows), secret_scans.find_secrets(documents(rows)))
    got = {r.id: r.spans for r in found.select(F.col("row.doc_id").alias("id"), secret_scans.listed(F.col("spans")).alias("spans")).collect()}
    assert got == {1: "assign:0:17,assign:33:55", 2: "", 3: "",
                   4: "access:0:24,hex:25:49,assign:50:87,hex:59:87"}
    clean = {r.doc_id: r.text for r in secret_scans.redact_secrets(documents(rows)).collect()}
    assert clean[4] == "[secret] [secret] [secret]" and clean[2] is None and clean[3] == ""


def test_base_spans_equal_plain_matching(documents):
    kinds = {"assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
             "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    long_enough = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    pieces = ["token", "Secret", "api_key", "=", ": ", '"', " ", "ab12", "AKIA", "Z9" * 8, "0a" * 6, "é", "😀", "\n", "word", "."]
    draw = random.Random(8)
    rows = [(i, "".join(draw.choices(pieces, k=draw.randint(0, 60))), "a") for i in range(400)]
    found = secret_scans.with_spans(documents(rows), secret_scans.find_secrets(documents(rows)))
    for r in found.select("row.*", "spans").collect():
        spans = sorted((m.start(), n, m.end()) for n, (kind, pattern) in enumerate(kinds.items())
                       for m in re.finditer(pattern, r.text) if long_enough[kind](m))
        assert [(x.start, x.kind, x.end) for x in r.spans if x.kind < 3] == spans


def test_prose_stays_and_common_examples_are_not_live(documents):
    # All passwords and keys are made up for the test.
    rows = [(1, "Password: required. The secret: patience. Token = Ethereum", "a"), (2, "password: hunter2x. token=xK9fQzPw", "a")]
    rows += [(10 + i, f"copy {i} of aB3dE5fG7hI9jK1lM3nO5pQ7", "a") for i in range(300)]
    clean = {r.doc_id: r.text for r in secret_scans.redact_secrets(documents(rows)).collect()}
    assert clean == {i: t for i, t, _ in rows} | {2: "[secret] [secret]"}


def test_slugs_and_file_names_are_no_secrets(documents):
    names = ["How-to-Visit-Paris-in-3-Days", "IMG_20150312_WA0004-Screenshot1", "HP-LaserJet-Pro-M404dn-W1A53A-Printer",
             "getElementByIdAndClassName2", "S01E05-720p-HDTV-x264-DIMENSION"]
    rows = [(i, f"see {name} here", "a") for i, name in enumerate(names)]
    rows.append((9, "see aB3dE5fG7hI9jK1lM3nO5pQ7 here", "a"))  # made up for the test
    clean = {r.doc_id: r.text for r in secret_scans.redact_secrets(documents(rows)).collect()}
    assert clean == {i: text for i, text, _ in rows[:-1]} | {9: "see [secret] here"}


def test_base64_keys_are_replaced_as_a_whole(documents):
    # All keys are made up for the test.
    draw = random.Random(3)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    rows = [(i, f"key {''.join(draw.choices(alphabet, k=40))} end", "a") for i in range(300)]
    rows += [(300, "aws_secret_access_key = wJalrXUtnFEMI/K7MDENG/bPxRfiCYzQ3hT8LmNp", "a"),
             (301, "https://example.com/services/T00/aB3dE5fG7hI9jK1lM3nO5pQ8", "a"),
             (302, "https://example.com/en/v2/Some-Guide-For-All/How-To-Get-There/And-Come-Back/aB3dE5fG7hI9jK1lM3nO5pQ9", "a"),
             (303, "https://example.com/2015/03/How-To-Make-Bread/Part1/At-Home", "a")]
    clean = {r.doc_id: r.text for r in secret_scans.redact_secrets(documents(rows)).collect()}
    assert sum(clean[i] == "key [secret] end" for i in range(300)) >= 297
    assert [clean[i] for i in range(300, 304)] == [
        "aws_secret_access_key = [secret]", "https://example.com/services/[secret]",
        "https://example.com/en/v2/Some-Guide-For-All/How-To-Get-There/And-Come-Back/[secret]", rows[303][1]]


def test_best_boundaries_beat_every_other_choice():
    for _ in range(30):
        lengths, buckets = rng.sample(range(1, 40), 8), rng.randint(1, 5)
        counts = [rng.randint(1, 9) for _ in lengths]
        padding = lambda ends: sum(c * (min(e for e in ends if e >= n) - n) for n, c in zip(lengths, counts))
        others = itertools.combinations(set(lengths) - {max(lengths)}, buckets - 1)
        assert padding(length_buckets.best_boundaries(lengths, counts, buckets)) == min(
            padding((*o, max(lengths))) for o in others)


def test_top_k_matches_all_scores(spark):
    rows = [(i, [rng.uniform(-1, 1) for _ in range(8)]) for i in range(300)] + [(300, None), (301, [float("nan")] * 8)]
    table = spark.createDataFrame(rows + [(302, rows[0][1])], "vec_id bigint, embedding array<float>")
    whole = {r.vec_id: np.floor(256 * np.array(r.embedding, dtype=float)) for r in table.collect()
             if r.vec_id not in (300, 301)}
    got = vector_search.top_k(table, table.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    expected = [(q, n + 1, i, -s) for q in range(0, 300, 50) for n, (s, i) in enumerate(
        sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5])]
    assert [tuple(r) for r in got] == expected


def test_top_k_sends_no_matrices_through_the_driver(spark):
    table = spark.range(100).selectExpr("id AS vec_id", "array(float(id), 1f) AS embedding")
    plan = vector_search.top_k(table, table)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block")], "host string, path string, verdict string")
    urls = ["http://B.A.org/xy?q", "http://ba.org/x", "http://org", None, "a.org/x", "http://a.org/x#y"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_urls(pages, rules).collect()}
    assert got == {0: ("b.a.org", "/xy", "a.org/x", "block"), 1: ("ba.org", "/x", "org/", "allow"),
                   2: ("org", "", None, "allow"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
                   5: ("a.org", "/x", "a.org/x", "block")}


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [(1, "http://a.org", 1, 200, {"ETag": "x", "Date": "1"}, "old"), (2, "HTTP://A.org:80/#t", 3, 200, {"ETag": "y"}, "new"),
            (3, "http://a.org/", 2, 304, {"etag": 'W/x', "Date": "2"}, None), (4, "http://a.org/", 4, 304, {"etag": "x"}, None),
            (5, "http://b.org/", 4, 304, None, None), (6, None, 4, 304, None, None)]
    records = spark.createDataFrame(rows, "record_id bigint, url string, at bigint, status int, headers map<string,string>, content string")
    found = revisits.resolve_revisits(records.withColumn("fetched_at", F.timestamp_seconds("at"))).collect()
    assert {r.record_id: (r.source_id, r.outcome, r.content) for r in found} == {
        3: (1, "resolved", "old"), 4: (2, "changed", None), 5: (None, "missing", None), 6: (None, "missing", None)}
    assert next(r.headers["date"] for r in found if r.record_id == 3) == "2"


def test_revisits_equal_a_search_of_all_records(spark):
    draw, rows = random.Random(5), []
    for i in range(300):
        status = draw.choice([200, 200, 203, 206, 204, 404, 304, 304, 304, None])
        rows.append((i, draw.choice(["http://a.org", "http://a.org/x", None]), draw.choice([None, *range(40)]), status,
                     draw.choice([{"ETag": "x"}, {"ETag": "y"}, {}, None]), None if status == 304 else draw.choice(["page", "", None])))
    records = spark.createDataFrame(rows + rows[:150], "record_id bigint, url string, at bigint, status int, "
                                    "headers map<string,string>, content string")
    found = revisits.resolve_revisits(records.withColumn("fetched_at", F.expr("timestamp_seconds(at)"))).collect()
    expected = {}
    for i, url, at, status, *_ in rows:
        if status == 304:
            full = [(r[2], r[0]) for r in rows if url and at is not None and r[1] == url and r[2] is not None and r[2] < at
                    and r[3] in (200, 203) and r[5] is not None]
            expected[i] = max(full)[1] if full else None
    assert {r.record_id: r.source_id for r in found} == expected and len(found) == len(expected)


def test_empty_tables_give_empty_results(documents, tokenizer):
    empty = documents([])
    for result in (quality_rules.score_quality(empty), quality_rules.keep_good(empty), ngram_join.keep_first(empty),
                   secret_scans.redact_secrets(empty), source_mix.mixed_documents(empty), length_buckets.pack(empty),
                   token_files.read_documents(token_files.write_token_file(empty, tokenizer("word_bpe_49k.json"), 2))):
        assert result.count() == 0

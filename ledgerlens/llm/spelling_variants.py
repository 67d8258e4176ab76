"""Spelling variants of frequent words, found through asymmetric chunks.

Two words are near when one inserted, deleted or replaced letter turns one into the
other.  The shorter word (or either of two equally long ones) contributes its two
halves as disjoint chunks, the other word its grams at the places where those chunks
can stand.  One edit spares a chunk, which the other word then holds at the same
place or one further on.  Of the half that the edit hits, it spares a half again; that
part belongs to the key too, so even a very frequent beginning or ending never brings
all its words together.  Each meeting is verified by the edit distance.

A word's form is its most frequent near word, if that is clearly more frequent;
following forms from word to word leads to the root.

Defined results for odd input: null and empty texts have no words; very long texts
are read as a whole; repeated rows count each; equally frequent near words count in
code-point order; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.sinks.tables import workspace_dir

LEAST_LENGTH = 5
LEAST_COUNT = 3
CLEARLY_MORE = 2
WORDS_AT_ONCE = 500_000


def word_counts(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """word, n: runs of Latin letters, A-Z in lower case, of some length and frequency."""
    word = re.compile(f"[a-zÀ-ÿ]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in pc.ascii_lower(batch.column(0)):
                counts.update(word.findall(text.as_py() or ""))
                if len(counts) > WORDS_AT_ONCE:
                    yield as_batch(counts)
                    counts.clear()
        yield as_batch(counts)

    as_batch = lambda counts: pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
    return (docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count))


def _keys(word: Column, length: Column) -> Column:
    """Per quarter of a word of ``length`` letters, a hash of all its other letters and of their places.

    ``word`` may be one letter longer than ``length``; then what follows the quarter
    stands one place further on.
    """
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    before = lambda i: F.substring(word, F.lit(1), cuts[i].cast("int"))
    after = lambda i: F.right(word, (length - cuts[i + 1]).cast("int"))
    return F.array(*[F.xxhash64(length, F.lit(i), before(i), after(i)) for i in range(4)])


def near_words(counts: DataFrame) -> DataFrame:
    """word, near, near_n: every ordered pair of words that one edit apart, with the count of the second."""
    length = F.length("word")
    chunks = counts.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(_keys(F.col("word"), length)).alias("key"))
    grams = counts.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(
        F.concat(_keys(F.col("word"), length), _keys(F.col("word"), length - 1))).alias("key"))
    once = (F.length("a") < F.length("b")) | ((F.length("a") == F.length("b")) & (F.col("a") < F.col("b")))
    pairs = (chunks.join(grams, "key").filter(once & (F.levenshtein("a", "b", 1) == 1))
             .select("a", "a_n", "b", "b_n").distinct())
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.explode(both).alias("x")).select("x.*")


def follow_forms(forms: DataFrame) -> DataFrame:
    """word, root: where the chain of forms that starts at each word ends.

    Every step doubles the part of the chain that is behind, and counts at least
    double along a chain, so a handful of steps is enough.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        step = roots.join(further, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")).checkpoint()
        roots = step.drop("moved")
        if step.filter("moved").isEmpty():
            return roots


def spelling_variants(counts: DataFrame) -> DataFrame:
    """word, form, root, n, n_near, form_n for every word of ``counts`` (word, n; no word twice)."""
    workspace_dir(counts.sparkSession)
    counts = counts.select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    clear = -F.col("best.less") >= CLEARLY_MORE * F.col("n")
    told = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(clear, F.col("best.near")).alias("form"),
        F.when(clear, -F.col("best.less")).alias("form_n")).checkpoint()
    return told.join(follow_forms(told.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

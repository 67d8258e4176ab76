"""Packing sequences into batches with little padding, through optimal length buckets.

Sequences of one batch are padded to a common length.  The global histogram of
lengths has at most ``max_length`` entries, since longer documents are cut into
parts of that length; dynamic programming over it finds the bucket boundaries
that minimise the padding of the whole corpus.  Inside a bucket, sequences in a
shuffled order form batches that fill a token budget.

Defined results for odd input: a document without words has one part of length
0 that is in no bucket or batch; an empty table gives an empty result; repeated
rows are packed separately.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import words_of
from ledgerlens.operators.ranking import rank_within_groups

MAX_LENGTH = 2048
BUCKETS = 12
BUDGET = 16_384


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """Ascending bucket lengths, the last being the largest length, that minimise padding.

    ``least[j]`` is the smallest padding of the j shortest distinct lengths; each
    further bucket ends at some length and pads everything after the previous end.
    """
    order = np.argsort(lengths)
    size = np.asarray(lengths, dtype=np.int64)[order]
    number = np.concatenate([[0], np.cumsum(np.asarray(counts, dtype=np.int64)[order])])
    tokens = np.concatenate([[0], np.cumsum(np.asarray(counts, dtype=np.int64)[order] * size)])
    n = len(size)
    if n <= buckets:
        return [int(x) for x in size]
    padding = lambda starts, j: size[j - 1] * (number[j] - number[starts]) - (tokens[j] - tokens[starts])
    least = np.array([0, *[padding(0, j) for j in range(1, n + 1)]], dtype=np.float64)
    cuts = []
    for k in range(2, buckets + 1):
        now, cut = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
        for j in range(k, n + 1):
            starts = np.arange(k - 1, j)
            cost = least[starts] + padding(starts, j)
            cut[j] = starts[np.argmin(cost)]
            now[j] = cost.min()
        cuts.append(cut)
        least = now
    ends, j = [n], n
    for cut in reversed(cuts):
        j = int(cut[j])
        ends.append(j)
    return sorted(int(size[e - 1]) for e in ends)


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_length: int = MAX_LENGTH,
         buckets: int = BUCKETS, budget: int = BUDGET) -> DataFrame:
    """One row per part of a document: id, part (from 0), n_tokens, bucket (padded length), batch.

    Tokens are words here.  ``batch`` numbers the batches of a bucket from 0; each
    holds budget // bucket sequences, the last one possibly fewer.
    """
    parts = (docs.select(F.col(id_col).alias("id"), F.size(words_of(F.col(text_col))).alias("words"),
                         F.xxhash64(F.col(id_col), F.col(text_col)).alias("shuffled"))
             .withColumn("part", F.explode(F.sequence(
                 F.lit(0), F.greatest(F.ceil(F.col("words") / max_length).cast("int") - 1, F.lit(0)))))
             .withColumn("n_tokens", F.least(F.lit(max_length), F.col("words") - F.col("part") * max_length)))
    histogram = parts.filter("n_tokens > 0").groupBy("n_tokens").count().collect()
    ends = best_boundaries([r["n_tokens"] for r in histogram], [r["count"] for r in histogram],
                           buckets) if histogram else []
    bounds = F.array(*[F.lit(e) for e in ends]).cast("array<int>")
    bucketed = parts.withColumn("bucket", F.when(F.col("n_tokens") > 0, F.array_min(
        F.filter(bounds, lambda b: b >= F.col("n_tokens")))))
    ranked = rank_within_groups(bucketed, ["bucket"], [F.col("shuffled"), F.col("id"), F.col("part")], "nth")
    return ranked.select(
        F.col("id").alias(id_col), "part", "n_tokens", "bucket",
        F.when(F.col("bucket").isNotNull(), F.floor(
            (F.col("nth") - 1) / F.floor(F.greatest(F.lit(budget), F.col("bucket")) / F.col("bucket")))).alias("batch"))

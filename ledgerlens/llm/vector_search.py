"""Exact top-k search by inner product, skipping blocks whose best possible score is too low.

Vectors of whole numbers lie in blocks of consecutive ids.  A block keeps the
largest and smallest value of every component ("term"), which bound the score of
a query with any of its vectors.  Each query visits the blocks in falling order of
that bound and scores them through their matrices, until the bound falls below
its k-th best score so far; the vectors not visited cannot enter the result.

Queries come in batches and blocks in shards, both of fixed size, as matrices of the
smallest whole numbers that hold them.  Every batch meets every shard in an equi-join
on the shard's key; each meeting returns k rows per query, and a window keeps the k
best of all.  The join is a merge join: a matrix is far larger than the planner expects
of a binary column, so it would send all copies of the batches through the driver.

Defined results for odd input: vectors that are null, empty or hold a null, NaN
or infinite component take no part, nor do rows without an id; a vector shorter
than another counts as zero in the missing components; rows that share an id are
candidates each, but never for a query of that id; with fewer than k candidates
all are returned.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.sinks.tables import workspace_dir

SCALE = 256
BLOCK = 128
SHARD = 16384
BATCH = 4096
NOTHING = np.iinfo(np.int64).min
EXACT_FLOAT = 2.0**53
GROUP = "ids binary, size int, type string, vectors binary"


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """id and components floor(scale * x) of every usable vector."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double"))
                      & (F.abs(x.cast("double")) < float("inf")))
    usable = F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite
    return table.filter(usable).select(F.col(id_col).cast("bigint").alias("id"), F.transform(
        vector_col, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))).alias("vector"))


def as_groups(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors in order of id, ``rows`` at a time, as one matrix per row."""

    def matrix(part: pa.Table) -> pa.RecordBatch:
        lists = part.column("vector").to_pylist()
        width = max(map(len, lists))
        filled = np.array([v + [0] * (width - len(v)) for v in lists], dtype=np.int64)
        kind = next(np.dtype(t) for t in (np.int16, np.int32, np.int64)
                    if np.iinfo(t).min <= filled.min() and filled.max() <= np.iinfo(t).max)
        return pa.RecordBatch.from_pydict({
            "ids": [part.column("id").to_numpy().tobytes()], "size": pa.array([width], pa.int32()),
            "type": [kind.str], "vectors": [filled.astype(kind).tobytes()]})

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            while held.num_rows >= rows:
                yield matrix(held.slice(0, rows))
                held = held.slice(rows)
        if held is not None and held.num_rows:
            yield matrix(held)

    # Without a fixed number of partitions, small ones are merged and groups are full.
    return vectors.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(group, GROUP)


def best_of_shard(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's k best vectors; free places hold NOTHING."""
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, vectors))
    if float(np.abs(queries).max()) * float(np.abs(vectors).max()) * width < EXACT_FLOAT:
        queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)  # exact, and much faster
    starts = np.arange(0, len(vectors), BLOCK)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), NOTHING, dtype=np.int64)
    found = np.full((len(queries), k), np.iinfo(np.int64).max, dtype=np.int64)
    for turn in range(len(starts)):
        block = order[:, turn]
        # An equal bound may still hold a smaller id.
        going = np.flatnonzero(bounds[np.arange(len(queries)), block] >= scores[:, -1])
        for b in np.unique(block[going]):
            rows = going[block[going] == b]
            part = slice(starts[b], starts[b] + BLOCK)
            new = (queries[rows] @ vectors[part].T).astype(np.int64)
            new[query_ids[rows, None] == ids[None, part]] = NOTHING
            both = np.hstack([scores[rows], new])
            names = np.hstack([found[rows], np.broadcast_to(ids[part], new.shape)])
            names[both == NOTHING] = np.iinfo(np.int64).max
            best = np.lexsort((names, ~both), axis=1)[:, :k]  # ~x falls as x rises, without overflow
            scores[rows], found[rows] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
    return scores, found


def top_k(table: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), id and score of the k best vectors of ``table`` for every row of ``queries``.

    Ties go to the smaller id.
    """
    workspace_dir(table.sparkSession)
    shards = as_groups(whole_vectors(table, id_col, vector_col), SHARD)
    shards = shards.withColumn("shard", F.monotonically_increasing_id()).checkpoint()
    batches = as_groups(whole_vectors(queries, id_col, vector_col).distinct(), BATCH)
    asked = (batches.select(*[F.col(c).alias(f"query_{c}") for c in batches.columns])
             .crossJoin(F.broadcast(shards.select("shard"))))  # one number per SHARD vectors

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                matrix = lambda of: np.frombuffer(row[f"{of}vectors"], dtype=row[f"{of}type"]).reshape(
                    -1, row[f"{of}size"]).astype(np.int64)
                query_ids, asked_for = np.frombuffer(row["query_ids"], dtype=np.int64), matrix("query_")
                scores, found = best_of_shard(asked_for, query_ids, matrix(""), np.frombuffer(row["ids"], dtype=np.int64), k)
                full = scores != NOTHING
                which = np.nonzero(full)[0]
                same = np.array([zlib.crc32(q.tobytes()) for q in asked_for], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[which]), pa.array(same[which]), pa.array(found[full]), pa.array(scores[full])],
                    names=["query_id", "query", "id", "score"])

    met = asked.join(shards.hint("merge"), "shard").drop("shard")
    best = Window.partitionBy("query_id", "query").orderBy(F.col("score").desc(), "id")
    return (met.mapInArrow(score, "query_id bigint, query bigint, id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))

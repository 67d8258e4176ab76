"""Token ids as compact binary blocks: byte planes, compressed one by one.

Texts are encoded, every document gets an end id, and the ids are stored in
ascending document order.  Ids are cut into blocks of fixed size; a block is
transposed so that all lowest bytes lie together, then all second bytes, and so
on.  The planes of high bytes hold few different values and shrink to almost
nothing.  Each plane is compressed with zstandard, and an index of plane sizes
lets a reader open any block without the ones before it.

Layout: a Parquet table whose rows are segments.  A segment holds whole
documents, about SEGMENT_IDS ids, and is readable by itself:

    shard, first      the ordered range it belongs to, and ids of that range before it
    doc_ids, lengths  its documents in order, and their numbers of ids
    planes            sizes in bytes of the compressed planes, four per block
    payload           the compressed planes, one after another

Spark's own writer commits segments, so a lost executor leaves no half-written
ones.  Defined results for odd input: null text is empty and has just the end id;
a null document id comes first; rows with equal ids are ordered by text; an
empty table gives an empty file.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from ledgerlens.llm.token_counts import byte_symbols
from ledgerlens.llm.workers import kept
from ledgerlens.sinks.tables import TableStore

BLOCK_IDS = 65_536
SEGMENT_IDS = 2_000_000
DOCS_AT_ONCE = 2_000
REMEMBERED = 1_200_000
ID = np.dtype("<u4")
SEGMENT = pa.schema([
    ("shard", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.int32())), ("payload", pa.binary())])
SEGMENT_SQL = ("shard int, first bigint, doc_ids array<bigint>, lengths array<bigint>, "
               "planes array<int>, payload binary")


def to_planes(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Compressed byte planes of all blocks, and their sizes."""
    press = zstandard.ZstdCompressor(level=3)
    planes = [press.compress(np.ascontiguousarray(plane).tobytes())
              for at in range(0, len(ids), BLOCK_IDS)
              for plane in ids[at:at + BLOCK_IDS].view(np.uint8).reshape(-1, ID.itemsize).T]
    return [len(p) for p in planes], b"".join(planes)


def from_planes(sizes: list[int], payload: bytes, blocks: slice = slice(None)) -> np.ndarray:
    """The ids of the given blocks (of all, without ``blocks``)."""
    unpress = zstandard.ZstdDecompressor()
    ends = np.cumsum(sizes, dtype=np.int64).reshape(-1, ID.itemsize)
    starts = (ends.ravel() - np.asarray(sizes, dtype=np.int64)).reshape(ends.shape)
    out = [np.frombuffer(b"".join(unpress.decompress(payload[a:b]) for a, b in zip(s, e)), dtype=np.uint8)
           .reshape(ID.itemsize, -1).T.reshape(-1).view(ID) for s, e in zip(starts[blocks], ends[blocks])]
    return np.concatenate(out) if out else np.empty(0, dtype=ID)


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words seen before.

    Exact for tokenizers that lower-case, drop white space and never merge across
    it.  Plain words of Latin letters with closing marks go straight to the
    vocabulary's merging step; any other word takes the whole tokenizer.
    """

    PLAIN = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!,.:;?]*)")

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.symbol = {b: c for c, b in byte_symbols().items()}
        self.known: dict[bytes, bytes] = {}
        self.known_parts: dict[str, bytes] = {"": b""}

    def part(self, part: str) -> bytes:
        ids = self.known_parts.get(part)
        if ids is None:
            written = part if part.isascii() else "".join([self.symbol[b] for b in part.encode()])
            ids = self.known_parts[part] = b"".join(
                [t.id.to_bytes(ID.itemsize, "little") for t in self.tokenizer.model.tokenize(written)])
        return ids

    def word(self, word: str) -> bytes:
        plain = self.PLAIN.fullmatch(word)
        if plain:
            return self.part(plain[1].lower()) + self.part(plain[2])
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype=ID).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the number of ids of each text.

        Every different word is looked up once per call; the ids are then gathered
        by word number.
        """
        if len(self.known) + len(self.known_parts) > REMEMBERED:
            self.known, self.known_parts = {}, {"": b""}
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        found = []
        for word in words.dictionary.to_pylist():
            ids = self.known.get(word)
            if ids is None:
                ids = self.known[word] = self.word(word)
            found.append(ids)
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // ID.itemsize
        starts = np.cumsum(lengths) - lengths
        number = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[number])])
        ids = np.frombuffer(b"".join(found), dtype=ID)[
            np.arange(ends[-1]) + np.repeat(starts[number] - ends[:-1], lengths[number])]
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])])


def write_token_file(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                     text_col: str = "text", name: str = "token_file") -> DataFrame:
    """Writes the segments as a new version of table ``name`` and returns them as read back."""
    vocabulary = Path(tokenizer_path).read_text(encoding="utf-8")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(("word encoder", vocabulary), lambda: WordEncoder(vocabulary))
        shard = TaskContext.get().partitionId()
        first, doc_ids, lengths, ids = 0, [], [], []

        def segment() -> pa.RecordBatch:
            sizes, payload = to_planes(np.concatenate(ids))
            row = [shard, first, doc_ids, lengths, sizes, payload]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, SEGMENT)], schema=SEGMENT)

        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                encoded, counts = encoder.encode(part.column("text"))
                ids.append(np.insert(encoded, np.cumsum(counts), end_id).astype(ID, copy=False))
                doc_ids += part.column("id").to_pylist()
                lengths += (counts + 1).tolist()
                if sum(map(len, ids)) >= SEGMENT_IDS:
                    yield segment()
                    first, doc_ids, lengths, ids = first + sum(lengths), [], [], []
        if doc_ids:
            yield segment()

    order = [F.col("id"), F.xxhash64("text")]
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange(shards, *order).sortWithinPartitions(*order))
    return TableStore.default(docs.sparkSession, "llm").write(name, ordered.mapInArrow(segments, SEGMENT_SQL))


def read_documents(segments: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per stored document: id, start (ids before it), n_tokens and ids_crc32."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = memoryview(from_planes(row["planes"], row["payload"]).tobytes())
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                starts = ends - np.asarray(row["lengths"], dtype=np.int64)
                checks = [zlib.crc32(data[a * ID.itemsize:b * ID.itemsize]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(starts + row["first"]), pa.array(row["lengths"], pa.int64()), pa.array(checks, pa.int64())],
                    names=["shard", "id", "at", "n_tokens", "ids_crc32"])

    # One row per shard: as many as the writing job had tasks.
    sizes = segments.groupBy("shard").agg(F.sum(F.aggregate(
        "lengths", F.lit(0).cast("bigint"), lambda total, n: total + n)).alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    rows = segments.mapInArrow(documents, "shard int, id bigint, at bigint, n_tokens bigint, ids_crc32 bigint")
    return rows.join(offsets, "shard").select(
        F.col("id").alias(id_col), (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")

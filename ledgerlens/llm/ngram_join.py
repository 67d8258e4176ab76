"""Documents linked by the Jaccard similarity of their word shingles, through parity sketches.

Two documents link when their shingle sets A and B have |A n B| / |A u B| of at
least ``percent`` / 100.  Then they differ in few shingles, at most
d = (100 - percent) / percent times the smaller set.  Hashing cuts the space of
shingles into d + 2 parts, so at least two parts hold exactly the same shingles
in both documents (pigeonhole).  Each part is summed up by the XOR of its shingle
hashes, and equal sums are found by an equi-join.  Documents of similar size share a
band, and d is that of the band's largest size; every document takes part in its
own band and, as the larger partner, in the one below.  An empty part says
nothing, so empty parts count only in pairs.

No group is expanded into all its pairs.  All classes that share a part are tied
to the smallest of them, and each such neighbourhood is then searched link by
link: parity sketches (one bit flipped per shingle) give a lower bound of the
difference, the shingle sets themselves decide, and documents already reached
are not compared again.  In a large neighbourhood every member is first compared with
the smallest one alone.  Only members that do not link to it are compared with all
others, in tiles that meet pairwise, so a huge group of near copies costs one comparison
each.

Equal shingle sets form one class from the start.  Defined results for odd
input: texts without words are linked with nothing; texts shorter than a shingle
count as one; repeated rows are equal documents; a null id is never a
component's id unless all its documents have null ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.components import smallest_reachable
from ledgerlens.llm.text import as_row
from ledgerlens.sinks.tables import TableStore

TILE = 1500
TEXTS_AT_ONCE = 1000
BITS = 2**21
MIX = np.uint64(0x9E3779B97F4A7C15)
CLASSES = "id bigint, text_hash bigint, n_shingles bigint, class bigint, sketch binary, parts array<bigint>"


def scrambled(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``length`` words; a shorter text is one shingle.

    Words end at ASCII white space, and only A-Z are lower-cased.
    """
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.slice(at, TEXTS_AT_ONCE).fill_null("")))
        split = pc.ascii_split_whitespace(trimmed)
        parts, some = pc.list_value_length(split).to_numpy(), pc.binary_length(trimmed).to_numpy() > 0
        words = split.flatten().dictionary_encode()
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in words.dictionary.cast(pa.binary()).to_pylist()], np.uint64)
        flat, counts = hashes[words.indices.to_numpy()][np.repeat(some, parts)], np.where(some, parts, 0)
        runs = run_hashes(flat, length)
        for start, count in zip(np.cumsum(counts) - counts, counts):
            yield (np.unique(runs[start:start + count - length + 1]) if count >= length
                   else run_hashes(flat[start:start + count], max(1, count)))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words."""
    total = np.full(max(0, len(words) - length + 1), length, dtype=np.uint64)
    for i in range(length):
        total = scrambled(total * MIX + words[i:i + len(total)])
    return total


def band_of(size: int, percent: int) -> int:
    return int(math.log(size) / math.log(100 / percent) + 1e-9)


def part_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of (band, part, contents) under which a similar document must meet this one."""
    own, keys = band_of(len(found), percent), []
    for band in (own, own - 1):
        if band < 0:
            continue
        largest = math.ceil((100 / percent) ** (band + 1)) + 1
        parts = (100 - percent) * largest // percent + 2
        # The high bits choose the part, so parts are runs of the sorted hashes.
        part = (((found >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        where = part[starts].astype(np.uint64)
        label = np.uint64(band + 1) << np.uint64(40)
        keys.append(scrambled(np.bitwise_xor.reduceat(found, starts) ^ scrambled(where + label)))
        # All equal parts can be empty only if this document fills few parts enough.
        if len(where) <= (100 - percent) * len(found) // percent:
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), where, assume_unique=True)
            a, b = np.triu_indices(len(empty), 1)
            keys.append(scrambled(scrambled(empty[a] + label) * MIX + empty[b]))
    return np.concatenate(keys)


def class_of(found: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(found.tobytes()) - 2**63


def hash_bits(hashes: DataFrame) -> np.ndarray:
    """A bit set of BITS places in which each given 64-bit hash has its place.

    Its size never grows.  A clear place proves that a hash is not among the given
    ones, which spares most rows a shuffle; set places are checked by a join.
    """
    places = hashes.select(F.pmod(F.col(hashes.columns[0]), F.lit(BITS)).alias("place")).distinct().toArrow()
    bits = np.zeros(BITS, dtype=bool)
    bits[places["place"].to_numpy()] = True
    return np.packbits(bits)


def classify(docs: DataFrame, length: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Per document its class (a hash of the shingle set) and, once per task and class, the part keys."""

    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            sizes, names, sketches, keys = [], [], [], []
            for found in shingle_sets(batch.column("text"), length):
                name = class_of(found) if len(found) else None
                sizes.append(len(found))
                names.append(name)
                new = len(found) and name not in seen
                sketches.append(parity_sketch(found) if new else None)
                keys.append(part_keys(found, percent).view(np.int64) if new else None)
                seen.add(name)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                 pa.array(names, pa.int64()), pa.array(sketches, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "text_hash", "n_shingles", "class", "sketch", "parts"])

    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("text_hash"),
                       F.col(text_col).alias("text")).mapInArrow(classes, CLASSES)


def parity_sketch(found: np.ndarray) -> bytes:
    """One bit flipped per shingle, in the smallest power of two of at least two bits per shingle."""
    bits = max(64, 1 << (2 * len(found) - 1).bit_length())
    flips = np.bincount((found % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).tobytes()


def as_matrix(sketches: list[bytes]) -> np.ndarray:
    """Sketches folded to the size of the smallest; folding keeps the lower bound."""
    width = min(map(len, sketches)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width), axis=0) for s in sketches])


def may_link(matrix: np.ndarray, sizes: np.ndarray, one: int, others: np.ndarray, percent: int) -> np.ndarray:
    """Which of the others the sketches do not rule out.

    |A n B| >= percent/100 |A u B| means |A ^ B| <= (100 - percent) / (100 + percent) (|A| + |B|).
    """
    least = np.bitwise_count(matrix[others] ^ matrix[one]).sum(axis=1, dtype=np.int64)
    return (100 + percent) * least <= (100 - percent) * (sizes[others] + sizes[one])


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    place = np.searchsorted(a, b)
    place[place == len(a)] = 0
    shared = int((a[place] == b).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def search(names: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (smallest class, class) that connect each linked group of one neighbourhood."""
    if len(sets) == 2:
        return [(min(names), max(names))] if linked(*sets, percent) else []
    sizes = np.array([len(s) for s in sets])
    matrix = as_matrix([parity_sketch(s) for s in sets])
    left, links = np.argsort(names), []
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            at = reached.pop()
            near = np.flatnonzero(may_link(matrix, sizes, at, left, percent))
            hits = [i for i in near if linked(sets[at], sets[left[i]], percent)]
            found = left[hits]
            left = np.delete(left, hits)
            reached += found.tolist()
            links += [(names[root], names[f]) for f in found]
    return links


def similar_documents(docs: DataFrame, length: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per document: id, text_hash, n_shingles, class, group_size, component_id, first.

    ``component_id`` is the smallest id reachable by links.  ``first`` marks the
    document that stands for its component (all rows equal to it are marked).
    """
    spark = docs.sparkSession
    classes = TableStore.default(spark, "llm").write(
        "shingle_classes", classify(docs, length, percent, id_col, text_col))
    of_class = (classes.filter("class is not null").groupBy("class")
                .agg(F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", "text_hash")).alias("doc"),
                     F.count(F.lit(1)).alias("rows")))
    links = find_links(docs, classes, of_class, length, percent, id_col, text_col)
    joined = smallest_reachable(links)
    grouped = of_class.join(joined.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    best = grouped.groupBy("component").agg(F.min("doc").alias("best"), F.sum("rows").alias("group_size"))
    placed = grouped.select("class", "component").join(best, "component").select("class", "best", "group_size")
    alone = F.col("best").isNull()
    return (classes.select("id", "text_hash", "n_shingles", "class").join(placed, "class", "left")
            .select(F.col("id").alias(id_col), "text_hash", "n_shingles", "class",
                    F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.when(alone, F.col("id")).otherwise(F.col("best.id")).alias("component_id"),
                    (alone | (F.col("id").eqNullSafe(F.col("best.id"))
                              & (F.col("text_hash") == F.col("best.text_hash")))).alias("first")))


def sets_of(wanted: DataFrame, docs: DataFrame, of_class: DataFrame, length: int, text_col: str) -> DataFrame:
    """class, found: the shingle sets of the wanted classes, made again from one document of each."""
    wanted = wanted.select("class").distinct()
    bits = hash_bits(of_class.join(wanted, "class").select("doc.text_hash"))

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(bits).view(bool)
        for batch in batches:
            some = batch.filter(pa.array(known[batch.column("text_hash").to_numpy() % BITS]))
            found = [f for f in shingle_sets(some.column("text"), length) if len(f)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([class_of(f) for f in found], pa.int64()), pa.array([f.tobytes() for f in found], pa.binary())],
                names=["class", "found"])

    return (docs.select(F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
            .mapInArrow(to_sets, "class bigint, found binary")
            .join(wanted, "class", "left_semi").dropDuplicates(["class"]))


def linked_to_lead(large: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """lead, class of all members that link to their lead directly.

    ``large`` has lead, class and tiles; a lead's set goes to as many tasks as it has tiles.
    """
    share = F.pmod(F.xxhash64("class"), F.col("tiles")).alias("share")
    leads = (large.select("lead", "tiles").distinct().join(sets.select(F.col("class").alias("lead"), F.col("found").alias("of_lead")), "lead")
             .select("lead", "of_lead", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)).alias("share")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, lead = (map(lambda x: np.frombuffer(x.as_buffer(), np.uint64), batch[c]) for c in ("found", "of_lead"))
            yield batch.select(["lead", "class"]).filter(pa.array([linked(a, b, percent) for a, b in zip(own, lead)], pa.bool_()))

    return (large.select("lead", "class", share).join(sets, "class").join(leads, ["lead", "share"])
            .select("lead", "class", "found", "of_lead").mapInArrow(compare, "lead bigint, class bigint"))


def find_links(docs: DataFrame, classes: DataFrame, of_class: DataFrame, length: int, percent: int,
               id_col: str, text_col: str) -> DataFrame:
    """Verified links (a, b) between classes, enough to connect all that are linked."""
    met = classes.select("class", F.explode("parts").alias("part"))
    # A window shuffles these many rows once; an aggregate and a join would shuffle them twice.
    lead = F.first("class").over(Window.partitionBy("part").orderBy("class"))
    near = met.withColumn("lead", lead).filter("class != lead").select("lead", "class").distinct().checkpoint()
    tiles = near.groupBy("lead").agg(F.ceil((F.count(F.lit(1)) + 1) / TILE).cast("int").alias("tiles"))
    large = near.join(tiles.filter("tiles > 1"), "lead").checkpoint()
    # In a large neighbourhood, members that link to the lead are connected already and only meet the others.
    direct = near.limit(0)
    if not large.isEmpty():
        everyone = large.select("class").union(large.select("lead"))
        direct = linked_to_lead(large, sets_of(everyone, docs, of_class, length, text_col), percent).checkpoint()
    is_lead = near.select("lead", F.col("lead").alias("class")).distinct()
    told = direct.union(large.select("lead", F.col("lead").alias("class")).distinct()).withColumn("told", F.lit(True))
    members = near.union(is_lead).join(told, ["lead", "class"], "left").withColumn("told", F.col("told").isNotNull())
    count = lambda which: F.ceil(F.count_if(which) / TILE).cast("int")
    sizes = members.groupBy("lead").agg(count(~F.col("told")).alias("open"), count(F.col("told")).alias("done")).filter("open > 0")
    own = F.when(F.col("told"), F.col("open") + F.pmod(F.xxhash64("class"), F.greatest("done", F.lit(1)))).otherwise(
        F.pmod(F.xxhash64("class"), F.col("open"))).cast("int")
    last = F.when(F.col("told"), F.col("open")).otherwise(F.col("open") + F.col("done")) - 1
    tiled = (members.join(sizes, "lead").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
             .select("class", "lead", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def possible(group: pa.Table) -> pa.Table:
        """Members that some other member's sketch does not rule out."""
        matrix, sizes = as_matrix(group["sketch"].to_pylist()), group["n_shingles"].to_numpy()
        everyone = np.arange(len(sizes))
        keep = [may_link(matrix, sizes, one, everyone, percent).sum() > 1 for one in everyone]
        return group.select(["class", "lead", "i", "j"]).filter(pa.array(keep, pa.bool_()))

    sketches = classes.filter("sketch is not null").select("class", "n_shingles", "sketch").dropDuplicates(["class"])
    members = (tiled.join(sketches, "class").groupBy("lead", "i", "j")
               .applyInArrow(possible, "class bigint, lead bigint, i int, j int").checkpoint())

    def links_of(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, dtype=np.uint64) for s in group["found"].to_pylist()]
        found = search(group["class"].to_pylist(), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    found = (members.join(sets_of(members, docs, of_class, length, text_col), "class").groupBy("lead", "i", "j")
             .applyInArrow(links_of, "a bigint, b bigint"))
    return found.union(direct.toDF("a", "b")).distinct()


def keep_first(docs: DataFrame, length: int = 5, percent: int = 80, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """One document of each group of similar ones, with its own columns; repeated rows count as copies."""
    marked = similar_documents(docs, length, percent, id_col, text_col).checkpoint()
    bits = hash_bits(marked.filter("group_size > 1 or class is null").select("text_hash"))

    @F.pandas_udf("boolean")
    def maybe_shared(text_hash: pd.Series) -> pd.Series:
        return pd.Series(np.unpackbits(bits).view(bool)[text_hash.to_numpy() % BITS])

    rows = (as_row(docs).withColumn("id", F.col(f"row.`{id_col}`"))
            .withColumn("text_hash", F.xxhash64(f"row.`{text_col}`")).withColumn("shared", maybe_shared("text_hash")))
    first = marked.filter("first").select(F.col(id_col).alias("first_id"), F.col("text_hash").alias("first_text")).distinct()
    shared = rows.filter("shared").join(
        first, F.col("id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_text")))
    return (rows.filter("not shared").select("row.*")
            .union(shared.dropDuplicates(["id", "text_hash"]).select("row.*")))

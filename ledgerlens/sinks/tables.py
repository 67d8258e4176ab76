"""Durable tables that survive stopped runs without deleting anything.

Each write goes to a fresh version folder; only after the data commit
succeeds is a small commit record written beside it.  Readers use the newest
committed version, so a run stopped midway leaves an uncommitted folder that
nobody reads, and a rerun simply commits a complete new version: no partial
table, no duplicates.  Old versions are left for the operator's retention
policy; nothing here removes files.

The store's root lives in the shared folder the cluster names in
``spark.checkpoint.dir`` (see ``workspace_dir``).
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORKSPACE_NAME = "ledgerlens"


def workspace_dir(spark: SparkSession) -> str:
    """The shared folder for this library's tables and stream checkpoints.

    Taken from ``spark.checkpoint.dir``, or else from the session's checkpoint
    folder.  Only a local session without either gets a fresh private temporary
    folder as its checkpoint folder; on a cluster one of them is required.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base and not sc.getCheckpointDir() and not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base or tempfile.mkdtemp(prefix="ledgerlens-"))
    return (base or sc.getCheckpointDir()).rstrip("/") + "/" + WORKSPACE_NAME


def new_version() -> str:
    """Sortable, unique version name: nanosecond time then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def default(cls, spark: SparkSession, scope: str = "default") -> "TableStore":
        return cls(spark, f"{workspace_dir(spark)}/{scope}")

    def _commits(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = (),
              rebalance_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> DataFrame:
        """Writes ``df`` as a new committed version of ``name`` and returns it read back.

        ``rebalance_by`` asks adaptive execution to group rows by those columns
        while splitting oversized groups and merging small ones, so output
        files are evenly sized even when one key holds a large share.
        """
        version = new_version()
        target = f"{self.root}/{name}/version-{version}"
        out = df
        if rebalance_by:
            out = out.hint("rebalance", *rebalance_by)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        record = self.spark.createDataFrame([(version, target)], "version string, path string")
        record.coalesce(1).write.mode("errorifexists").json(f"{self._commits(name)}/{version}")
        return self.spark.read.parquet(target)

    def versions(self, name: str) -> list[tuple[str, str]]:
        """Committed (version, path) pairs, oldest first."""
        try:
            recs = (self.spark.read.schema("version string, path string")
                    .json(f"{self._commits(name)}/*").collect())
        except AnalysisException:
            return []
        return sorted((r["version"], r["path"]) for r in recs)

    def latest_path(self, name: str) -> str | None:
        v = self.versions(name)
        return v[-1][1] if v else None

    def read(self, name: str) -> DataFrame:
        path = self.latest_path(name)
        if path is None:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        return self.spark.read.parquet(path)

    def append_segment(self, name: str, df: DataFrame, meta: dict,
                       partition_by: Sequence[str] = (), rebalance_by: Sequence[str] = ()) -> None:
        """Adds one committed segment to an append-only table (see ``segments``)."""
        version = new_version()
        target = f"{self.root}/{name}/segment={version}"
        out = df.hint("rebalance", *rebalance_by) if rebalance_by else df
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        cols = {"version": version, "path": target, **{k: str(v) for k, v in meta.items()}}
        schema = ", ".join(f"{k} string" for k in cols)
        rec = self.spark.createDataFrame([tuple(cols.values())], schema)
        rec.coalesce(1).write.mode("errorifexists").json(f"{self._commits(name)}/{version}")

    def segments(self, name: str) -> list[dict]:
        """Commit records of an append-only table, oldest first."""
        try:
            recs = self.spark.read.json(f"{self._commits(name)}/*").collect()
        except AnalysisException:
            return []
        return sorted((r.asDict() for r in recs), key=lambda r: r["version"])

    def read_segments(self, name: str, schema: str, keep_segment: bool = False) -> DataFrame:
        """Union of all committed segments (empty with ``schema`` when there are none).

        With ``keep_segment`` the column ``segment`` tells them apart; later ones are greater.

        Segments are partition folders ``segment=<version>`` of the table
        folder, so one read covers them all; uncommitted ones are not listed.
        """
        paths = [s["path"] for s in self.segments(name)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        read = self.spark.read.option("basePath", f"{self.root}/{name}").parquet(*paths)
        return read if keep_segment else read.drop("segment")


def business_part(num_parts: int = 64) -> F.Column:
    """Stable bucket of business_id used to partition ledger-sized tables.

    A bounded number of folders (instead of one per business) keeps listing
    and file counts independent of how many businesses there are; readers
    filtering one business prune to one bucket.
    """
    return F.pmod(F.xxhash64("business_id"), F.lit(num_parts)).cast("int")

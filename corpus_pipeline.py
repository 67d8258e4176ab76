"""From raw documents to training batches, in five stages.

Each stage is a function of (spark, docs, base_dir) and works on all that the one
before it kept.  Between stages the documents are written as Parquet and read
again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.length_buckets import pack
from ledgerlens.llm.ngram_join import keep_first
from ledgerlens.llm.quality_rules import keep_good
from ledgerlens.llm.secret_scans import redact_secrets
from ledgerlens.llm.source_mix import mixed_documents
from ledgerlens.sinks.tables import TableStore


def quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the weighed quality rules accept."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    return keep_first(docs, length=5, percent=80)


def secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with passwords and keys replaced."""
    return redact_secrets(docs)


def mixture(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in the shares that their sources are to have; some appear twice."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Length bucket and batch of every document or part of one."""
    return pack(docs)


STAGES = [
    ("quality rules", quality),
    ("n-gram Jaccard join", near_duplicates),
    ("secret scans", secrets),
    ("source mixture", mixture),
    ("packing", packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to ``<base_dir>/documents.parquet`` and returns the last one's result."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    store = TableStore.default(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = store.write(f"stage_{number}", stage(spark, docs, base_dir))
    return docs

"""The corpus operators applied to whole tables: functions of (spark, base_dir).

``base_dir`` holds documents.parquet, embeddings.parquet and pages.parquet.
Tokenizer files come from the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.length_buckets import pack
from ledgerlens.llm.license_notices import PHRASES, find_notices
from ledgerlens.llm.ngram_join import similar_documents
from ledgerlens.llm.quality_rules import score_quality
from ledgerlens.llm.secret_scans import KINDS, find_secrets, listed, with_spans
from ledgerlens.llm.source_mix import mix_sources
from ledgerlens.llm.token_counts import count_tokens
from ledgerlens.llm.token_files import read_documents, write_token_file
from ledgerlens.llm.url_filters import judge_urls
from ledgerlens.llm.vector_search import top_k

END_OF_DOCUMENT = 2
QUERY_STEP = 50
# host, path, verdict
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text measures of every document, the basic check, and the verdict of the weighed rules."""
    return score_quality(_documents(spark, base_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth vector."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return top_k(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))


def token_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and how much of it fits 512 tokens."""
    limit = 512
    return (count_tokens(_documents(spark, base_dir), _tokenizer("byte_bpe_50k.json"), limit=limit)
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fit_chars"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mix_sources(_documents(spark, base_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot")


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encodes and stores all documents, and describes each as read back from the token file."""
    return read_documents(write_token_file(
        _documents(spark, base_dir), _tokenizer("word_bpe_49k.json"), END_OF_DOCUMENT))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's host and path, the rule that decides, and whether the page is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and long hexadecimal strings."""
    docs = _documents(spark, base_dir).select("doc_id", "source", "text")
    spans = F.col("spans")
    of_kind = lambda kind: F.size(F.filter(spans, lambda x: x["kind"] == KINDS.index(kind))).cast("long")
    always = F.filter(spans, lambda x: x["kind"] != KINDS.index("live"))
    return with_spans(docs, find_secrets(docs)).select(
        F.col("row.doc_id").alias("doc_id"), of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"), F.sha2(listed(always), 256).alias("base_sha256"), listed(spans).alias("spans"),
        F.array_max(F.transform(spans, lambda x: x["owners"])).alias("most_owners"))


def length_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bucket and batch of every document, or of its parts where it is long."""
    return pack(_documents(spark, base_dir))


def linked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return similar_documents(_documents(spark, base_dir), length=4, percent=85).select(
        "doc_id", "n_shingles", "component_id")


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licenses that each document names, and where; ``score`` is the share of characters right in the best place."""
    places = F.col("places")
    phrases = F.filter(places, lambda x: x["notice"].isin([p.text for p in PHRASES]))
    starts = F.transform(phrases, lambda x: x["first_word"])
    labels = lambda some: F.array_join(F.array_sort(F.array_distinct(F.transform(some, lambda x: x["label"]))), ",")
    right = F.transform(places, lambda x: 1 - x["errors"] / F.length(x["notice"]))
    spans = F.transform(places, lambda x: F.concat_ws(":", x["label"], x["start"], x["end"]))
    return find_notices(_documents(spark, base_dir)).select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(places).alias("labels"),
        F.coalesce(F.array_max(right), F.lit(0.0)).alias("score"), F.array_join(spans, ",").alias("spans"))

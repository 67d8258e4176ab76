"""URL rules by hash lookup: host suffixes and path prefixes joined to a rule list.

A rule names a host and the start of a path, and covers the host with all its
subdomains.  Each URL is expanded into the (host suffix, path prefix)
expressions that a rule could equal.  Expressions and rules meet in an
equi-join on the first 32 bits of their SHA-256; the full digest then confirms
each meeting.  The longest fitting rule decides, then the longer host, then
block before allow.

Only suffixes with as many labels, and prefixes as long, as some rule has are
made, so the work per URL depends on the shapes of rules, not their number.

Defined results for odd input: a URL that is null or has no ``://`` has an empty
host and path, fits no rule and gets the default verdict; repeated rows are
judged separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORT_HEX = 8  # 32 bits


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case, port and user kept) and path, without query and fragment."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per page: id, url, host, path, the deciding rule (host + path) and verdict.

    ``rules`` has the columns host, path and verdict (allow or block).  Their
    distinct label counts and path lengths come to the driver: a few small numbers.
    """
    rules = rules.select("host", "path", "verdict").dropDuplicates()
    shape = rules.agg(F.collect_set(F.size(F.split("host", r"\."))).alias("labels"),
                      F.collect_set(F.length("path")).alias("lengths")).first()
    list_of = lambda values: F.array(*[F.lit(v) for v in sorted(values)]).cast("array<int>")
    host, path = host_and_path(F.col("url"))
    urls = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
            .withColumn("row", F.monotonically_increasing_id())
            .withColumn("host", host).withColumn("path", path)
            .withColumn("labels", F.split("host", r"\.")))
    suffixes = F.transform(
        F.filter(list_of(shape["labels"]), lambda n: n <= F.size("labels")),
        lambda n: F.array_join(F.slice("labels", F.size("labels") - n + 1, n), "."))
    prefixes = F.transform(F.filter(list_of(shape["lengths"]), lambda n: n <= F.length("path")),
                           lambda n: F.substring(F.col("path"), F.lit(1), n))
    digests = F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: _digest(h, p))))
    asked = (urls.withColumn("asked", F.explode_outer(digests))
             .withColumn("short", F.substring("asked", 1, SHORT_HEX)))
    known = (rules.withColumn("digest", _digest(F.col("host"), F.col("path")))
             .select(F.substring("digest", 1, SHORT_HEX).alias("known"), "digest",
                     F.struct((F.length("host") + F.length("path")).alias("length"),
                              F.length("host").alias("host_length"),
                              (F.col("verdict") == "block").alias("blocks"),
                              F.concat("host", "path").alias("rule")).alias("fit")))
    met = asked.join(known, (F.col("short") == F.col("known")) & (F.col("asked") == F.col("digest")), "left")
    best = met.groupBy("row", "id", "url", "host", "path").agg(F.max("fit").alias("fit"))
    return best.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "host", "path",
                       F.col("fit.rule").alias("rule"),
                       F.when(F.col("fit.blocks"), "block").when(~F.col("fit.blocks"), "allow")
                       .otherwise(default).alias("verdict"))

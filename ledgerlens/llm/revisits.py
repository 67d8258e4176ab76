"""Archive revisits: answers "not modified" resolved to the page they stand for.

A crawler that asks for a known page with its validators gets a 304 response
without content.  Such a record is resolved by an as-of join: the latest earlier
full response with the same canonical URL supplies the content, if the validators
agree, and the headers of the 304 replace the stored ones, except those that
describe the transfer or the stored content.

The as-of step sorts by (URL, time) over range partitions and carries the last
full response of each partition on to the next, so one URL may hold any share of
the records.  Contents are joined at the end, by record id.

Defined results for odd input: records without a URL or time are never resolved
and never resolve others; of two responses at the same time the larger record id
counts; a response at the revisit's own time is not earlier; rows with the same record
id are one record; an answer with part of a page never stands for the page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.sinks.tables import workspace_dir

# Header fields that a 304 response never changes in a stored response.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type",
                "keep-alive", "proxy-authenticate", "proxy-authentication-info", "proxy-authorization",
                "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade")


# Answers that carry the whole page; others have a part of it, or something else.
WHOLE_PAGE = (200, 203)


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without default port and fragment; an empty path is ``/``."""
    part = lambda group: F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?", group)
    scheme, host = F.lower(part(1)), F.lower(part(2))
    site = F.regexp_replace(F.concat(scheme, F.lit("://"), host), r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    path = F.when(part(3) == "", "/").otherwise(part(3))
    return F.when(scheme != "", F.concat(site, path, part(4))).otherwise(url)


def _headers(headers: Column) -> Column:
    """Header names in lower case; of names that differ only in case the last one counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    last = F.filter(entries, lambda x, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)),
                                                   lambda y: F.lower(y["key"]) == F.lower(x["key"])))
    return F.map_from_entries(F.transform(last, lambda x: F.struct(F.lower(x["key"]), x["value"])))


def _validators_agree(new: str, old: str) -> Column:
    """True or false by ETag where both have one, else by Last-Modified; null when nothing can be compared."""
    field = lambda side, name: F.regexp_replace(F.try_element_at(f"{side}headers", F.lit(name)), r"^\s*(W/)?|\s+$", "")
    return F.coalesce(field(new, "etag") == field(old, "etag"),
                      field(new, "last-modified") == field(old, "last-modified"))


def latest_full_response(records: DataFrame) -> DataFrame:
    """record_id of every revisit with ``source_id``, the latest earlier full response of its URL (or null)."""
    workspace_dir(records.sparkSession)
    n = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["fetched_at", "full", "record_id"]  # a revisit comes before responses of its own time
    ranged = (records.filter("url_key is not null and fetched_at is not null and (full or revisit)")
              .select("url_key", *order)
              .repartitionByRange(n, "url_key", *order).withColumn("slice", F.spark_partition_id()).checkpoint())
    source = F.when(F.col("full"), F.col("record_id"))
    so_far = Window.partitionBy("slice", "url_key").orderBy(*order)
    here = ranged.withColumn("here", F.last(source, ignorenulls=True).over(so_far))
    ends = ranged.groupBy("slice", "url_key").agg(
        F.max(F.when(F.col("full"), F.struct(*order))).getField("record_id").alias("last"))
    earlier = Window.partitionBy("url_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("slice", "url_key", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    return (here.filter(~F.col("full")).join(carried, ["slice", "url_key"])
            .groupBy("record_id").agg(F.max(F.coalesce("here", "carried")).alias("source_id")))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url, fetched_at, source_id, outcome, headers and content.

    ``records`` has record_id (unique), url, fetched_at, status, headers (a map) and
    content.  ``outcome`` is resolved, unverified (no validator to compare),
    changed (validators differ: no content is given) or missing.
    """
    known = records.select("record_id", "url", "fetched_at", _headers(F.col("headers")).alias("headers"), "content",
                           canonical_url(F.col("url")).alias("url_key"),
                           (F.col("status").isin(*WHOLE_PAGE) & F.col("content").isNotNull()).alias("full"),
                           (F.col("status") == 304).alias("revisit")).fillna(False, ["full", "revisit"])
    revisits = (known.filter("revisit").select("record_id", "url", "fetched_at", F.col("headers").alias("new_headers"))
                .dropDuplicates(["record_id"]).join(latest_full_response(known), "record_id", "left"))
    stored = (known.filter("full").select(F.col("record_id").alias("source_id"), F.col("headers").alias("old_headers"), "content")
              .dropDuplicates(["source_id"]))
    agree = _validators_agree("new_", "old_")
    sent = F.map_filter("new_headers", lambda k, v: ~k.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("old_headers", lambda k, v: ~F.map_contains_key(sent, k)), sent)
    outcome = (F.when(F.col("old_headers").isNull(), "missing").when(agree.isNull(), "unverified")
               .when(agree, "resolved").otherwise("changed"))
    usable = F.col("outcome").isin("resolved", "unverified")
    return (revisits.join(stored, "source_id", "left").withColumn("outcome", outcome)
            .select("record_id", "url", "fetched_at", "source_id", "outcome",
                    F.when(usable, merged).otherwise(F.col("new_headers")).alias("headers"),
                    F.when(usable, F.col("content")).alias("content")))

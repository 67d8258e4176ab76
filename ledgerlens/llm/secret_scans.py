"""Secrets in texts, told apart from copied examples by who else has them.

Three kinds of span are always reported: assignments of a password or token,
cloud access key ids, and long hexadecimal strings.  Other long mixed-case
strings with digits look like keys too, but many are examples that every manual
repeats, and others are slugs, file names or product names.  Keys change between
small letters, capitals and digits far more often than names do.  And each candidate's hash is counted over the whole corpus by distinct
repositories and owners: one that few owners hold is reported as ``live``, one
that many hold, or that a single owner repeats in many repositories, is an example.

Redacting leaves plain words alone: ``Password: required`` is reported as an assignment,
but hides nothing.

Spans come from built-in expressions: splitting a text at a pattern gives the
gaps between its matches, and running sums of gap and match lengths give the
positions.  Texts leave the plan before anything is shuffled.

Defined results for odd input: null and empty texts have no spans; repeated rows
get equal results and count once in the ownership figures; a null owner or
repository is not counted as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.text import as_row
from ledgerlens.sinks.tables import workspace_dir

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# In the order in which spans with the same start are listed.  For access and hex a
# minimum inside the pattern finds the same matches as dropping short ones later.
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    # Base64 keys can hold slashes; leading words of a path do not belong to a key.
    "live": r"(?:(?<![A-Za-z0-9_+/-])|(?<=[a-z]{3}/))(?!/*[a-z]{3,}/)[A-Za-z0-9+/]{24,}+(?![_-])={0,2}",
    # The alphabet of keys for URLs, also within paths; reported as live.
    "part": r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}",
}
KINDS = tuple(PATTERNS)
LIVE, PART = KINDS.index("live"), KINDS.index("part")
LEAST_VALUE = 6
MOST_OWNERS = 2
MOST_REPOSITORIES = 50
# One or more words in usual spelling, as prose puts them behind a colon; keys and most passwords differ.
MOST_PLAIN = 23
PLAIN_WORDS = r"\A(?:[A-Za-z]?[a-z]*|[A-Z]+)(?:[-_/.=+]+(?:[A-Za-z]?[a-z]*|[A-Z]+))*\z"
# Changes of character class within a word, except before a capitalised one.
CHANGES = r"(?<=[a-z])(?=[0-9]|[A-Z](?![a-z]{2}))|(?<=[0-9])(?=[A-Za-z])|(?<=[A-Z])(?=[0-9])"
CHARS_PER_CHANGE = 8
REDACTED = "[secret]"


def _matches(text: Column, kind: int, pattern: str) -> Column:
    """array<struct<kind, nth, gap, body>>; gap is the length of text since the last match."""
    parts = F.arrays_zip(F.split(text, pattern).alias("before"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("body"))
    return F.when(text.rlike(pattern), F.transform(parts, lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("nth"), F.length(x["before"]).alias("gap"), x["body"].alias("body"))))


def _looks_random(value: Column) -> Column:
    """Whether a long string has the mixture of a key; each separator makes up for one change, as in model numbers."""
    changes = F.regexp_count(value, F.lit(CHANGES)) - F.regexp_count(value, F.lit("[^A-Za-z0-9=]"))
    return (value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")
            & (changes * CHARS_PER_CHANGE >= F.length(value)))


def _candidates(text: Column) -> Column:
    """All matches of all patterns; the text after the last match has no body and is left out."""
    nothing = F.array().cast("array<struct<kind:int,nth:int,gap:int,body:string>>")
    found = [F.coalesce(_matches(text, k, p), nothing) for k, p in enumerate(PATTERNS.values())]
    return F.filter(F.flatten(F.array(*found)), lambda x: x["body"].isNotNull())


def find_secrets(docs: DataFrame, text_col: str = "text", repository_col: str = "doc_id",
                 owner_col: str = "source", most_owners: int = MOST_OWNERS,
                 most_repositories: int = MOST_REPOSITORIES) -> DataFrame:
    """One row per distinct (repository, text) that has spans: ``repository``, ``text_hash`` and ``spans``.

    ``spans`` is an array of struct<start, kind, end, owners, repositories, plain> in
    order; positions count code points, the end is exclusive.  ``plain`` marks assignments
    of plain words.
    """
    workspace_dir(docs.sparkSession)
    text = F.col(text_col)
    found = (docs.select(F.col(repository_col).alias("repository"), F.col(owner_col).alias("owner"),
                         F.xxhash64(text).alias("text_hash"), _candidates(text).alias("found"))
             .checkpoint())
    each = found.select("repository", "owner", "text_hash", F.explode("found").alias("x")).select(
        "repository", "owner", "text_hash", "x.*")
    value = F.when(F.col("kind") == 0, F.regexp_extract("body", ASSIGN, 2)).otherwise(F.col("body"))
    owned = (each.select(F.xxhash64(value).alias("value_hash"), "owner", "repository").distinct()
             .groupBy("value_hash").agg(F.countDistinct("owner").alias("owners"),
                                        F.countDistinct("repository").alias("repositories")))
    text_key = ["repository", "text_hash"]
    in_order = Window.partitionBy(*text_key, "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.length("body")).over(in_order)
    placed = (each.drop("owner").dropDuplicates([*text_key, "kind", "nth"])
              .withColumn("end", end).withColumn("start", F.col("end") - F.length("body"))
              .withColumn("value", value)
              .filter((F.col("kind") != 0) | (F.length("value") >= LEAST_VALUE))
              .filter((F.col("kind") < LIVE) | _looks_random(F.col("value")))
              .withColumn("value_hash", F.xxhash64("value")))
    # A mixed string inside a span that is reported anyway adds nothing.
    up_to = Window.partitionBy(*text_key).orderBy("start", "kind")
    always_end = F.max(F.when(F.col("kind") < LIVE, F.col("end"))).over(up_to)
    next_start = F.min(F.when(F.col("kind") < LIVE, F.col("start"))).over(
        up_to.rowsBetween(0, Window.unboundedFollowing))
    lone = (placed.withColumn("covered", F.coalesce(always_end > F.col("start"), F.lit(False))
                              | F.coalesce(next_start < F.col("end"), F.lit(False)))
            .filter((F.col("kind") < LIVE) | ~F.col("covered"))
            .withColumn("live_end", F.max(F.when(F.col("kind") == LIVE, F.col("end"))).over(up_to))
            .filter((F.col("kind") != PART) | F.coalesce(F.col("live_end") <= F.col("start"), F.lit(True))))
    few = (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)
    told = lone.join(owned, "value_hash").filter((F.col("kind") < LIVE) | few)
    span = F.struct(F.col("start").cast("long").alias("start"), F.least("kind", F.lit(LIVE)).alias("kind"),
                    F.col("end").cast("long").alias("end"), "owners", "repositories",
                    ((F.col("kind") == 0) & (F.length("value") <= MOST_PLAIN) & F.col("value").rlike(PLAIN_WORDS)).alias("plain"))
    return told.groupBy(*text_key).agg(F.sort_array(F.collect_list(span)).alias("spans"))


def with_spans(docs: DataFrame, spans: DataFrame, text_col: str = "text",
               repository_col: str = "doc_id") -> DataFrame:
    """Columns ``row`` (the input row) and ``spans`` (an empty array where nothing was found)."""
    rows = as_row(docs)
    same = (F.col(f"row.`{repository_col}`").eqNullSafe(F.col("repository"))
            & (F.xxhash64(F.col(f"row.`{text_col}`")) == F.col("text_hash")))
    return rows.join(spans, same, "left").select(
        "row", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def redact_secrets(docs: DataFrame, text_col: str = "text", repository_col: str = "doc_id",
                   owner_col: str = "source") -> DataFrame:
    """The documents with every reported span but plain words replaced by ``[secret]``; other columns stay.

    Overlapping spans are replaced as one.  A column ``n_chars``, where present, is
    brought up to date.
    """
    spans = find_secrets(docs, text_col, repository_col, owner_col)
    both = with_spans(docs, spans, text_col, repository_col).withColumn("spans", F.filter("spans", lambda x: ~x["plain"]))
    text = F.col(f"row.`{text_col}`")
    nothing = F.array().cast("array<struct<start:bigint,end:bigint>>")
    join_up = lambda merged, x: F.when(
        (F.size(merged) > 0) & (x["start"] < F.coalesce(F.get(merged, F.size(merged) - 1)["end"], F.lit(-1))),
        F.concat(F.slice(merged, 1, F.greatest(F.size(merged) - 1, F.lit(0))), F.array(F.struct(
            F.get(merged, F.size(merged) - 1)["start"].alias("start"),
            F.greatest(F.get(merged, F.size(merged) - 1)["end"], x["end"]).alias("end"))))
    ).otherwise(F.concat(merged, F.array(F.struct(x["start"].alias("start"), x["end"].alias("end")))))
    merged = both.withColumn("merged", F.aggregate("spans", nothing, join_up))
    cut = lambda start, end: F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))
    pieces = F.transform("merged", lambda x, i: F.concat(
        cut(F.coalesce(F.get("merged", i - 1)["end"], F.lit(0)), x["start"]), F.lit(REDACTED)))
    tail = cut(F.element_at("merged", -1)["end"], F.length(text).cast("long"))
    clean = merged.withColumn("clean", F.when(F.size("merged") > 0, F.concat(F.array_join(pieces, ""), tail))
                              .otherwise(text))
    new = {text_col: F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return clean.select(*[(F.when(F.size("merged") > 0, new[c]).otherwise(F.col(f"row.`{c}`")) if c in new
                           else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])

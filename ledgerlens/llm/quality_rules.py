"""Quality by weak supervision: rules vote or abstain, and a latent-class model weighs them.

Dropping every document that breaks any rule throws away good text, because
each rule errs in its own way.  Here each rule votes good (1), bad (0) or
abstains (null).  Expectation-maximisation estimates, from the votes alone, how
often each rule is right on good and on bad documents, and every document gets
the posterior probability of being good.

The model sees only how often each combination of votes occurs: at most
3 ** len(RULES) rows whatever the corpus size.  All steps are DataFrame
operations.

Defined results for odd input: null or blank text has no words and fails the
length check; an empty table leaves the starting estimates in place; repeated
rows are scored separately and alike.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import ASCII_SPACE, as_row, words_of
from ledgerlens.sinks.tables import workspace_dir

MIN_WORDS = 50
SYMBOLS = r"[#*$%&|<>]"
CAPITALS = r"[A-Z]{2,}"
# Runs of two or more punctuation marks, and marks that stand alone between spaces.
STRAY_MARKS = r"[!-/:-@\[-`{-~]{2,}|(?<= )[!-/:-@\[-`{-~](?= )"
DIRECT_LOOKUPS = 200
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_capital_runs", "n_stray_marks")


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Columns ``row`` (the input row) and ``m`` (a struct of MEASURES) for every document.

    n_repeat_words counts words inside three-word windows that occur at least
    twice in the text.  Windows are compared by 64-bit hash; sorting the hashes
    brings equal ones together.  The start positions of repeated windows then
    cover min(3, distance to the next such position) words each.
    """
    text = F.coalesce(F.col(f"row.`{text_col}`"), F.lit(""))
    split = (
        as_row(docs)
        .withColumn("words", words_of(text))
        .withColumn("lines", F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(ASCII_SPACE)) != "")))
    windows = split.withColumn("windows", F.when(
        F.size("words") >= 3,
        F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(1))),
                    lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))))
    ordered = windows.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array("windows")))
    repeated = ordered.withColumn("repeated", F.array_distinct(
        F.filter("ordered", lambda h, k: h == F.get("ordered", k + 1))))
    places = repeated.withColumn("places", _places_of_repeated())
    covered = F.aggregate(
        F.transform("places", lambda p, k: F.least(F.lit(3), F.coalesce(F.get("places", k + 1) - p, F.lit(3)))),
        F.lit(0), lambda total, x: total + x)
    return places.select("row", F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.regexp_count(text, F.lit(CAPITALS)).cast("long").alias("n_capital_runs"),
        F.regexp_count(text, F.lit(STRAY_MARKS)).cast("long").alias("n_stray_marks"),
    ).alias("m"))


def _places_of_repeated() -> Column:
    """Ascending start positions of the repeated windows, null when there are none.

    Few repeated windows are looked up directly.  Many would make that lookup
    quadratic, so then (hash, position) pairs are sorted and neighbours compared;
    both ways give the same positions.
    """
    looked_up = F.filter(F.transform("windows", lambda h, i: F.when(F.array_contains("repeated", h), i)),
                         lambda i: i.isNotNull())
    pairs = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # One pass over the sorted pairs: each repeated hash owns a run, found through its rank.
    runs = F.transform(F.arrays_zip(F.col("ordered"), pairs.alias("pairs")), lambda x, k: F.when(
        F.coalesce(x["ordered"] == F.get("ordered", k - 1), F.lit(False))
        | F.coalesce(x["ordered"] == F.get("ordered", k + 1), F.lit(False)), x["pairs"]["i"]))
    sorted_out = F.sort_array(F.filter(runs, lambda i: i.isNotNull()))
    return F.when(F.size("repeated") <= DIRECT_LOOKUPS, looked_up).when(F.size("repeated") > DIRECT_LOOKUPS, sorted_out)


def base_failed(m: Column) -> Column:
    """Too short, or more than half of the words are repeated phrases."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, F.lit(0)).when(good, F.lit(1)).cast("int")


def rule_votes(m: Column) -> dict[str, Column]:
    """The vote of each rule: 1 good, 0 bad, null abstains (between its two limits)."""
    words, lines = m["n_words"], m["n_lines"]
    return {
        "length": _vote(words >= 2 * MIN_WORDS, words < MIN_WORDS // 2),
        "word_length": _vote(m["word_chars"].between(4 * words, 9 * words),
                             ~m["word_chars"].between(3 * words, 12 * words)),
        "symbols": _vote(50 * m["n_symbols"] <= words, 10 * m["n_symbols"] > words),
        "repeated_lines": _vote(10 * m["n_dup_lines"] <= lines, 10 * m["n_dup_lines"] > 4 * lines),
        "repeated_phrases": _vote(10 * m["n_repeat_words"] <= words, 10 * m["n_repeat_words"] > 4 * words),
        "capitals": _vote(20 * m["n_capital_runs"] <= words, 10 * m["n_capital_runs"] > 3 * words),
        "stray_marks": _vote(20 * m["n_stray_marks"] <= words, 10 * m["n_stray_marks"] > 2 * words),
    }


RULES = ("length", "word_length", "symbols", "repeated_lines", "repeated_phrases", "capitals", "stray_marks")


@dataclass(frozen=True)
class RuleModel:
    """Share of good documents, and per rule how often its vote is right on good and on bad ones."""

    good: float = 0.85
    right_on_good: tuple[float, ...] = (0.97,) * len(RULES)
    right_on_bad: tuple[float, ...] = (0.4,) * len(RULES)

    def posterior(self, votes: dict[str, Column]) -> Column:
        """Probability that a document with these votes is good."""
        log_odds = F.lit(math.log(self.good / (1 - self.good)))
        for name, g, b in zip(RULES, self.right_on_good, self.right_on_bad, strict=True):
            log_odds = log_odds + (F.when(votes[name] == 1, F.lit(math.log(g / (1 - b))))
                                   .when(votes[name] == 0, F.lit(math.log((1 - g) / b))).otherwise(F.lit(0.0)))
        return 1 / (1 + F.exp(-log_odds))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def fit_rules(votes: DataFrame, rounds: int = 25, strength: float = 20.0) -> RuleModel:
    """Estimates the model from a table with one vote column per rule, in one Spark job.

    The counted vote combinations form one short array, and the rounds of
    expectation-maximisation run as an ``aggregate`` over it.  ``strength`` is the
    weight, in documents, of the starting estimates; it keeps tiny tables stable
    and vanishes against a corpus.
    """
    start = RuleModel()
    patterns = (votes.groupBy(*RULES).agg(F.count(F.lit(1)).cast("double").alias("n"))
                .agg(F.sort_array(F.collect_list(F.struct(F.array(*RULES).alias("v"), "n"))).alias("seen")))
    floats = lambda xs: F.array(*[F.lit(x) for x in xs])
    state = F.struct(F.lit(start.good).alias("good"), floats(start.right_on_good).alias("g"),
                     floats(start.right_on_bad).alias("b"))
    seen = F.col("seen")

    def p_good(model: Column, v: Column) -> Column:
        log_odds = F.log(model["good"] / (1 - model["good"])) + _array_sum(F.transform(v, lambda vote, j: (
            F.when(vote == 1, F.log(F.get(model["g"], j) / (1 - F.get(model["b"], j))))
            .when(vote == 0, F.log((1 - F.get(model["g"], j)) / F.get(model["b"], j))).otherwise(0.0))))
        return 1 / (1 + F.exp(-log_odds))

    def share(right: Column, total: Column, prior: Column) -> Column:
        return (right + strength * prior) / (total + strength)

    def step(model: Column, _: Column) -> Column:
        scored = F.transform(seen, lambda x: F.struct(
            x["v"].alias("v"), (x["n"] * p_good(model, x["v"])).alias("good"),
            (x["n"] * (1 - p_good(model, x["v"]))).alias("bad")))
        return F.get(F.transform(F.array(scored), estimates), F.lit(0))  # scored once per round

    def estimates(scored: Column) -> Column:
        def right(j: Column, vote: int, weight: str) -> Column:
            cast = F.filter(scored, lambda x: F.get(x["v"], j).isNotNull())
            hits = F.filter(cast, lambda x: F.get(x["v"], j) == vote)
            return share(_array_sum(F.transform(hits, lambda x: x[weight])),
                         _array_sum(F.transform(cast, lambda x: x[weight])),
                         F.get(state["g" if vote else "b"], j))

        total = _array_sum(F.transform(scored, lambda x: x["good"] + x["bad"]))
        rules = F.sequence(F.lit(0), F.lit(len(RULES) - 1))
        return F.struct(share(_array_sum(F.transform(scored, lambda x: x["good"])), total,
                              F.lit(start.good)).alias("good"),
                        F.transform(rules, lambda j: right(j, 1, "good")).alias("g"),
                        F.transform(rules, lambda j: right(j, 0, "bad")).alias("b"))

    fitted = patterns.select(F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), state, step).alias("m")).first()["m"]
    return RuleModel(fitted["good"], tuple(fitted["g"]), tuple(fitted["b"]))


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  least: float = 0.5) -> DataFrame:
    """One row per document: id, measures, votes' posterior ``p_good``, base_failed and kept.

    The text is read once: measures are checkpointed without it before fitting.
    """
    workspace_dir(docs.sparkSession)
    measured = measure(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    m = measured.select(F.col("row.id").alias(id_col), "m").checkpoint()
    votes = rule_votes(F.col("m"))
    model = fit_rules(m.select(*[v.alias(r) for r, v in votes.items()]))
    return (m.withColumn("p_good", model.posterior(votes))
            .select(id_col, "m.*", "p_good", base_failed(F.col("m")).alias("base_failed"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= least)))


def keep_good(docs: DataFrame, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The documents that pass, with their own columns; texts are measured once to fit, once to judge."""
    measured = measure(docs, text_col)
    votes = rule_votes(F.col("m"))
    model = fit_rules(measured.select(*[v.alias(r) for r, v in votes.items()]))
    passed = ~base_failed(F.col("m")) & (model.posterior(votes) >= least)
    # An exploded array, unlike a filter, is not pushed down below the measures and so not computed again there.
    return measured.select(F.explode(F.when(passed, F.array("row"))).alias("row")).select("row.*")

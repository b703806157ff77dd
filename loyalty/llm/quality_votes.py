"""Document quality by weak supervision.

Simple rules look at counts over a whole text.  Each votes for or against the
document or abstains.  How far a rule can be trusted is not set by hand:
expectation-maximisation over the combinations of votes seen in the corpus
estimates how often each rule votes which way on good and on bad documents,
and gives every combination a probability of being good.

Counting is done with DataFrame functions; only the table of vote combinations,
at most three to the power of the number of rules, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalty.llm.words import SPACE, row_key, spares_columns
from loyalty.session import reliable_checkpoint

WORD_SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: A word of letters, at most the first of them a capital, with at most one mark after it.
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])\p{L}[\p{L}&&[^\p{Lu}]]*[^\p{L}\p{N}\x20\x09-\x0D]?(?![^\x20\x09-\x0D])"

#: Counts that :func:`text_counts` adds.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_plain_words")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(words: Column) -> Column:
    """Number of words in runs of three that occur at least twice in ``words``."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda a, s: a + s)

    def repeats(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bind(
            ordered,
            lambda o: F.filter(o, lambda r, i: (r["h"] == F.get(o, i + 1)["h"]) | (r["h"] == F.get(o, i - 1)["h"])),
        )
        starts = F.sort_array(F.transform(twice, lambda r: r["i"]))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(bind(starts, covered))

    def runs(w: Column) -> Column:
        first = F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0)))
        return F.transform(first, lambda a, i: F.xxhash64(a, F.get(w, i + 1), F.get(w, i + 2)))

    return bind(words, lambda w: bind(runs(w), repeats))


def text_counts(text: Column) -> Column:
    """A struct of the :data:`COUNTS` of a text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WORD_SPACES)) != "")
    both = bind(words, lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("r")))
    line = bind(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("d")))

    def counts(b: Column) -> Column:
        values = {
            "n_words": b["w"]["n"],
            "word_chars": F.length(text) - _without(text, WORD_SPACES),
            "n_symbols": _without(text, SYMBOLS),
            "n_dup_lines": b["l"]["d"],
            "n_repeat_words": b["w"]["r"],
            "n_lines": b["l"]["n"],
            "n_marks": F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\x20\x09-\x0D]")),
            "n_plain_words": F.regexp_count(text, F.lit(PLAIN_WORD)),
        }
        return F.struct(*(v.cast("long").alias(k) for k, v in values.items()))

    return bind(F.struct(both.alias("w"), line.alias("l")), counts)


def _vote(value: Column, good: float, bad: float) -> Column:
    """1 up to ``good``, -1 from ``bad``, 0 between."""
    return F.when(value <= good, 1).when(value >= bad, -1).otherwise(0)


def rule_votes() -> list[Column]:
    """Votes on the columns of :data:`COUNTS`."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [
        _vote(F.col("n_symbols") / words, 0.02, 0.2),
        _vote(F.col("n_marks") / words, 0.3, 0.6),
        _vote(1 - F.col("n_plain_words") / words, 0.15, 0.4),
        _vote(F.abs(F.col("word_chars") / words - 6), 3, 5),
        _vote(F.col("n_repeat_words") / words, 0.1, 0.4),
    ]


def good_probabilities(
    combinations: list[tuple[tuple[int, ...], int]], rounds: int = 100
) -> dict[tuple[int, ...], float]:
    """Probability that a document with given votes is good, by expectation-maximisation.

    ``combinations`` has each tuple of votes (1, 0, -1) with its number of
    documents.  Rules are taken to err independently given the true class.  The
    start is each combination's share of votes in favour.
    """
    if not combinations:
        return {}
    good = {v: (v.count(1) + 0.5) / (v.count(1) + v.count(-1) + 1) for v, _ in combinations}
    for _ in range(rounds):
        rates = []
        for side in (lambda p: p, lambda p: 1 - p):
            total = sum(n * side(good[v]) for v, n in combinations)
            votes = [
                {x: (1 + sum(n * side(good[v]) for v, n in combinations if v[j] == x)) / (total + 3) for x in (1, 0, -1)}
                for j in range(len(combinations[0][0]))
            ]
            rates.append((total + 1, votes))
        after = {}
        for v, _ in combinations:
            a, b = (share * prod(votes[j][x] for j, x in enumerate(v)) for share, votes in rates)
            after[v] = a / (a + b)
        change = max(abs(after[v] - good[v]) for v in good)
        good = after
        if change < 1e-6:
            break
    return good


def judge_documents(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Quality verdict on every row of ``docs`` (``doc_id, text``).

    Returns ``doc_id``, the :data:`COUNTS`, ``base_failed`` (under 50 words, or
    more than half of them in repeated runs of three), ``good_probability``,
    ``kept`` and the row key ``_row``.  Null and empty texts have no words and
    fail.  Equal rows get equal verdicts.
    """
    counted = docs.select("doc_id", row_key("doc_id", "text").alias("_row"), text_counts(F.col("text")).alias("_c"))
    counted = counted.select("doc_id", "_row", "_c.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    voted = reliable_checkpoint(
        counted.select("*", F.array(*rule_votes()).alias("_votes"), failed.alias("base_failed"))
    )
    seen = [(tuple(r["_votes"]), r["count"]) for r in voted.groupBy("_votes").count().collect()]
    fitted = [(list(v), p) for v, p in good_probabilities(sorted(seen)).items()]
    verdicts = docs.sparkSession.createDataFrame(fitted, "_votes array<int>, good_probability double")
    kept = ~F.col("base_failed") & (F.col("good_probability") >= threshold)
    return (
        voted.join(F.broadcast(verdicts), "_votes").withColumn("kept", kept).drop("_votes")
    )


@spares_columns
def keep_good_documents(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, with all their columns."""
    kept = judge_documents(docs, threshold).where("kept").select("_row")
    return docs.withColumn("_row", row_key("doc_id", "text")).join(kept, "_row", "left_semi").drop("_row")

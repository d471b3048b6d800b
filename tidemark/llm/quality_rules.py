"""Quality rules as weak supervision.

Each rule looks at one number of a text and votes good, votes bad or abstains.
How far each rule can be trusted is estimated without labels, by expectation
maximisation over how often each combination of votes occurs. A text is kept if
its votes make good quality more likely than not. All work on texts is done by
SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import BREAK_PATTERN, WORD_BREAKS, documents, stored

GOOD, BAD = 1, -1
ROUNDS = 50
#: Texts with fewer words, or more than this share of words in repeated three-word windows, fail outright.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: rule: (good if the number is at most, bad if it is over); between the two the rule abstains.
RULES = {
    "symbols_per_word": (0.02, 0.1),
    "non_letter_share": (0.06, 0.1),
    "exclamations_per_word": (0.02, 0.2),
    "capital_share": (0.12, 0.4),
    "repeated_word_share": (0.15, 0.4),
    "duplicate_line_share": (0.1, 0.3),
    "word_length_error": (2.5, 5.0),
    "words_per_sentence_end": (60.0, 200.0),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in ``words``, the first ones included."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def twice(windows: Column) -> Column:
        same = lambda x, other: F.coalesce(x["window"] == other["window"], F.lit(False))
        found = F.filter(windows, lambda x, i: same(x, F.get(windows, i - 1)) | same(x, F.get(windows, i + 1)))
        return let(F.sort_array(F.transform(found, lambda x: x["at"])), covered)

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("window"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(F.sort_array(placed), twice))

    def windows(w: Column) -> Column:
        starts = F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0)))
        return let(F.transform(starts, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))), count)

    return let(words, windows)


def measure_texts(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add the counts n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, and base_failed, to each row.

    A null text counts as empty. Columns of these names in ``docs`` are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.trim(text, F.lit(WORD_BREAKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BREAK_PATTERN))
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(WORD_BREAKS)) != "")
    numbers = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    line_counts = let(lines, lambda x: F.struct(F.size(x).alias("lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again")))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    measured = docs.withColumns({"_words": numbers, "_lines": line_counts, "n_symbols": count(r"[#*$%&|<>]")})
    measured = measured.withColumns(
        {
            "n_words": F.col("_words.n_words"),
            "word_chars": F.col("_words.word_chars"),
            "n_dup_lines": F.col("_lines.again"),
            "n_repeat_words": F.col("_words.n_repeat_words"),
        }
    )
    n, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    shares = F.struct(
        (F.col("n_symbols") / n).alias("symbols_per_word"),
        (1 - count(r"[\p{L}\p{M}\p{N}]") / chars).alias("non_letter_share"),
        (count("!") / n).alias("exclamations_per_word"),
        (count(r"\p{Lu}") / chars).alias("capital_share"),
        (F.col("n_repeat_words") / n).alias("repeated_word_share"),
        (F.col("n_dup_lines") / F.greatest("_lines.lines", F.lit(1))).alias("duplicate_line_share"),
        F.abs(F.col("word_chars") / n - 6).alias("word_length_error"),
        (n / F.greatest(count(r"[.?!…。؟।]"), F.lit(1))).alias("words_per_sentence_end"),
    )
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return measured.withColumns({"base_failed": failed, "_shares": shares}).drop("_words", "_lines")


def vote(measured: DataFrame) -> DataFrame:
    """Add the votes, an array in the order of ``RULES``: 1 good, -1 bad, 0 abstains."""
    votes = [
        F.when(F.col(f"_shares.{rule}") <= good, GOOD).when(F.col(f"_shares.{rule}") > bad, BAD).otherwise(0)
        for rule, (good, bad) in RULES.items()
    ]
    return measured.withColumn("votes", F.array(*votes)).drop("_shares")


def fit_accuracies(patterns: dict[tuple[int, ...], int]) -> tuple[float, list[tuple[dict[int, float], dict[int, float]]]]:
    """Expectation maximisation over vote patterns and the number of texts with each.

    Returns the share of good texts and, per rule, how likely each vote is on
    good and on bad texts. It starts by doubting every text with a bad vote: few
    kinds of poor text trip more than one rule.
    """
    good = {p: 0.02 if BAD in p else 0.99 for p in patterns}
    share, chances = 0.5, []
    for _ in range(ROUNDS):
        total, sure = sum(patterns.values()), sum(n * good[p] for p, n in patterns.items())
        share = (sure + 1) / (total + 2)
        chances = []
        for r in range(len(RULES)):
            by_vote = {v: [sum(n * g for p, n in patterns.items() if p[r] == v for g in [good[p] if side else 1 - good[p]]) for side in (1, 0)] for v in (GOOD, 0, BAD)}
            # A few imagined right votes keep each rule pointing the way it is meant.
            on_good = {v: (by_vote[v][0] + {GOOD: 2, 0: 1, BAD: 0.5}[v]) / (sure + 3.5) for v in by_vote}
            on_bad = {v: (by_vote[v][1] + {GOOD: 0.5, 0: 1, BAD: 2}[v]) / (total - sure + 3.5) for v in by_vote}
            chances.append((on_good, on_bad))
        good = {p: 1 / (1 + math.exp(-_log_odds(p, share, chances))) for p in patterns}
    return share, chances


def _log_odds(votes: tuple[int, ...], share: float, chances: list) -> float:
    odds = math.log(share / (1 - share)) + sum(math.log(g[v] / b[v]) for v, (g, b) in zip(votes, chances, strict=True) if v)
    return max(-500.0, min(500.0, odds))


def judge_texts(docs: DataFrame, keep_text: bool = True, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every row of ``docs`` with its counts, votes, quality (posterior probability that it is good) and kept.

    Rows that fail outright are never kept. Null and empty texts have no words
    and fail. Repeated rows are judged alike; an empty table gives no rows.
    Texts are measured once; ``text`` is left out unless ``keep_text``.
    """
    voted = vote(measure_texts(docs, least_words))
    voted = stored(voted if keep_text else voted.drop("text"), "quality_votes")
    found = voted.where(~F.col("base_failed")).groupBy("votes").count().collect()  # at most three to the number of rules
    share, chances = fit_accuracies({tuple(r["votes"]): r["count"] for r in found})
    odds = F.lit(math.log(share / (1 - share)))
    for r, (on_good, on_bad) in enumerate(chances):
        weight = {v: math.log(on_good[v] / on_bad[v]) for v in (GOOD, BAD)}
        odds += F.when(F.get("votes", F.lit(r)) == GOOD, weight[GOOD]).when(F.get("votes", F.lit(r)) == BAD, weight[BAD]).otherwise(0.0)
    judged = voted.withColumn("quality", 1 / (1 + F.exp(-odds)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all stored documents by the quality rules."""
    return judge_texts(documents(spark, data_dir), keep_text=False)

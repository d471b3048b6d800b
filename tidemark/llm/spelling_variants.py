"""Groups words with those they are probably a misspelling of.

Two words are near if one inserted, deleted or replaced letter tells them apart.
Letters are hashed to a few symbols, which keeps such pairs near or makes them
equal. So the full one-edit neighbourhoods of the reduced words, over a small
alphabet, lead to all near words; the pairs that meet are then compared letter by
letter.

Stored words are several times larger in memory than their files let Spark expect.
So joins ask for a sort-merge join, which never gathers the words on the driver.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import map_arrow, stored

#: Latin letters of words.
LETTERS = "[A-Za-zÀ-ÿ]"
RUNS = re.compile(f"{LETTERS}+")
#: Parts of a long text that don't split a word.
_PARTS = re.compile(f"(?s:.{{1,1000000}}){LETTERS}*")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
#: What letters are hashed to: the first few of these.
SYMBOLS = string.ascii_lowercase


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: Counter[str] = Counter()
        for text in batch["text"]:
            for part in _PARTS.finditer(text.as_py() or ""):
                found.update(RUNS.findall(part[0]))
        words: Counter[str] = Counter()
        for run, n in found.items():
            words[run.lower() if run.isascii() else run.translate(_LOWER)] += n
        yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """All words of the whole texts with A-Z in lower case, and how often each occurs (``word, n``).

    Null texts have none. Tasks add up their counts before anything is shuffled.
    """
    counts = map_arrow(docs.select(F.col("text").cast("string").alias("text")), _count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def reduced(word: Column, symbols: str) -> Column:
    """The word with each letter hashed to one of ``symbols``."""
    return F.array_join(F.transform(F.split(word, ""), lambda letter: F.substring(F.lit(symbols), F.pmod(F.ascii(letter), F.lit(len(symbols))) + 1, F.lit(1))), "")


def neighbourhood(word: Column, symbols: str) -> Column:
    """Hashes of the reduced word and of the strings over ``symbols`` one edit away that are shorter or come after it.

    Those that are longer or come before it have this word in their own
    neighbourhood, so two words one edit apart meet in exactly one of the two.
    """

    def edits(place: Column) -> Column:
        before, letter = F.substring(word, F.lit(1), place - 1), F.substring(word, place, F.lit(1))
        after = F.substring(word, place + 1, F.length(word))
        replaced = F.transform(F.filter(F.array(*map(F.lit, symbols)), lambda s: s > letter), lambda s: F.xxhash64(F.concat(before, s, after)))
        return F.concat(replaced, F.array(F.xxhash64(F.concat(before, after))))

    return F.array_distinct(F.concat(F.array(F.xxhash64(word)), F.flatten(F.transform(F.sequence(F.lit(1), F.length(word)), edits))))


def near_words(words: DataFrame, symbols: str) -> DataFrame:
    """All ordered pairs of near words: ``word, near, near_n``. ``words`` has each ``word`` once, with its count ``n``."""
    coded = words.withColumn("code", reduced(F.col("word"), symbols))
    asking = coded.select("word", "n", F.explode(neighbourhood(F.col("code"), symbols)).alias("key"), "code")
    found = coded.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.xxhash64("code").alias("key"), F.col("code").alias("near_code"))
    once = (F.col("code") != F.col("near_code")) | (F.col("word") < F.col("near"))
    pairs = asking.join(found.hint("merge"), "key").where(once & (F.levenshtein("word", "near", 1) == 1))
    ends = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(ends))


def last_forms(links: DataFrame) -> DataFrame:
    """Follow ``word`` to ``root`` until no root has one of its own. Each round doubles the steps taken; links have no cycles."""
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = stored(
            links.join(further.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            "spelling_roots",
        )
        if links.where("moved").isEmpty():
            return links.drop("moved")


def spelling_variants(counts: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Find the usual form of every frequent word.

    ``counts`` has ``word`` and ``n``; repeated words are added up, and null ones
    and other columns left out. Words of at least ``least_length`` letters that
    occur ``least_count`` times take part. A word's form is its most frequent
    near word (of equal ones the first by code points) if that occurs at least
    ``times`` (over 1) as often; its root is the last word that forms lead to,
    or the word itself. Returns word, form, root, n, n_near and form_n.
    """
    words = counts.where(F.length("word") >= least_length).groupBy("word").agg(F.sum("n").cast("long").alias("n")).where(F.col("n") >= least_count)
    words = stored(words, "spelling_words")
    # As many symbols as give the shortest words about as many reduced forms as there are words.
    symbols = SYMBOLS[: max(4, math.ceil(words.count() ** (1 / max(1, least_length))))]
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form")))
    nearest = near_words(words, symbols).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = words.join(nearest.hint("merge"), "word", "left")
    usual = -F.col("best.minus_n") >= times * F.col("n")
    known = stored(
        known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.minus_n")).alias("form_n")),
        "spelling_forms",
    )
    roots = last_forms(known.where("form is not null").select("word", F.col("form").alias("root")))
    return known.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

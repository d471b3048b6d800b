"""Spelling variants against a comparison of all pairs of words."""

import random

from hypothesis import given
from hypothesis import strategies as st

from tidemark.llm.spelling_variants import near_words, spelling_variants, word_counts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, length, least, times):
    n = {w: c for w, c in counts.items() if len(w) >= length and c >= least}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if n[b] >= times * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_variants_match_all_pairs(spark):
    # Made-up words over few letters, so that many are near each other; counts vary to give chains.
    rng = random.Random(3)
    words = {"".join(rng.choices("abcéÿ", k=rng.randint(3, 6))): rng.choice([1, 5, 5, 26, 130, 700, 3600]) for _ in range(500)}
    rows = [(w, c, "x") for w, c in words.items()] + [(None, 9, "x"), ("", 9, "x")]
    for length, least, times in ((3, 5, 5), (4, 1, 2)):
        found = spelling_variants(spark.createDataFrame(rows, "word string, n long, code string"), length, least, times)
        assert {tuple(r) for r in found.collect()} == expected(words, length, least, times)
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_repeated_words_are_added_up(spark):
    found = spelling_variants(spark.createDataFrame([("letters", 3), ("letters", 3)], "word string, n long"))
    assert [tuple(r) for r in found.collect()] == [("letters", None, "letters", 6, 0, None)]


def test_words_of_whole_texts(spark):
    # The long text has its words across the parts that are taken at a time.
    long = "Größe, wörd " * 200_000
    docs = spark.createDataFrame([(1, long), (2, None), (3, ""), (4, "ÉTÉ Été it's x²")], "doc_id long, text string")
    found = {r.word: r.n for r in word_counts(docs).collect()}
    assert found == {"größe": 200_000, "wörd": 200_000, "ÉtÉ": 1, "Été": 1, "it": 1, "s": 1, "x": 1}


@given(st.text("ab", max_size=5), st.text("ab", max_size=5))
def test_the_plain_comparison_is_symmetric(a, b):
    assert one_edit(a, b) == one_edit(b, a)


def test_words_are_never_gathered_on_the_driver(spark):
    """Files of words are small next to the words in memory, so their size must not invite a broadcast."""
    words = spark.createDataFrame([("kitten", 50), ("kiten", 5), ("mitten", 60)], "word string, n long")
    for frame in (near_words(words, "abcd"), spelling_variants(words)):
        assert "Broadcast" not in frame._jdf.queryExecution().executedPlan().toString()

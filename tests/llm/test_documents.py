"""Training-data operators on small made-up documents, against plain versions of the same rules."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import fingerprints, language_model, near_duplicates, packing, piece_encoding, quality_classifier, quality_rules, repeated_text, token_files
from tidemark.llm.common import tokenizer_file
from tidemark.session import new_run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, quality string, score string"


def invented_words(n, seed):
    """Invented prose for these tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ren", "é", "tu", "."], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Odd and repeated rows: nulls, blanks, equal ids, equal texts, a near copy, a shared passage, a periodic and a long text."""
    base, passage = invented_words(300, 1), invented_words(60, 2)
    near = base.split(" ")
    near[150] = "changed"
    texts = [base, " ".join(near), base, "", None, " \n\t ", "one", "two words", invented_words(80, 3) + passage, passage + invented_words(90, 4)]
    texts += ["be " * 200, "a b\x1c c <|endoftext|> 中文 😀", invented_words(6000, 5), "x" * 3000, "line again\n" * 30 + "end"]
    return [*enumerate(texts), (None, "no id here"), (6, "one"), (7, "same id, other text")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "q", "s") for r in rows], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def bag(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_repeated_text_is_removed_byte_by_byte(docs, rows, empty):
    length, texts = 200, [(t or "").encode() for _, t in rows]
    times = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    expected = Counter()
    for (doc_id, _), text in zip(rows, texts):
        gone = np.zeros(len(text) + 1, int)
        for i in range(len(text) - length + 1):
            if times[text[i : i + length]] > 1:
                gone[i] += 1
                gone[i + length] -= 1
        gone = np.cumsum(gone[:-1]) > 0 if text else np.zeros(0, bool)
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = len(re.findall("1+", "".join("01"[g] for g in gone.astype(int))))
        expected[doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()] += 1
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert bag(repeated_text.remove_repeats(docs), *columns) == expected
    assert repeated_text.remove_repeats(empty, keep_text=True).count() == 0


def test_repeated_text_keeps_columns_of_any_name(docs):
    named = docs.withColumns({c: F.lit(c) for c in ("key", "spans", "row", "run", "n_bytes")})
    got = repeated_text.remove_repeats(named, keep_text=True)
    assert got.columns == ["doc_id", "quality", "score", "key", "spans", "row", "run", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"]
    assert {tuple(r) for r in got.select("key", "spans", "row", "run").distinct().collect()} == {("key", "spans", "row", "run")}
    columns = ["doc_id", "n_bytes", "kept_sha256"]
    assert bag(got, *columns) == bag(repeated_text.remove_repeats(docs), *columns)


def test_runs_with_one_hash_but_other_bytes_do_not_repeat(docs, monkeypatch):
    columns = ["doc_id", "n_removed", "kept_sha256"]
    expected = bag(repeated_text.remove_repeats(docs), *columns)
    cut = repeated_text.cut_runs

    def collide(*args):
        gram, run, *rest = cut(*args)
        return gram, np.zeros_like(run), *rest

    monkeypatch.setattr(repeated_text, "cut_runs", collide)
    assert bag(repeated_text.remove_repeats(docs), *columns) == expected


def test_strings_counted_by_hash_give_the_same_result(docs, monkeypatch):
    columns = ["doc_id", "n_removed", "kept_sha256"]
    sorted_ = bag(repeated_text.remove_repeats(docs), *columns)
    monkeypatch.setattr(repeated_text, "SORTED_RUNS", 0)
    assert bag(repeated_text.remove_repeats(docs), *columns) == sorted_


def test_suffixes_are_sorted_by_their_bytes():
    text = np.frombuffer(b"abababababababcabababababababd" * 3, np.uint8)
    starts = np.arange(len(text) - 20)
    order = repeated_text.suffix_order(text, repeated_text.PrefixHashes(text), starts, 20)
    strings = [text[i : i + 20].tobytes() for i in order]
    assert strings == sorted(strings) and sorted(order) == starts.tolist()


def test_rules_count_words_lines_and_repeats(docs, rows, empty):
    expected = Counter()
    for doc_id, text in rows:
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        times, again = Counter(zip(words, words[1:], words[2:])), set()
        for i, window in enumerate(zip(words, words[1:], words[2:])):
            if times[window] > 1:
                again |= {i, i + 1, i + 2}
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        symbols = sum(c in "#*$%&|<>" for c in text)
        expected[doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again), failed] += 1
    judged = quality_rules.judge_texts(docs)
    assert bag(judged, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected
    assert judged.where("base_failed and kept").count() == 0
    assert quality_rules.judge_texts(empty).count() == 0


def test_rules_reject_texts_of_symbols_without_labels(spark):
    good = [(i, invented_words(120, i).replace("é", "e") + ".") for i in range(60)]
    bad = [(100 + i, " ".join(w + "***" for w in invented_words(120, 100 + i).split())) for i in range(8)]
    judged = quality_rules.judge_texts(spark.createDataFrame(good + bad, "doc_id long, text string"))
    assert {r.doc_id for r in judged.where("kept").collect()} == {i for i, _ in good}


def test_packing_places_every_id_once(docs, rows, empty):
    path, size = tokenizer_file("word_bpe_49k.json"), 64
    pieces = packing.pack_documents(docs, path, end_id=1, size=size).collect()
    tokenizer = Tokenizer.from_file(path)
    whole = Counter()
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for at in range(0, len(ids), size):
            whole[doc_id, at, len(ids[at : at + size]), zlib.crc32(ids[at : at + size].tobytes()), len(ids)] += 1
    assert Counter((p.doc_id, p.start, p.length, p.ids_crc32, p.doc_tokens) for p in pieces) == whole
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= size
    assert packing.pack_documents(empty, path, end_id=1).count() == 0


def test_lengths_are_packed_tightly():
    rng = random.Random(3)
    lengths = Counter(min(2048, int(rng.lognormvariate(6, 1)) + 1) for _ in range(20_000))
    places = packing.place_lengths(lengths, 2048)
    sequences = {first + i for _, low, high, first, _ in places for i in range(high - low)}
    assert sum(n * k for n, k in lengths.items()) / (2048 * len(sequences)) > 0.98


def test_classifier_learns_held_out_labels_and_takes_odd_rows(spark, docs, empty):
    texts = [(i, invented_words(100, i) if i % 4 else " ".join(["loop"] * 100), None, None) for i in range(400)]
    made, labels = spark.createDataFrame(texts, COLUMNS), spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, quality int")
    trees = quality_classifier.fit_quality(made, labels)
    scored = quality_classifier.score_quality(made, trees).where("held_out").join(labels.withColumnRenamed("quality", "label"), "doc_id")
    assert scored.count() > 50 and scored.where("predicted != label").count() == 0
    odd = quality_classifier.score_quality(docs, trees)
    assert odd.where("score between 0 and 1").count() == docs.count() and "quality" in odd.columns
    unlabelled = quality_classifier.fit_quality(docs, labels.limit(0))
    assert quality_classifier.score_quality(docs, unlabelled).select("score").distinct().count() == 1
    assert quality_classifier.score_quality(empty, trees).count() == 0


def test_model_scores_beat_plain_frequencies_on_held_out_texts(docs, rows, empty):
    scored = language_model.score_texts(docs)
    tokens = [(i, [*(t or "").encode().lower().split(), b""]) for i, t in rows]
    held = lambda i: zlib.crc32(b"" if i is None else str(i).encode()) % 5 == 1
    times = Counter(w for i, t in tokens if not held(i) for w in t)
    total = sum(times.values())
    base = lambda t: round(float(sum(np.log10((times[w] + 0.5) / (total + 0.5 * (len(times) + 1))) for w in t)), 4)
    expected = Counter((i, held(i), len(t), sum(w in times for w in t), total, base(t)) for i, t in tokens)
    assert bag(scored, "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", F.round("base_score", 4)) == expected
    assert scored.where("held_out and n_tokens > 50 and score < base_score").count() == 0
    assert language_model.score_texts(empty).count() == 0


def test_filter_gives_back_quantised_counts():
    keys, counts = np.arange(1, 5001, dtype=np.uint64), np.random.default_rng(1).integers(1, 10**6, 5000)
    held = language_model.CountFilter.build(keys, language_model.level(counts))
    found = held.counts(keys)
    assert (np.abs(np.log(found / counts)) < np.log(language_model.STEP)).mean() > 0.99
    assert (held.counts(keys + np.uint64(10**6)) > 0).mean() < 0.01


def test_filter_grows_with_its_entries():
    sizes = [len(language_model.CountFilter.build(np.arange(n, dtype=np.uint64), np.ones(n, int)).bits) for n in (1000, 16_000, 256_000)]
    assert sizes[1] == 16 * sizes[0] and sizes[2] == 16 * sizes[1]


def test_model_scores_do_not_depend_on_the_number_of_segments(docs, monkeypatch):
    whole = bag(language_model.score_texts(docs), "doc_id", "n_tokens", F.round("base_score", 4))
    one = sum(r.score for r in language_model.score_texts(docs).collect())
    monkeypatch.setattr(language_model, "SEGMENT_TOKENS", 500)
    split = language_model.score_texts(docs)
    assert bag(split, "doc_id", "n_tokens", F.round("base_score", 4)) == whole
    assert sum(r.score for r in split.collect()) == pytest.approx(one, rel=0.01)


def test_model_scores_know_the_order_of_rare_words(spark):
    # Invented words, all equally frequent.
    words = [f"w{i}" for i in range(3000)]
    learnt = [i for i in range(60) if zlib.crc32(str(i).encode()) % 5 != 1]
    made = [(i, " ".join(words)) for i in learnt[:30]] + [(learnt[30], " ".join(words[::-1]))]
    scores = {r.doc_id: r.score for r in language_model.score_texts(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert scores[learnt[0]] > scores[learnt[30]] + 1000


def test_model_is_built_without_gathering_words(docs, monkeypatch):
    gathered = []
    for name in ("toArrow", "collect"):
        fetch = getattr(type(docs), name)
        monkeypatch.setattr(type(docs), name, lambda df, fetch=fetch: gathered.append(fetch(df)) or gathered[-1])
    assert language_model.score_texts(docs).count() == docs.count()
    assert sum(map(len, gathered)) <= 10


def test_token_files_round_trip(spark, docs, rows, empty):
    path, folder = tokenizer_file("byte_bpe_50k.json"), new_run_dir(spark, "token_test")
    token_files.write_tokens(docs, folder, path, end_id=0)
    tokenizer = Tokenizer.from_file(path)
    found = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r.start)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    assert [r.doc_id for r in found] == [i for i, _ in ordered]
    start = 0
    for row, (_, text) in zip(found, ordered, strict=True):
        assert row.ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] and row.start == start
        start += len(row.ids)
    token_files.write_tokens(empty, folder + "-empty", path, end_id=0)
    assert token_files.read_tokens(spark, folder + "-empty").count() == 0


def test_fingerprints_survive_edits_and_are_found(spark, docs, rows, empty):
    keyed = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    prints = {r.doc_id: r.fingerprint for r in fingerprints.add_fingerprints(keyed, ["doc_id"], "text", "fingerprint").collect()}
    bits = lambda a, b: sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(a, b))
    assert prints[0] == prints[2] and prints[3] == prints[4] == prints[5]
    assert bits(prints[0], prints[1]) < 20 < bits(prints[0], prints[12])
    made = [[0, 0], [0b111, 0], [7, 1 << 63], [-1, -1], [0, 0]]
    made = [[x - (1 << 64) if x >= 1 << 63 else x for x in p] for p in made]
    table = spark.createDataFrame([(p,) for p in made], "fingerprint array<long>")
    pairs = {(tuple(r["query"]), tuple(r["found"]), r["distance"]) for r in fingerprints.near_fingerprints(table, table, 3).collect()}
    assert pairs == {(tuple(a), tuple(b), bits(a, b)) for a in made for b in made if bits(a, b) <= 3}


def test_edited_texts_take_their_end_from_the_next_document(docs, rows, empty):
    ordered = [t or "" for _, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode()))]
    following = ordered[1:] + ordered[:1]
    expected = Counter((t, t[: len(t) - len(t) // 4] + n[: len(t) // 4]) for t, n in zip(ordered, following))
    assert bag(fingerprints.edited_texts(docs), "text", "edited") == expected
    assert fingerprints.edited_texts(empty).count() == 0


def test_pieces_match_the_library(docs, rows, empty):
    found = piece_encoding.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
    assert found.where("not agreed").count() == 0 and found.count() == len(rows)
    texts = {i: t for i, t in rows if i is not None and i not in (6, 7)}
    assert all(r.decoded == (texts[r.doc_id] or "") for r in found.collect() if r.doc_id in texts)
    assert piece_encoding.encode_pieces(empty, tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_words_merge_alike_with_both_agendas_and_texts_match_the_library():
    encoder = piece_encoding.PieceEncoder(tokenizer_file("piece_bpe_32k.model"))
    rng = random.Random(5)
    signs = "aaeeinrst   ▁.é中ไ\x00\t\U0001f600"  # texts made up for this test, long words among them
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 90))) for _ in range(500)] + [" ", "a ", "  a", "▁", "<s> </s>", "mississippi" * 50]
    found, agreed = encoder.encode_all([*texts, None])
    assert all(agreed) and [x.tolist() for x in found] == encoder.model.encode([*texts, ""], add_bos=True, add_eos=True)
    assert all(encoder._merge_short(w) == encoder._merge_long(w) for w in [*encoder.known, "▁" + "mississippi" * 50])


def test_near_duplicates_match_all_pairs(spark, empty):
    rng, made = random.Random(9), []
    for group in range(12):
        base = invented_words(rng.randint(1, 120), 1000 + group).split(" ")
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.random())
            made.append((len(made), " ".join(copy)))
    made += [(900, ""), (901, None), (902, " ")]
    sets = {i: {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if (w := (t or "").encode().lower().split()) else set() for i, t in made}
    label = {i: i for i in sets}
    for _ in made:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = near_duplicates.near_duplicates(spark.createDataFrame(made, "doc_id long, text string"), width=4)
    assert bag(found, "doc_id", "n_shingles", "component_id", "kept") == Counter((i, len(s), label[i], label[i] == i) for i, s in sets.items())
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_parts_of_a_large_group_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 5)
    rng, base = random.Random(4), invented_words(60, 77).split(" ")
    made = []
    for i in range(60):  # made-up copies with up to four changed words: some are linked, some just not
        copy = list(base)
        for _ in range(rng.randint(1, 4)):
            copy[rng.randrange(len(copy))] = f"new{i % 20}"
        made.append((i, " ".join(copy)))
    sets = [{tuple(w[k : k + 4]) for k in range(len(w) - 3)} for w in (t.lower().split() for _, t in made)]
    label = list(range(60))
    for _ in made:
        for a in range(60):
            for b in range(60):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = near_duplicates.near_duplicates(spark.createDataFrame(made, "doc_id long, text string"), width=4)
    assert 1 < len(set(label)) < 60
    assert bag(found, "doc_id", "component_id") == Counter(enumerate(label))


def test_near_duplicates_take_odd_rows(docs, rows):
    found = near_duplicates.near_duplicates(docs)
    assert found.count() == len(rows) and found.where("doc_id in (1, 2) and component_id = 0 and not kept").count() == 2

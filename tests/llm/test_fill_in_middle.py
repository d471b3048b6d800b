"""Rearranged texts against plain slicing, and exact round trips. The texts are made up for the test."""

import hashlib
import random

import numpy as np

from tidemark.llm.fill_in_middle import ChunkMemory, CutText, chunk_ends, fill_in_middle, restored_text

TEXTS = {
    1: "Plain words and more of them. " * 40,
    2: None,
    3: "",
    4: "é",
    5: "日本語のテキスト🙂" * 300,
    6: "a" * 70_000,
    7: "already <S> marked",
    8: "<P",
    9: "shared passage, " * 200 + "one end",
    10: "shared passage, " * 200 + "another end",
    11: "two\nlines<M",
}


def expected(doc_id, text, seed, plain, spm):
    text = text or ""
    n, digest = len(text), hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 100 - plain:
        return doc_id, n, "plain", None, None, text
    a, b = sorted(x % (n + 1) for x in h[:2])
    if h[3] % 100 < spm:
        return doc_id, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_all_rows_match_plain_slicing_and_can_be_restored(spark):
    rows = [(i + 100 * k, t, "x") for k in range(8) for i, t in TEXTS.items()] + [(None, "no id", "x"), (1, TEXTS[1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    for seed, plain, spm in ((1, 10, 20), (2, 0, 100)):
        found = fill_in_middle(docs, seed, plain, spm).withColumn("restored", restored_text("output", "form")).collect()
        want = sorted((expected(i, t, seed, plain, spm) for i, t, _ in rows), key=str)
        assert sorted((tuple(r)[:6] for r in found), key=str) == want
        texts = {i: t or "" for i, t, _ in rows}
        assert all(r.restored == texts[r.doc_id] for r in found)
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_chunks_follow_content_and_cuts_are_exact_everywhere():
    text = "".join(random.Random(1).choices("abcdefü ", k=9000)).encode()
    ends = chunk_ends(np.frombuffer(text, np.uint8))
    moved = chunk_ends(np.frombuffer(b"other start " + text, np.uint8)) - 12
    assert len(ends) > 5 and set(ends) <= set(moved)
    cut = CutText(text, ChunkMemory())
    plain = text.decode()
    assert all(cut.place(k) == len(plain[:k].encode()) for k in range(0, len(plain) + 1, 37))


def test_markers_across_chunks_are_found():
    text = "".join(random.Random(2).choices("abcdef ", k=9000)).encode()
    for end in chunk_ends(np.frombuffer(text, np.uint8))[:20].tolist():
        for k in range(4):
            assert CutText(text[: end - k] + b"<M>" + text[end - k :], ChunkMemory()).marked

"""Chat formatting on made-up conversations."""

from tidemark.llm.chat_format import collapse_snapshots, render


def test_only_the_longest_snapshot_stays(spark):
    # Invented chat turns.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 0, "user", "hi"), (3, 1, "assistant", "hello")]
    turns += [(4, 0, "user", "hi"), (4, 1, "assistant", None), (5, 0, None, "hi"), (2, 1, "assistant", "hello"), (None, 0, "user", "lost")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    kept = {r.conv_id: r.text for r in collapse_snapshots(rows).select("conv_id", render("turns").alias("text")).collect()}
    assert kept == {
        2: "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n",
        4: "<|user|>\nhi<|end|>\n<|assistant|>\n<|end|>\n",
        5: "<||>\nhi<|end|>\n",
    }
    assert collapse_snapshots(rows.limit(0)).count() == 0

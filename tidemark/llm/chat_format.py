"""Chat formatting with collapse of cumulative snapshots.

Chat logs often store a conversation again after each turn. A rolling hash over
the turns tells which conversations are the beginning of a longer one; only the
longest are kept and rendered. All of it is done by SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import read_table

#: What a rendered turn looks like.
TURN = "<|{role}|>\n{text}<|end|>\n"


def turn_hashes(turns: Column) -> Column:
    """One hash per turn, of all turns up to it: role and text with their lengths, and the hash before."""
    step = lambda so_far, t: F.sha2(
        F.concat_ws(":", F.coalesce(F.try_element_at(so_far, F.lit(-1)), F.lit("")), F.length(t["role"]), t["role"], t["text"]), 256
    )
    return F.aggregate(turns, F.array().cast("array<string>"), lambda so_far, t: F.concat(so_far, F.array(step(so_far, t))))


def collapse_snapshots(conversations: DataFrame) -> DataFrame:
    """Conversations that no other one continues: conv_id, turns, and the hash of all turns.

    Input rows are turns: conv_id, turn, role, text. Turns are ordered by turn,
    then role and text; repeated rows count once; null roles and texts count as
    empty; turns without a conv_id are left out. Of equal conversations the one
    with the smallest id stays.
    """
    clean = lambda c: F.coalesce(c, F.lit("")).alias(c)
    rows = conversations.where("conv_id is not null").select("conv_id", F.struct("turn", clean("role"), clean("text")).alias("t"))
    # collect_set drops repeated turns in each task, so a much repeated one isn't gathered; a conversation is one value anyway.
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_set("t")).alias("turns")).withColumn("hashes", turn_hashes(F.col("turns")))
    whole = whole.withColumn("whole_hash", F.try_element_at("hashes", F.lit(-1)))
    shorter = whole.select(F.explode(F.slice("hashes", 1, F.size("hashes") - 1)).alias("whole_hash")).distinct()
    first = whole.groupBy("whole_hash").agg(F.min("conv_id").alias("conv_id"))
    kept = first.join(shorter, "whole_hash", "left_anti")
    return whole.select("conv_id", "turns").join(kept, "conv_id")


def render(turns: Column) -> Column:
    """The turns as one text, each with its role."""
    before, between, after = TURN.replace("{text}", "{role}").split("{role}")
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(before), t["role"], F.lit(between), t["text"], F.lit(after))), "")


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored conversations that no longer one contains, as training texts."""
    kept = collapse_snapshots(read_table(spark, data_dir, "conversations"))
    return kept.select("conv_id", F.size("turns").alias("n_turns"), "whole_hash", render(F.col("turns")).alias("text"))

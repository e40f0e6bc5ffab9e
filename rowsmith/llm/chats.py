"""Render logged conversations as training texts, each conversation once.

A chat client that sends the whole history with every request leaves one log
entry per turn, each a prefix of the next. Rolling hashes of the turns give
every prefix a key, and an anti-join drops each conversation whose key is the
prefix of a longer one. Of equal conversations the smallest conv_id stays.

Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Marks around each turn; in roles and texts, the opening of a mark is broken by a space, so that no text can pose as a turn.
START, END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|", "< |")


def maximal_chats(turns: DataFrame) -> DataFrame:
    """One text per conversation that is not the beginning of, or equal to, another.

    ``turns`` needs conv_id, turn, role and text, one row per turn; other columns
    are ignored. Repeated rows count once, and turns of one number are ordered by
    role and text. A null role is rendered as ``unknown`` and a null text as an
    empty one. Rows with a null conv_id belong to no conversation and are ignored.

    Returns conv_id, n_turns and text, in which each turn is a block of
    ``<|im_start|>role``, a line feed, its text, ``<|im_end|>`` and a line feed.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (
        turns.where("conv_id is not null")
        .select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .distinct()
        .withColumn("n", F.row_number().over(by_turn))
        .withColumn("h1", F.bit_xor(F.xxhash64("n", "role", "text")).over(so_far))
        .withColumn("h2", F.bit_xor(F.xxhash64("text", "n", "role")).over(so_far))
    )
    prefix = ["n", "h1", "h2"]
    whole = rows.groupBy("conv_id").agg(F.max(F.struct(*prefix)).alias("whole")).select("conv_id", "whole.*")
    shorter = rows.join(whole.select("conv_id", F.col("n").alias("turns")), "conv_id").where("n < turns").select(*prefix).distinct()
    kept = whole.groupBy(*prefix).agg(F.min("conv_id").alias("conv_id")).join(shorter, prefix, "left_anti").select("conv_id")

    block = F.concat(F.lit(START), _plain(F.col("role")), F.lit("\n"), _plain(F.col("text")), F.lit(END + "\n"))
    blocks = rows.join(kept, "conv_id", "left_semi").groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("n", block.alias("block")))).alias("all"))
    return blocks.select("conv_id", F.size("all").alias("n_turns"), F.array_join("all.block", "").alias("text"))

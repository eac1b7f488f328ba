"""Collapse logged chat snapshots and render the conversations that remain.

Chat front ends log a conversation again after each turn, so the log holds
every prefix of it. A rolling hash per turn identifies each prefix; a
conversation whose whole hash is a proper prefix of another one is dropped by
an anti-join, copies keep the smallest id, and only what remains is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns with their position, the conversation's length and the hash of the prefix they end.

    Rows without a conversation id belong to none and are left out; a null role
    reads ``unknown`` and a null text is empty. Repeated rows count once. Turns
    of the same number stand in the order of role and text.
    """
    clean = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).distinct()
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = clean.withColumn("position", F.row_number().over(in_order))
    return (placed
            .withColumn("low", F.bit_xor(F.xxhash64("position", "role", "text")).over(so_far))
            .withColumn("high", F.bit_xor(F.xxhash64("text", "position", "role", F.lit(1))).over(so_far))
            .withColumn("n_turns", F.count("*").over(Window.partitionBy("conv_id"))))


def maximal_conversations(numbered: DataFrame) -> DataFrame:
    """One row per conversation that prefixes no longer one: smallest id, and how many logs equal it."""
    whole = (numbered.where(F.col("position") == F.col("n_turns"))
             .groupBy("position", "low", "high")
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")))
    proper = numbered.where(F.col("position") < F.col("n_turns")).select("position", "low", "high").distinct()
    return whole.join(proper, ["position", "low", "high"], "left_anti").select("conv_id", "n_copies")


def render_chats(turns: DataFrame) -> DataFrame:
    """Render each maximal conversation as one chat-markup text.

    Returns conv_id, n_turns, n_copies (logs with exactly these turns) and text.
    """
    numbered = numbered_turns(turns)
    line = F.concat(F.lit(TURN_START), F.col("role"), F.lit("\n"), F.col("text"), F.lit(TURN_END + "\n"))
    chats = (numbered.join(maximal_conversations(numbered), "conv_id")
             .groupBy("conv_id", "n_turns", "n_copies")
             .agg(F.array_sort(F.collect_list(F.struct("position", line.alias("line")))).alias("lines")))
    return chats.select("conv_id", "n_turns", "n_copies",
                        F.array_join(F.col("lines.line"), "").alias("text"))

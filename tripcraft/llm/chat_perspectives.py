"""Render conversations once from every speaker's side, as training text for chat models.

In a speaker's rendering that speaker is the assistant and the only one whose
words are learned; everybody else is a user with a name. System turns belong
to no speaker and stay what they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm.batches import read_table

#: New turns of each part of a conversation, and turns before them that are repeated as context.
PART_TURNS = 64
CONTEXT_TURNS = 32


def rotate_perspectives(conversations: DataFrame, part_turns: int = PART_TURNS, context_turns: int = CONTEXT_TURNS) -> DataFrame:
    """One row per conversation, speaker and part: conv_id, speaker, part, n_turns, n_learned, text and learned.

    learned lists the half-open character ranges of the text that belong to the
    speaker, each with the end mark after it. Part p holds the turns numbered
    from p * part_turns on, so that a task never holds a very long conversation
    whole; most conversations are one part. Before its own turns a later part
    repeats the conversation's first system turn and the last context_turns of the
    part before, none of them learned again, so that no reply stands without what
    it answers.

    Turns follow their number; of equal numbers, role and text decide, and a
    turn without a number comes first, in part 0. A row repeated in all four
    columns is one turn. A null text is empty. A turn without a role is said by
    the user `unknown`, who is no speaker. A conversation of system turns alone
    has no speaker and gives no row. Rows without conv_id form one conversation.
    """
    role = F.nullif(F.trim("role"), F.lit(""))
    turns = conversations.select(
        "conv_id", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    speakers = turns.where("role is not null and role != 'system'").select(
        F.col("conv_id").alias("speaker_conv"), F.col("role").alias("speaker")
    ).distinct()
    own_part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0))
    among_last = F.pmod("turn", F.lit(part_turns)) >= part_turns - context_turns
    openings = turns.where("role = 'system'").groupBy(F.col("conv_id").alias("opened_conv")).agg(
        F.min(F.struct("turn", "role", "text", F.lit(False).alias("new"))).alias("opening")
    )
    parts = (
        turns.withColumn("part", F.explode(F.when(among_last, F.array(own_part, own_part + 1)).otherwise(F.array(own_part))))
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", (F.col("part") == own_part).alias("new")))).alias("turns"))
        .where(F.exists("turns", lambda turn: turn["new"]))
        .join(openings, F.col("conv_id").eqNullSafe(F.col("opened_conv")), "left")
        .withColumn(
            "turns",
            F.when(F.col("opening.turn") < F.col("turns")[0]["turn"], F.concat(F.array("opening"), "turns")).otherwise(F.col("turns")),
        )
    )

    def heading(turn: Column) -> Column:
        kind = (
            F.when(turn["role"] == F.col("speaker"), "assistant")
            .when(turn["role"] == "system", "system")
            .otherwise(F.concat(F.lit("user name="), F.coalesce(turn["role"], F.lit("unknown"))))
        )
        return F.concat(F.lit("<|im_start|>"), kind, F.lit("\n"))

    pieces = F.transform(
        "turns",
        lambda turn: F.struct(
            heading(turn).alias("heading"),
            F.concat(turn["text"], F.lit("<|im_end|>")).alias("words"),
            (turn["new"] & F.coalesce(turn["role"] == F.col("speaker"), F.lit(False))).alias("own"),
        ),
    )

    def measure(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["heading"])
        end = start + F.length(piece["words"])
        return F.struct(
            (end + 1).alias("at"),
            F.when(
                piece["own"], F.concat(state["learned"], F.array(F.struct(start.alias("start"), end.alias("end"))))
            ).otherwise(state["learned"]).alias("learned"),
        )

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("learned"))
    return (
        parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("speaker_conv")))
        .withColumn("pieces", pieces)
        .withColumn("learned", F.aggregate("pieces", begin, measure)["learned"])
        .select(
            "conv_id",
            "speaker",
            "part",
            F.size("pieces").cast("long").alias("n_turns"),
            F.size("learned").cast("long").alias("n_learned"),
            F.array_join(F.transform("pieces", lambda p: F.concat(p["heading"], p["words"], F.lit("\n"))), "").alias("text"),
            "learned",
        )
    )


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as each of its speakers would learn it."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))

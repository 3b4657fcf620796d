"""Preference pairs for training: one prompt and two masked completions.

A chosen and a rejected conversation usually share their first turns.  The
longest common prefix of turns is rendered once as the prompt; what follows
in either conversation is a completion, in which only the assistant's words
are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns that are put in order at once; longer conversations are joined from such blocks.
BLOCK_TURNS = 1000
TRAINED_ROLE = "assistant"


def _header() -> Column:
    return F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"))


def _parts() -> Column:
    """A turn as segments: the role's header is never trained on, the assistant's words are."""
    body = F.concat(F.coalesce("text", F.lit("")), F.lit("<|end|>\n"))
    trained = F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False))
    return F.array(
        F.struct(_header().alias("text"), F.lit(False).alias("trained")),
        F.struct(body.alias("text"), trained.alias("trained")),
    )


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Prompt and masked completions of each conversation that both tables hold.

    Both tables have conv_id, turn, role and text.  One row per conversation:
    conv_id, prompt (text), chosen and rejected (arrays of (text, trained) in
    order) and n_prompt_turns.

    Repeated rows count once.  Turns with the same number are one turn, their
    rows in order of role and text.  A null turn number comes before turn 0, a
    null role is rendered as ``unknown`` and never trained on, a null text is
    empty.  Equal conversations give a prompt with empty completions; rows
    with a null conv_id belong to no conversation.
    """
    columns = ["conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"), "role", "text"]
    turns = (
        chosen.select(F.lit(True).alias("is_chosen"), *columns)
        .unionByName(rejected.select(F.lit(False).alias("is_chosen"), *columns))
        .where(F.col("conv_id").isNotNull())
        .distinct()
    )
    block = F.floor(F.greatest("turn", F.lit(0)) / BLOCK_TURNS)
    # Sums of hashes compare the rows of a turn without collecting them.
    content = F.xxhash64("role", "text").cast("decimal(20,0)")
    sign = F.when(F.col("is_chosen"), 1).otherwise(-1)
    forks = (
        turns.groupBy("conv_id", "turn")
        .agg(F.sum(sign * content).alias("difference"), F.sum(sign).alias("more"), F.max("is_chosen").alias("c"), F.min("is_chosen").alias("r"))
        .groupBy("conv_id")
        .agg(
            F.min(F.when((F.col("difference") != 0) | (F.col("more") != 0), F.col("turn"))).alias("fork"),
            F.max("c").alias("in_chosen"),
            F.min("r").alias("only_chosen"),
        )
        .where(F.col("in_chosen") & ~F.col("only_chosen"))
    )
    shared = F.col("fork").isNull() | (F.col("turn") < F.col("fork"))
    part = F.when(shared, "prompt").when(F.col("is_chosen"), "chosen").otherwise("rejected")

    def segments(name: str) -> Column:
        rows = F.collect_list(F.when(F.col("part") == name, F.struct("turn", "role", "text", "parts")))
        return F.flatten(F.transform(F.array_sort(rows), lambda row: row["parts"]))

    blocks = (
        turns.join(forks, "conv_id")
        .withColumn("part", part)
        .where((F.col("part") != "prompt") | F.col("is_chosen"))
        .withColumn("parts", _parts())
        .groupBy("conv_id", block.alias("block"))
        .agg(
            F.array_join(segments("prompt")["text"], "").alias("prompt"),
            segments("chosen").alias("chosen"),
            segments("rejected").alias("rejected"),
            F.count_distinct(F.when(F.col("part") == "prompt", F.col("turn"))).alias("n_prompt_turns"),
        )
    )

    def joined(name: str) -> Column:
        return F.transform(F.array_sort(F.collect_list(F.struct("block", name))), lambda row: row[name])

    return blocks.groupBy("conv_id").agg(
        F.array_join(joined("prompt"), "").alias("prompt"),
        F.flatten(joined("chosen")).alias("chosen"),
        F.flatten(joined("rejected")).alias("rejected"),
        F.sum("n_prompt_turns").alias("n_prompt_turns"),
    )

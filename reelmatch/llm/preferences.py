"""Training records from pairs of chosen and rejected conversations.

The longest common prefix of turns is rendered once as the prompt.  What
follows in either conversation is rendered as its completion, with the
character ranges that carry loss: the words of the assistant's turns and the
end mark after them.

Turns are ordered by turn number, null numbers first, then by role and text.
A turn repeated in every column counts once.  A null role is rendered as
``unknown`` and a null text as empty.  A pair with only one side has that
side whole as prompt, and equal conversations have empty completions; both
get ``usable`` false.  Rows without a conv_id are left out, as nothing pairs
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<|", "|>\n", "<|end|>\n"


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    """One row per conversation with its turns in order, as (role, text) structs."""
    turn = F.struct(
        F.col("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = F.array_sort(F.array_distinct(F.collect_list(turn)))
    return (
        conversations.where("conv_id is not null")
        .groupBy("conv_id")
        .agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias(name))
    )


def _rendered(turns: Column) -> Column:
    return F.array_join(
        F.transform(turns, lambda t: F.concat(F.lit(START), t["role"], F.lit(BODY), t["text"], F.lit(END))), ""
    )


def _loss_ranges(turns: Column) -> Column:
    """Character ranges (start, end exclusive) of the assistant's turns in the rendered text."""
    head = len(START) + len(BODY)
    first = F.struct(
        F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("ranges")
    )

    def add(done: Column, t: Column) -> Column:
        start = done["at"] + head + F.length(t["role"])
        end = start + F.length(t["text"]) + len(END)
        spoken = F.array(F.struct(start.alias("start"), end.alias("end")))
        ranges = F.when(t["role"] == "assistant", F.concat(done["ranges"], spoken)).otherwise(done["ranges"])
        return F.struct(end.alias("at"), ranges.alias("ranges"))

    return F.aggregate(turns, first, add, lambda done: done["ranges"])


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair two tables of turns (conv_id, turn, role, text) by conv_id.

    One row per conv_id: prompt, prompt_turns, chosen and rejected completion,
    chosen_loss and rejected_loss (character ranges), and usable.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    pairs = _turns(chosen, "good").join(_turns(rejected, "bad"), "conv_id", "full_outer")
    shared = F.array_position(
        F.zip_with("good", "bad", lambda a, b: F.coalesce(a == b, F.lit(False))), False
    )
    longest = F.greatest(F.size(F.coalesce("good", none)), F.size(F.coalesce("bad", none)))
    # Position 0 says that no turn differs; a missing side leaves null.
    pairs = pairs.withColumn("same", F.when(shared > 0, shared - 1).otherwise(longest).cast("int"))
    either = F.coalesce("good", "bad")
    rest = {side: F.slice(F.coalesce(side, none), F.col("same") + 1, F.greatest(longest, F.lit(1))) for side in ("good", "bad")}
    return pairs.select(
        "conv_id",
        _rendered(F.slice(either, F.lit(1), F.col("same"))).alias("prompt"),
        F.col("same").alias("prompt_turns"),
        _rendered(rest["good"]).alias("chosen"),
        _rendered(rest["bad"]).alias("rejected"),
        _loss_ranges(rest["good"]).alias("chosen_loss"),
        _loss_ranges(rest["bad"]).alias("rejected_loss"),
        (F.size(rest["good"]) + F.size(rest["bad"]) > 0).alias("usable"),
    )

"""Rendering a conversation from the perspective of each participant.

Every speaker takes the assistant's part once: their turns are rendered as the
assistant's and are to be learned, everybody else is a named user and masked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Speakers that instruct the model and never take part themselves.
INSTRUCTIONS = ("system",)
#: Turns in one row of the result; longer conversations go on in the next part.
TURNS_PER_PART = 256


def rotate_perspectives(
    conversations: DataFrame, id: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text"
) -> DataFrame:
    """(id, assistant, part, text, learned, n_turns), by conversation and participant.

    ``text`` has the turns in order, each as ``<|im_start|>assistant`` or
    ``<|im_start|>user name=...``, a line break, what was said, ``<|im_end|>``
    and a line break. ``learned`` has the (start, end) of the characters to
    learn: what the assistant says, with its end mark. Turns with a speaker of
    INSTRUCTIONS are rendered as such and masked.

    A conversation is cut into parts of TURNS_PER_PART turn numbers, counted from its
    least, so its size doesn't matter. Later parts begin with its first instruction
    again. ``<|`` in what people say or are called becomes ``< |``, and a line break
    in a name a space, so nobody can forge a turn. Repeated rows count once; different texts for one turn number
    follow each other in the order of speaker and text. A null text is empty, a
    null speaker a user without a name, and null turn numbers come first, in part 0.
    Rows without a conversation id are left out, as are conversations in which
    nobody but INSTRUCTIONS speaks. Other columns are ignored.
    """
    turns = (
        conversations.select(
            F.col(id).alias("id"), F.col(turn).cast("long").alias("turn"), F.col(speaker).alias("speaker"),
            F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |")).alias("said"),
        )
        .where("id is not null")
        .distinct()
    )
    people = turns.where(F.col("speaker").isNotNull() & ~F.col("speaker").isin(*INSTRUCTIONS)).select("id", F.col("speaker").alias("assistant")).distinct()
    instructs = F.col("speaker").isin(*INSTRUCTIONS)
    opening = F.struct("turn", "speaker", "said")
    starts = turns.groupBy("id").agg(F.min("turn").alias("least"), F.min(F.when(instructs, opening)).alias("opening"))
    part = F.coalesce(F.floor((F.col("turn") - F.col("least")) / TURNS_PER_PART), F.lit(0))
    turns = turns.join(starts, "id").withColumn("part", part)
    again = turns.where("part > 0 AND opening IS NOT NULL").select("id", "part", "opening").distinct()
    turns = turns.select("id", "part", "turn", "speaker", "said").union(again.select("id", "part", "opening.*"))
    own = F.coalesce(F.col("speaker") == F.col("assistant"), F.lit(False))
    name = F.translate(F.replace("speaker", F.lit("<|"), F.lit("< |")), "\r\n", "  ")
    header = (
        F.when(own, "assistant")
        .when(F.col("speaker").isin(*INSTRUCTIONS), F.col("speaker"))
        .otherwise(F.concat(F.lit("user"), F.coalesce(F.concat(F.lit(" name="), name), F.lit(""))))
    )
    rendered = turns.join(people, "id").select(
        "id",
        "assistant",
        "part",
        F.struct("turn", "speaker", "said", F.concat(F.lit("<|im_start|>"), header, F.lit("\n")).alias("head"), own.alias("own")).alias("t"),
    )
    dialogues = rendered.groupBy("id", "assistant", "part").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    end = "<|im_end|>"

    def add(state, t):
        begin = state["at"] + F.length(t["head"])
        stop = begin + F.length(t["said"]) + len(end)
        span = F.array(F.struct(begin.alias("start"), stop.alias("end")))
        return F.struct((stop + 1).alias("at"), F.when(t["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["said"], F.lit(f"{end}\n"))), "")
    return dialogues.select(
        F.col("id").alias(id),
        "assistant",
        "part",
        whole.alias("text"),
        F.aggregate("turns", nothing, add, lambda s: s["spans"]).alias("learned"),
        F.size("turns").alias("n_turns"),
    )

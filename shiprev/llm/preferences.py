"""Preference pairs for training on chosen and rejected conversations.

Both conversations of a pair usually begin alike. Their longest common run of turns becomes
the prompt, rendered once, and what follows becomes two completions. Only the assistant's
words in a completion are meant to be learned, so each comes with the spans that hold them.
Every step is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _turns(conversations: DataFrame, id: str, turn: str, role: str, text: str, name: str) -> DataFrame:
    """Each conversation's turns in order, repeated rows once."""
    # Markers inside a text are broken up, so that no text can open or close a turn.
    plain = F.replace(F.coalesce(F.col(f"`{text}`"), F.lit("")), F.lit("<|im_"), F.lit("<| im_"))
    columns = F.struct(
        F.col(f"`{turn}`").alias("turn"), F.coalesce(F.col(f"`{role}`"), F.lit("user")).alias("role"), plain.alias("text")
    )
    return (
        conversations.select(F.col(f"`{id}`").alias(f"{name} id"), columns.alias("t"))
        .distinct()
        .groupBy(f"{name} id")
        .agg(F.array_sort(F.collect_list("t")).alias(name))
    )


def _opening(t: Column) -> Column:
    return F.concat(F.lit(START), t["role"], F.lit("\n"))


def _rendered(turns: Column) -> Column:
    closing = F.lit(f"{END}\n")
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), t["text"], closing)), "")


def _learned(turns: Column) -> Column:
    """Character spans of the assistant's texts, end marks included, in the rendered turns."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, t: Column) -> Column:
        start = done["at"] + F.length(_opening(t))
        end = start + F.length(t["text"]) + len(END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(t["role"] == "assistant", F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation id of either table, whose turns are rows.

    ``prompt`` holds the common first ``prompt_turns`` turns, compared by role and text.
    ``chosen`` and ``rejected`` hold the turns after them, and ``chosen_learned`` and
    ``rejected_learned`` the spans to train on in each. ``differs`` is false where both
    conversations are the same and there is nothing to prefer. A conversation missing on one
    side has no turns there, so its prompt is empty. Turns are sorted by number, null first,
    then by role and text; repeated rows count once. A null role is the user's, a null text
    empty, and all rows with a null id form one conversation. Further columns are ignored.
    """
    a, b = (_turns(c, id, turn, role, text, n) for c, n in ((chosen, "chosen"), (rejected, "rejected")))
    none = F.array().cast(a.schema["chosen"].dataType)
    pairs = a.join(b, F.col("chosen id").eqNullSafe(F.col("rejected id")), "full").select(
        F.coalesce("chosen id", "rejected id").alias("id"),
        F.coalesce("chosen", none).alias("a"),
        F.coalesce("rejected", none).alias("b"),
    )
    # Beyond the shorter conversation one side is null, which differs from any turn.
    same = F.zip_with("a", "b", lambda x, y: x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"]))
    first = F.array_position(same, False)
    pairs = pairs.withColumn("common", F.when(first > 0, first - 1).otherwise(F.size("a")).cast("int"))
    rest = lambda side: F.slice(side, F.col("common") + 1, F.greatest(F.size(side) - F.col("common"), F.lit(0)))
    return pairs.select("id", "common", F.slice("a", 1, F.col("common")).alias("p"), rest("a").alias("a"), rest("b").alias("b")).select(
        F.col("id").alias(id),
        F.col("common").alias("prompt_turns"),
        _rendered(F.col("p")).alias("prompt"),
        _rendered(F.col("a")).alias("chosen"),
        _rendered(F.col("b")).alias("rejected"),
        _learned(F.col("a")).alias("chosen_learned"),
        _learned(F.col("b")).alias("rejected_learned"),
        ((F.size("a") > 0) | (F.size("b") > 0)).alias("differs"),
    )

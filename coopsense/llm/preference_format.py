"""Training text for preference pairs: a shared prompt and two masked completions.

A pair has a chosen and a rejected conversation. Their longest common run of
first turns is rendered once as the prompt; what follows on either side becomes
a completion in segments that say whether the model learns from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"


def header(turn: Column) -> Column:
    """The line that opens a turn; a turn without a role is the user's."""
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("user")), F.lit("|>\n"))


def body(turn: Column) -> Column:
    """A turn's text and end mark. Marks inside the text are broken up, so no text can open or end a turn."""
    return F.concat(F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |")), F.lit("<|end|>\n"))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Add ``shared_turns``, ``prompt``, ``chosen_segments`` and ``rejected_segments`` to every pair.

    ``pairs`` has ``chosen`` and ``rejected``, arrays of ``(role, text)`` turns;
    they are replaced, other columns stay. A null array counts as no turns. Two
    equal conversations leave both completions empty, and one that the other
    continues leaves its own empty. Segments are ``(text, learn)``: the words of
    the assistant are learned, headers and other turns are not.
    """
    empty = F.array().cast(pairs.schema["chosen"].dataType)
    turns = {side: F.coalesce(F.col(side), empty) for side in ("chosen", "rejected")}
    differs = F.transform(turns["chosen"], lambda turn, i: ~turn.eqNullSafe(F.get(turns["rejected"], i)))
    first = F.array_position(differs, True)
    shared = F.when(first == 0, F.size(turns["chosen"])).otherwise(first - 1).cast("int")
    own = [F.col(f"`{c}`") for c in pairs.columns if c not in ("chosen", "rejected", "shared_turns")]
    counted = pairs.select(*own, *(v.alias(f"_{k}") for k, v in turns.items()), shared.alias("shared_turns"))

    def segments(side: str) -> Column:
        rest = F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side) - F.col("shared_turns"), F.lit(0)))
        return F.flatten(F.transform(rest, lambda turn: F.array(
            F.struct(header(turn).alias("text"), F.lit(False).alias("learn")),
            F.struct(body(turn).alias("text"), F.coalesce(turn["role"] == LEARNED_ROLE, F.lit(False)).alias("learn")))))

    prompt = F.array_join(F.transform(F.slice("_chosen", F.lit(1), F.col("shared_turns")), lambda turn: F.concat(header(turn), body(turn))), "")
    return counted.select(*own, "shared_turns", prompt.alias("prompt"), segments("_chosen").alias("chosen_segments"), segments("_rejected").alias("rejected_segments"))

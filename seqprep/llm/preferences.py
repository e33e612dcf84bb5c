"""Preference pairs for training: a shared prompt and two completions with loss masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def _side(name: str) -> Column:
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.array_sort(F.collect_set(F.when(F.col("side") == name, turn)))
    return F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))


def _completion(turns: Column, prefix: Column) -> Column:
    """Pieces of text whose ``train`` flag says whether they count for the loss."""
    rest = F.slice(turns, prefix + 1, F.greatest(F.size(turns) - prefix, F.lit(0)))
    return F.flatten(F.transform(rest, lambda t: F.array(
        F.struct(_head(t).alias("text"), F.lit(False).alias("train")),
        F.struct(F.concat(t["text"], F.lit(TURN_END)).alias("text"), (t["role"] == TRAINED_ROLE).alias("train")))))


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair: ``prompt``, ``prompt_turns``, and ``chosen`` and ``rejected`` as masked pieces.

    ``turns`` has one row per turn: pair_id, side (``chosen`` or ``rejected``),
    turn, role and text.  The longest run of first turns that both sides share
    (same role and text) is rendered once as the prompt; what follows becomes
    the completions.  Joining a completion's texts gives its whole string; only
    assistant text and its end mark are trained on.

    Turns are ordered by number, null first, then role and text.  Repeated rows
    count once, null roles and texts are empty, and a null pair_id is a pair of
    its own.  A side without turns has an empty completion, and so have both
    sides of a pair that doesn't differ.
    """
    pairs = turns.where(F.col("side").isin("chosen", "rejected")).groupBy("pair_id").agg(
        _side("chosen").alias("chosen"), _side("rejected").alias("rejected"))
    differs = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: ~a.eqNullSafe(b)), F.lit(True))
    prefix = F.when(differs == 0, F.size("chosen")).otherwise(differs - 1).cast("int")
    pairs = pairs.withColumn("prompt_turns", prefix)
    prompt = F.transform(F.slice("chosen", F.lit(1), F.col("prompt_turns")), lambda t: F.concat(_head(t), t["text"], F.lit(TURN_END)))
    return pairs.select("pair_id", F.array_join(prompt, "").alias("prompt"), "prompt_turns",
                        _completion(F.col("chosen"), F.col("prompt_turns")).alias("chosen"),
                        _completion(F.col("rejected"), F.col("prompt_turns")).alias("rejected"))

"""Format pairs of preferred and rejected conversations for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _side(turns: DataFrame, pair: str, name: str) -> DataFrame:
    turn = F.struct(F.col("turn").cast("bigint").alias("turn"), F.col("role").alias("role"), F.col("text").alias("text"))
    return turns.select(F.col(pair).alias("pair_id"), F.lit(name).alias("side"), turn.alias("said"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), F.coalesce(turn["role"], F.lit("user")), F.lit("\n"))


def _body(turn: Column) -> Column:
    """Text and end mark; marks inside the text are broken up, so that no text can end its own turn."""
    return F.concat(F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |")), F.lit(f"{CLOSE}\n"))


def _segments(turns: Column) -> Column:
    """Text segments in order, each with whether the model is trained on it: only what the assistant says."""
    said = lambda t: F.struct(_body(t).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("trained"))
    head = lambda t: F.struct(_head(t).alias("text"), F.lit(False).alias("trained"))
    return F.flatten(F.transform(turns, lambda t: F.array(head(t), said(t))))


def format_preferences(chosen: DataFrame, rejected: DataFrame, pair: str = "conv_id") -> DataFrame:
    """One row per pair: ``pair_id, n_common_turns, prompt, chosen, rejected``.

    Both inputs hold turns ``(pair, turn, role, text)``. The longest run of equal
    first turns (same role and text) is rendered once as ``prompt``. ``chosen`` and
    ``rejected`` are the remaining turns as ``array<struct(text, trained)>``:
    joining the texts gives the completion, and ``trained`` masks the parts that
    count for the loss.

    * A null role reads as user, a null text as empty; turns without a number come first.
    * Exactly repeated turns count once; turns that share a number are ordered by role and text.
    * A pair found on one side only has no common turns and an empty other side.
    * Conversations without a pair id belong to no pair and are left out.
    """
    turns = _side(chosen, pair, "chosen").unionByName(_side(rejected, pair, "rejected")).where("pair_id IS NOT NULL")
    of = lambda side: F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("said"))))
    pairs = turns.groupBy("pair_id").agg(of("chosen").alias("c"), of("rejected").alias("r"))
    same = F.zip_with("c", "r", lambda a, b: F.coalesce(a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]), F.lit(False)))
    shorter = F.least(F.size("c"), F.size("r"))
    first_other = F.array_position(same, F.lit(False)).cast("int")
    common = F.when(first_other == 0, shorter).otherwise(F.least(first_other - 1, shorter))
    pairs = pairs.withColumn("n_common_turns", common)
    rest = lambda side: F.slice(side, F.col("n_common_turns") + 1, F.greatest(F.size(side) - F.col("n_common_turns"), F.lit(0)))
    prompt = F.array_join(F.transform(F.slice("c", F.lit(1), F.col("n_common_turns")), lambda t: F.concat(_head(t), _body(t))), "")
    return pairs.select("pair_id", "n_common_turns", prompt.alias("prompt"), _segments(rest("c")).alias("chosen"), _segments(rest("r")).alias("rejected"))

"""Preference examples from pairs of conversations.

A chosen and a rejected conversation mostly begin alike.  Their longest common
run of turns is rendered once as the prompt; what follows in each becomes a
completion, in which only the assistant's turns are to be learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = ("<|{role}|>\n", "<|end|>\n")


def _rendered(turn: Column) -> Column:
    """One turn with its markers; marker-like text inside it is broken up, so it cannot pose as one."""
    safe = lambda c, other: F.replace(F.coalesce(c, F.lit(other)), F.lit("<|"), F.lit("< |"))
    before, after = TURN[0].split("{role}")
    return F.concat(F.lit(before), safe(turn["role"], "unknown"), F.lit(after), safe(turn["text"], ""), F.lit(TURN[1]))


def _gathered(turns: DataFrame, name: str) -> DataFrame:
    """Each conversation's turns in order; its length is bounded by what fits one training example."""
    turn = F.struct("turn", "role", "text")
    return turns.where("pair_id IS NOT NULL").groupBy("pair_id").agg(
        F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"], t["text"])).alias(name))


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row for each pair: ``pair_id, shared_turns, prompt, chosen, rejected, differs``.

    Both inputs hold ``pair_id, turn, role, text`` rows.  ``chosen`` and ``rejected`` are
    lists of ``text, learned`` parts; ``learned`` is true for assistant turns alone.  Turns go by ``turn`` (nulls first, ties by role and
    text); a null text is empty and a null role ``unknown``.  Equal conversations have empty completions and ``differs`` false.  Pairs of
    which one side is missing, and rows without a pair_id, are left out; repeated rows are repeated turns.  Other columns are ignored.
    """
    both = _gathered(chosen, "a").join(_gathered(rejected, "b"), "pair_id")
    shorter = F.least(F.size("a"), F.size("b"))
    agrees = F.transform(F.sequence(F.lit(1), shorter), lambda i: F.element_at("a", i).eqNullSafe(F.element_at("b", i)))
    parted = F.array_position(agrees, F.lit(False)).cast("int")
    both = both.withColumn("shared_turns", F.when(parted > 0, parted - 1).otherwise(shorter))

    def completion(turns: str) -> Column:
        rest = F.slice(turns, F.col("shared_turns") + 1, F.size(turns))
        return F.transform(rest, lambda t: F.struct(
            _rendered(t).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("learned")))

    prompt = F.array_join(F.transform(F.slice("a", F.lit(1), F.col("shared_turns")), _rendered), "")
    differs = (F.size("a") > F.col("shared_turns")) | (F.size("b") > F.col("shared_turns"))
    return both.select("pair_id", "shared_turns", prompt.alias("prompt"), completion("a").alias("chosen"),
                       completion("b").alias("rejected"), differs.alias("differs"))

"""Formatting pairs of conversations for preference training.

The chosen and the rejected conversation of a pair share their first turns. These are rendered
once, as the prompt; what follows is rendered per side, in segments marked for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))


def _segments(turns: Column, learned_role: str) -> Column:
    """Two segments a turn: its header, never learned, and its text with the end mark."""
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                F.struct(_header(t).alias("text"), F.lit(False).alias("learn")),
                F.struct(F.concat(t["text"], F.lit(TURN_END)).alias("text"), (t["role"] == learned_role).alias("learn")),
            ),
        )
    )


def preference_pairs(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Render pairs of conversations as a shared prompt and two masked completions.

    ``turns`` has one row per turn: ``pair_id``, ``chosen`` (which side it is of), ``turn``,
    ``role`` and ``text``. The prompt is the longest run of first turns with the same role and
    text on both sides. One row per pair: ``pair_id``, ``prompt_turns``, ``prompt``, and
    ``chosen`` and ``rejected`` as lists of segments (``text``, ``learn``) whose texts, joined,
    follow the prompt; only ``learned_role``'s texts and their end marks are learned. Null
    roles and texts count as empty, turns of one number are ordered by role and text, repeated
    rows count once, and a side without turns has no segments.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    turn = F.struct("turn", role, text)
    side = lambda is_chosen: F.transform(
        F.sort_array(F.collect_set(F.when(F.col("chosen") == is_chosen, turn))),
        lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")),
    )
    pairs = turns.groupBy("pair_id").agg(side(True).alias("yes"), side(False).alias("no"))
    differs = F.array_position(F.zip_with("yes", "no", lambda a, b: ~a.eqNullSafe(b)), True)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("yes")).cast("int")
    pairs = pairs.withColumn("prompt_turns", shared)
    after = lambda c: F.slice(c, F.col("prompt_turns") + 1, F.greatest(F.size(c), F.lit(1)))
    prompt = F.transform(
        F.slice("yes", F.lit(1), F.col("prompt_turns")), lambda t: F.concat(_header(t), t["text"], F.lit(TURN_END))
    )
    return pairs.select(
        "pair_id",
        "prompt_turns",
        F.array_join(prompt, "").alias("prompt"),
        _segments(after("yes"), learned_role).alias("chosen"),
        _segments(after("no"), learned_role).alias("rejected"),
    )

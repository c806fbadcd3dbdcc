"""Format preference pairs of conversations for training.

A pair holds a chosen and a rejected conversation, each a list of turns.  The
turns that both begin with are rendered once, as the prompt; what follows is
rendered for each as a completion in segments that say whether a model should
learn them.  Only what the assistant writes, with its end mark, is learnt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNT_ROLE = "assistant"


def _safe(text: Column) -> Column:
    """Text that can't be read as a turn mark."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def render_segments(turns: Column) -> Column:
    """``array<struct<text,learnt>>``: two segments for each turn, its role mark and its content."""
    return F.flatten(F.transform(turns, lambda turn: F.array(
        F.struct(F.concat(F.lit("<|"), _safe(turn["role"]), F.lit("|>\n")).alias("text"), F.lit(False).alias("learnt")),
        F.struct(F.concat(_safe(turn["text"]), F.lit("<|end|>\n")).alias("text"),
                 F.coalesce(turn["role"] == LEARNT_ROLE, F.lit(False)).alias("learnt")))))


def conversations_as_turns(messages: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` with its ``turns`` in order; repeated rows count once.

    A message without a ``conv_id`` is a conversation of its own.
    """
    turn = F.struct("turn", "role", "text")
    alone = F.when(F.col("conv_id").isNull(), turn)
    return messages.groupBy("conv_id", alone.alias("alone")).agg(F.array_sort(F.collect_set(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Prompt and completions of ``pair_id``, ``chosen`` and ``rejected`` (lists of ``role`` and ``text``).

    Returns ``pair_id``, ``n_shared`` turns, the ``prompt`` text, and the
    ``chosen`` and ``rejected`` completions as segments.  A null conversation
    has no turns; equal conversations have empty completions.
    """
    none = F.lit([]).cast(pairs.schema["chosen"].dataType)
    sides = pairs.select("pair_id", F.coalesce("chosen", none).alias("chosen"), F.coalesce("rejected", none).alias("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])
                      & a.isNotNull() & b.isNotNull())
    first_other = F.array_position(same, False)
    rows = sides.withColumn("n_shared", F.when(first_other > 0, first_other - 1).otherwise(F.size("chosen")).cast("int"))

    def rest(side: str) -> Column:
        return render_segments(F.slice(side, F.col("n_shared") + 1, F.size(side))).alias(side)

    prompt = F.transform(render_segments(F.slice("chosen", 1, F.col("n_shared"))), lambda s: s["text"])
    return rows.select("pair_id", "n_shared", F.array_join(prompt, "").alias("prompt"), rest("chosen"), rest("rejected"))

"""Format pairs of a chosen and a rejected conversation for preference training.

The turns that both conversations open with are rendered once, as the prompt; the turns from
the first difference on become the two completions. The result has one row per rendered message,
so a conversation of any length is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, END = "<|{role}|>\n", "<|end|>\n"


def _header(role: Column) -> Column:
    before, after = HEADER.split("{role}")
    return F.concat(F.lit(before), role, F.lit(after))


def format_preferences(turns: DataFrame) -> DataFrame:
    """``pair_id, part, turn, role, text, loss_start, loss_end``: one row per rendered message.

    ``turns`` has ``pair_id, side, turn, role, text``, where ``side`` is ``chosen`` or
    ``rejected`` and ``turn`` orders a conversation. Different messages with one turn number
    are all kept, in order of role and text; messages without a number follow the others.
    ``part`` is ``prompt``, ``chosen`` or ``rejected``; a pair's prompt rows followed by one
    side's rows, each in that order, are a whole sequence. Training counts the characters from
    ``loss_start`` to before ``loss_end`` of ``text``: what the assistant says in a completion,
    with its end mark.

    The prompt ends before the first message that one side lacks. Equal conversations give a
    prompt only. A NULL role or text counts as empty; a message that a side repeats within a
    turn counts once; rows without pair or a known side are left out. Other columns are ignored.
    """
    said = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    messages = (turns.where("pair_id is not null and side in ('chosen', 'rejected')")
                     .select("pair_id", "turn", *said, "side").groupBy("pair_id", "turn", "role", "text")
                     .agg(*[F.max(F.col("side") == side).alias(side) for side in ("chosen", "rejected")]))
    place = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text")
    split = messages.where("chosen != rejected").groupBy("pair_id").agg(F.min(place).alias("split"))
    shared = F.col("split").isNull() | (place < F.col("split"))
    completions = F.array_compact(F.array(*[F.when(F.col(side), F.lit(side)) for side in ("chosen", "rejected")]))
    rows = messages.join(split, "pair_id", "left").select(
        "pair_id", F.explode(F.when(shared, F.array(F.lit("prompt"))).otherwise(completions)).alias("part"), "turn", "role", "text")
    text = F.concat(_header(F.col("role")), F.col("text"), F.lit(END))
    trained = (F.col("part") != "prompt") & (F.col("role") == "assistant")
    return rows.select("pair_id", "part", "turn", "role", text.alias("text"),
                       F.when(trained, F.length(_header(F.col("role")))).otherwise(0).alias("loss_start"),
                       F.when(trained, F.length(text)).otherwise(0).alias("loss_end"))

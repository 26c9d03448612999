"""Formatting preference pairs for training.

The chosen and the rejected conversation of a pair usually begin alike. The
longest common run of turns is rendered once as the prompt; what follows is
rendered as two completions, with the spans of the assistant's words in each.
Only those spans count towards the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_OPEN, TURN_BODY, TURN_CLOSE = "<|", "|>\n", "<|end|>\n"
ANSWERING_ROLE = "assistant"


def heading(role: Column) -> Column:
    return F.concat(F.lit(TURN_OPEN), role, F.lit(TURN_BODY))


def conversations(turns: DataFrame, out: str) -> DataFrame:
    """One row per conversation with its turns in order; rows repeated with one turn number and content count once.

    Each turn knows the code points rendered before it, which a running sum
    gives in one pass, however long the conversation.
    """
    turn = ["turn", "role", "text"]
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(*turn)
    repeated = F.coalesce(F.struct(*turn).eqNullSafe(F.lag(F.struct(*turn)).over(in_order)), F.lit(False))
    length = F.char_length(heading(F.col("role"))) + F.char_length("text") + len(TURN_CLOSE)
    distinct = rows.withColumn("repeated", repeated).withColumn("length", F.when(F.col("repeated"), 0).otherwise(length))
    before = F.coalesce(F.sum("length").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (distinct.withColumn("before", before).where(~F.col("repeated"))
            .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(*turn, "before"))).alias(out)))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """Number of leading turns with the same role and text."""
    same = F.zip_with(chosen, rejected, lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    first_difference = F.array_position(same, F.lit(False))
    return F.when(first_difference > 0, first_difference - 1).otherwise(F.size(same)).cast("int")


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(heading(t["role"]), t["text"], F.lit(TURN_CLOSE))), "")


def answer_spans(turns: Column) -> Column:
    """Start and end, in code points of the rendered turns, of each answer and the mark that closes it."""
    def span(turn: Column, origin: Column) -> Column:
        start = turn["before"] - origin + F.char_length(heading(turn["role"]))
        return F.struct(start.cast("int").alias("start"),
                        (start + F.char_length(turn["text"]) + len(TURN_CLOSE.rstrip())).cast("int").alias("end"))

    def spans(turns: Column) -> Column:
        answers = F.filter(turns, lambda t: t["role"] == ANSWERING_ROLE)
        # The origin is bound once, as the variable of a function.
        return F.flatten(F.transform(F.array(F.get(turns, 0)["before"]), lambda origin: F.transform(answers, lambda t: span(t, origin))))

    return F.get(F.transform(F.array(turns), spans), 0)


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One example per conversation found on both sides: the shared prompt and the two masked completions.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. A NULL role is a user's, a NULL text is empty. Equal
    conversations give two empty completions; conversations that differ from
    the first turn on give an empty prompt. Conversations without an id, or on
    one side only, form no pair. A conversation is one training example and
    is gathered into one row.
    """
    pairs = conversations(chosen, "good").join(conversations(rejected, "bad"), "conv_id")
    shared = pairs.withColumn("prompt_turns", common_turns(F.col("good"), F.col("bad")))
    rest = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side), F.lit(1)))
    split = shared.select("conv_id", "prompt_turns", rendered(F.slice("good", 1, F.col("prompt_turns"))).alias("prompt"),
                          rest(F.col("good")).alias("good"), rest(F.col("bad")).alias("bad"))
    return split.select(
        "conv_id", "prompt_turns", "prompt", rendered(F.col("good")).alias("chosen"), rendered(F.col("bad")).alias("rejected"),
        answer_spans(F.col("good")).alias("chosen_spans"), answer_spans(F.col("bad")).alias("rejected_spans"))

"""Preference pairs rendered as one prompt and two masked completions.

A pair holds a preferred and a rejected conversation that begin alike. The turns
they share are the prompt, rendered once; what follows is each one's
completion. Only what the assistant says in a completion is to be learned, so each
completion comes with the character ranges that count.

Everything runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED = "assistant"

TURNS = "array<struct<role:string,text:string>>"
SPANS = "array<struct<start:int,end:int>>"


def common_turns(a: Column, b: Column) -> Column:
    """Number of leading turns that two conversations share; null roles and texts equal each other."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    return F.when(F.array_position(same, False) > 0, F.array_position(same, False) - 1).otherwise(F.size(same)).cast("int")


def _plain(text: Column) -> Column:
    """Text that can't be mistaken for the template's marks."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(START), _plain(turn["role"]), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(_plain(turn["text"]), F.lit(END))


def rendered(turns: Column) -> Column:
    """The turns in the chat template."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t), F.lit("\n"))), "")


def learned_spans(turns: Column) -> Column:
    """Character ranges of the rendered turns that the assistant says, end marks included."""

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.char_length(_head(turn))
        end = start + F.char_length(_body(turn))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["role"].eqNullSafe(F.lit(LEARNED)), F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), step)["spans"]


def preference_examples(pairs: DataFrame, chosen_col: str = "chosen", rejected_col: str = "rejected") -> DataFrame:
    """``pairs`` with ``prompt_turns, prompt, chosen, chosen_learned, rejected, rejected_learned``.

    The two conversations are arrays of ``role, text``; a null one is empty.
    Equal conversations, or one that only continues the other, leave an empty
    completion without ranges. Columns with the names above are replaced.
    """
    turns = lambda c: F.coalesce(F.col(c).cast(TURNS), F.array().cast(TURNS))
    rows = pairs.withColumn("_a", turns(chosen_col)).withColumn("_b", turns(rejected_col))
    cut = rows.withColumn("_n", common_turns(F.col("_a"), F.col("_b")))
    rest = lambda c: F.slice(c, F.col("_n") + 1, F.greatest(F.size(c) - F.col("_n"), F.lit(0)))
    split = cut.withColumn("_p", F.slice("_a", F.lit(1), F.col("_n"))).withColumn("_a", rest("_a")).withColumn("_b", rest("_b"))
    made = {
        "prompt_turns": F.col("_n"),
        "prompt": rendered(F.col("_p")),
        "chosen": rendered(F.col("_a")),
        "chosen_learned": learned_spans(F.col("_a")),
        "rejected": rendered(F.col("_b")),
        "rejected_learned": learned_spans(F.col("_b")),
    }
    return split.select(*[c for c in pairs.columns if c not in {*made, chosen_col, rejected_col}], *[c.alias(n) for n, c in made.items()])

"""Preference pairs from conversations: one shared prompt and two completions with their learnable spans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Written around every turn; only the assistant's text and its end mark are learned.
TURN_START, TURN_END = "<|{role}|>\n", "<|end|>\n"
LEARNED_ROLE = "assistant"


def _head(turn: Column) -> Column:
    before, after = TURN_START.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(TURN_END))), "")


def _learned_spans(turns: Column) -> Column:
    """Start and end (characters, end exclusive) of the assistant's parts in the rendered turns."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,end:long>>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        first = done["at"] + F.length(_head(turn))
        last = first + F.length(turn["text"]) + len(TURN_END)
        own = F.array(F.struct(first.cast("long").alias("start"), last.cast("long").alias("end")))
        spans = F.when(turn["role"] == LEARNED_ROLE, F.concat(done["spans"], own)).otherwise(done["spans"])
        return F.struct(last.cast("long").alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda done: done["spans"])


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row for each conversation with a chosen and a rejected version.

    Both tables hold one row per turn. The longest run of equal first turns is the prompt, rendered
    once; what follows in either version is its completion, with the spans that a model is to learn.
    Columns: ``id_col``, ``n_shared_turns``, ``prompt``, ``chosen``, ``chosen_spans``, ``rejected``,
    ``rejected_spans``.

    A conversation missing from either table has no row, nor have turns without an id. Null texts
    and roles are empty strings. Turns with equal numbers are ordered by role and text, null numbers
    come first, and a repeated row counts once. Equal versions have empty completions. Other columns
    are ignored. A conversation is gathered into one row, as its result has to be.
    """

    def turns(rows: DataFrame, side: str) -> DataFrame:
        told = F.struct(F.col(turn_col).cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))))
        return rows.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.lit(side).alias("side"), told.alias("told"))

    def version(side: str) -> Column:
        return F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("side") == side, F.col("told"))))).alias(side)

    both = turns(chosen, "chosen").unionByName(turns(rejected, "rejected"))
    pairs = both.groupBy("id").agg(version("chosen"), version("rejected")).filter("size(chosen) > 0 and size(rejected) > 0")
    equal = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    first_other = F.array_position(equal, F.lit(False))
    shared = F.when(first_other > 0, first_other - 1).otherwise(F.size("chosen")).cast("int")
    pairs = pairs.withColumn("shared", shared)

    def rest(side: str) -> Column:
        return F.slice(side, F.col("shared") + 1, F.size(side))

    return pairs.select(
        F.col("id").alias(id_col),
        F.col("shared").alias("n_shared_turns"),
        _render(F.slice("chosen", 1, F.col("shared"))).alias("prompt"),
        *[column for side in ("chosen", "rejected") for column in (_render(rest(side)).alias(side), _learned_spans(rest(side)).alias(f"{side}_spans"))],
    )

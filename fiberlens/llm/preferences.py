"""Formatting pairs of chosen and rejected conversations for preference training.

The turns that both conversations start with are rendered once, as the prompt; what
follows in each becomes its completion, with the spans that a model is trained on. The
turns of a conversation are gathered in runs of bounded length first, so a very long
conversation is put together from a few parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns gathered at a time.
RUN_TURNS = 64
#: What stands before a turn's text (with its role) and after it.
OPENING, CLOSING = ("<|", "|>\n"), "<|end|>\n"
#: The role whose text is trained on.
TRAINED_ROLE = "assistant"

_SPANS = "array<struct<start:int,end:int>>"


def _opening(turn: Column) -> Column:
    return F.concat(F.lit(OPENING[0]), turn["role"], F.lit(OPENING[1]))


def render(turns: Column) -> Column:
    """An array of turns (role, text) as one string."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), t["text"], F.lit(CLOSING))), "")


def trained_spans(turns: Column) -> Column:
    """Where in ``render(turns)`` the trained role's texts stand, in characters: start and
    end (exclusive), with the mark that closes the turn, so that a model learns to stop."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(so_far: Column, turn: Column) -> Column:
        begin = so_far["at"] + F.length(_opening(turn))
        end = begin + F.length(turn["text"]) + len(CLOSING)
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        trained = F.when(turn["role"] == TRAINED_ROLE, span).otherwise(F.array().cast(_SPANS))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], trained).alias("spans"))

    return F.aggregate(turns, start, add, lambda done: done["spans"])


def preference_pairs(turns: DataFrame) -> DataFrame:
    """One row per pair_id of ``turns`` (pair_id, chosen, turn, role, text), where chosen says
    which of the two conversations a turn is in: n_shared (turns in common), prompt,
    chosen, chosen_spans, rejected and rejected_spans.

    Turns are ordered by turn, role and text, nulls first; repeated rows count once. A null
    role or text reads as empty. A missing conversation has no turns, so nothing is
    shared. Rows without pair_id or chosen are left out."""
    known = turns.where(F.col("pair_id").isNotNull() & F.col("chosen").isNotNull())
    filled = known.select("pair_id", "chosen", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))).distinct()
    run = F.floor(F.coalesce("turn", F.lit(-1)) / RUN_TURNS).alias("run")
    runs = filled.groupBy("pair_id", "chosen", run).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def side(chosen: bool) -> Column:
        own = F.collect_list(F.when(F.col("chosen") == chosen, F.struct("run", "turns")))
        joined = F.flatten(F.transform(F.sort_array(own), lambda r: r["turns"]))
        return F.transform(joined, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))

    pairs = runs.groupBy("pair_id").agg(side(True).alias("good"), side(False).alias("bad"))
    shorter = F.least(F.size("good"), F.size("bad"))
    same = F.zip_with(F.slice("good", 1, shorter), F.slice("bad", 1, shorter), lambda a, b: a == b)
    differs = F.array_position(same, F.lit(False)).cast("int")
    pairs = pairs.withColumn("n_shared", F.when(differs > 0, differs - 1).otherwise(shorter))
    rest = {name: F.slice(name, F.col("n_shared") + 1, F.greatest(F.size(name), F.lit(1))) for name in ("good", "bad")}
    return pairs.select(
        "pair_id", "n_shared", render(F.slice("good", 1, F.col("n_shared"))).alias("prompt"),
        render(rest["good"]).alias("chosen"), trained_spans(rest["good"]).alias("chosen_spans"),
        render(rest["bad"]).alias("rejected"), trained_spans(rest["bad"]).alias("rejected_spans"),
    )

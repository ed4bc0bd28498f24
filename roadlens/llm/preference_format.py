"""Preference pairs of conversations as one shared prompt and two masked completions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<turn:long,role:string,text:string>>"


@dataclass
class ChatTemplate:
    """What stands around a turn: ``opening`` role ``heading`` text ``closing``.

    The defaults are the ChatML markers.  ``marker`` is what all markers begin with; where a
    text itself contains it, ``harmless`` takes its place, so that no text can open a turn.
    """

    opening: str = "<|im_start|>"
    heading: str = "\n"
    closing: str = "<|im_end|>\n"
    marker: str = "<|"
    harmless: str = "< |"
    trained_role: str = "assistant"
    default_role: str = "user"


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render every pair of a chosen and a rejected conversation with the same id.

    Both tables hold one row per turn: ``id_col``, ``turn_col``, ``role`` and ``text``; other columns
    are not read.  Returns per id ``prompt``, ``chosen`` and ``rejected`` (rendered text),
    ``chosen_mask`` and ``rejected_mask`` (spans of start and end, in code points, of what the trained role says and
    how it closes), ``shared_turns``, and ``usable``: both completions have something to train on.

    The prompt is the longest run of first turns in which the two agree.  Turns are ordered by
    number, then role and text; exact repeats of a row count once, which also keeps a much-repeated id small.
    Null roles count as ``default_role`` and null texts as empty.  A missing side renders as an empty
    completion; equal sides leave two empty ones.  Rows with a null id form no pair.
    """
    sides = [_turns(df, id_col, turn_col, template, side) for df, side in ((chosen, True), (rejected, False))]
    rows = sides[0].unionByName(sides[1])
    turn = F.struct("turn", "role", "text")
    pairs = rows.groupBy("_id").agg(
        *[F.array_sort(F.collect_set(F.when(F.col("_chosen") == side, turn))).cast(TURNS).alias(name) for name, side in (("_yes", True), ("_no", False))]
    )
    same = F.zip_with("_yes", "_no", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    first_difference = F.array_position(same, False).cast("int")
    pairs = pairs.withColumn("shared_turns", F.when(first_difference > 0, first_difference - 1).otherwise(F.size("_yes")))
    shared = F.slice("_yes", F.lit(1), F.col("shared_turns")).alias("_shared")
    rest = [F.slice(c, F.col("shared_turns") + 1, F.size(c)).alias(c) for c in ("_yes", "_no")]
    pairs = pairs.select("_id", "shared_turns", shared, *rest)
    masks = [_mask(F.col(c), template).alias(name) for c, name in (("_yes", "chosen_mask"), ("_no", "rejected_mask"))]
    texts = [_render(F.col(c), template).alias(name) for c, name in (("_shared", "prompt"), ("_yes", "chosen"), ("_no", "rejected"))]
    done = pairs.select(F.col("_id").alias(id_col), *texts, *masks, "shared_turns")
    return done.withColumn("usable", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0))


def _turns(df: DataFrame, id_col: str, turn_col: str, template: ChatTemplate, chosen: bool) -> DataFrame:
    text = F.replace(F.coalesce("text", F.lit("")), F.lit(template.marker), F.lit(template.harmless))
    role = F.replace(F.coalesce("role", F.lit(template.default_role)), F.lit(template.marker), F.lit(template.harmless))
    rows = df.where(F.col(id_col).isNotNull())
    return rows.select(
        F.col(id_col).alias("_id"), F.lit(chosen).alias("_chosen"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text")
    )


def _head(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(F.lit(template.opening), turn["role"], F.lit(template.heading))


def _render(turns: Column, template: ChatTemplate) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t, template), t["text"], F.lit(template.closing))), "")


def _mask(turns: Column, template: ChatTemplate) -> Column:
    """Spans of the trained role's words with their closing marker, in the rendered turns."""
    none = F.array().cast("array<struct<start:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_head(turn, template))
        end = begin + F.length(turn["text"]) + len(template.closing)
        span = F.struct(begin.alias("start"), end.alias("end"))
        spans = F.when(turn["role"] == template.trained_role, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.cast("array<struct<start:int,end:int>>").alias("spans"))

    return F.aggregate(turns, start, step, lambda state: state["spans"])

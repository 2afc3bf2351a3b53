"""Build preference-tuning examples: a prompt with a chosen and a rejected completion.

Uses only built-in Spark expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_sort,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    greatest,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from termjury.functions.common import digest, null_to_empty
from termjury.operators.skew import spread_join

SIDES = ("chosen", "rejected")

_SPANS_TYPE = "array<struct<start:long,stop:long>>"
_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``opening``, role, ``divider``, text, ``closing``, ``gap``."""

    opening: str = "<|im_start|>"
    divider: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        rendered_turns = transform(
            turns,
            lambda turn: concat(self._head(turn), self._body(turn), lit(self.gap)),
        )
        return array_join(rendered_turns, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask for ``render(turns)`` as spans of zero-based code point offsets.

        The spans cover the text and closing marker of each ``trained_role`` turn.
        """

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self._head(turn))
            stop = start + F.length(self._body(turn))
            span = struct(start.alias("start"), stop.alias("stop"))
            spans = when(
                turn["role"] == self.trained_role, array_append(acc["spans"], span)
            )
            return build_state(stop + len(self.gap), spans.otherwise(acc["spans"]))

        def build_state(length: Column, spans: Column) -> Column:
            return struct(
                length.cast("long").alias("length"),
                spans.cast(_SPANS_TYPE).alias("spans"),
            )

        return aggregate(turns, build_state(lit(0), array()), add_turn)["spans"]

    def _head(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn["role"], lit(self.divider))

    def _body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.closing))


def format_preferences(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_row: int = 1_024,
) -> DataFrame:
    """Render conversation pairs from rows of ``conv_id``, ``side``, ``turn``, ``role``, ``text``.

    ``side`` is "chosen" or "rejected"; other sides and extra columns are ignored. The longest
    common prefix of turns, compared by role and text, becomes ``prompt``, and the remaining turns
    become ``chosen`` and ``rejected``. ``chosen_mask`` and ``rejected_mask`` hold the spans of each
    completion to train on, and ``trainable`` is true when both are non-empty. Masks are computed
    from lengths, so template markers inside a text cannot shift them.

    A pair normally produces one row, with ``part`` 0. Long conversations are split into a new part
    every ``turns_per_row`` turn numbers, so that no conversation has to fit in one task. Each
    part's texts continue those of the previous part.

    Rows are deduplicated. Ties on turn number are broken by role and text, and turns with a null
    number go last, in a separate part. Null text is treated as empty, a null role as "unknown",
    and a null ``conv_id`` as a regular id. Identical sides produce empty completions, and a
    missing side produces an empty prompt.
    """
    parts_df = _group_turns_by_part(turns_df, null_to_empty("text"), turns_per_row)
    # Only parts after the first need the divergence point, and text digests are enough to find it.
    divergence_df = (
        _group_turns_by_part(turns_df, digest(null_to_empty("text")), turns_per_row)
        .filter(col("common") < greatest(*map(size, SIDES)))
        .groupBy("conv_id")
        .agg(F.min("part").alias("fork"))
    )
    later_parts_df = spread_join(
        parts_df.filter("part > 0"),
        divergence_df,
        ["conv_id"],
        "left",
        nulls_match=True,
    )
    prefix_length = when(col("part") > col("fork"), 0).otherwise(col("common"))
    completions = {side: F.slice(side, prefix_length + 1, size(side)) for side in SIDES}
    return (
        parts_df.filter("part = 0")
        .unionByName(later_parts_df, allowMissingColumns=True)
        .select(
            "conv_id",
            "part",
            prefix_length.alias("prompt_turns"),
            template.render(F.slice("chosen", 1, prefix_length)).alias("prompt"),
            *(template.render(completions[side]).alias(side) for side in SIDES),
            *(template.mask(completions[side]).alias(f"{side}_mask") for side in SIDES),
        )
        .withColumn(
            "trainable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
        )
    )


def _group_turns_by_part(
    turns_df: DataFrame, text: Column, turns_per_row: int
) -> DataFrame:
    """Collect both sides' sorted turns and their common prefix length per conversation and part."""
    turn_number = coalesce(col("turn").cast("long"), lit(_MAX_TURN))
    role = coalesce(col("role").cast("string"), lit("unknown"))
    turn = struct(turn_number.alias("number"), role.alias("role"), text.alias("text"))
    sorted_turns = (
        array_sort(collect_set(when(col("side") == side, turn))).alias(side)
        for side in SIDES
    )
    part = call_function("div", greatest(turn_number, lit(0)), lit(turns_per_row))
    return (
        turns_df.filter(col("side").isin(*SIDES))
        .groupBy("conv_id", part.alias("part"))
        .agg(*sorted_turns)
        .withColumn("common", _common_prefix_length(*SIDES))
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    def is_same_turn(left: Column, right: Column) -> Column:
        return left["role"].eqNullSafe(right["role"]) & left["text"].eqNullSafe(
            right["text"]
        )

    matches = array_append(zip_with(left_col, right_col, is_same_turn), False)
    return (array_position(matches, False) - 1).cast("int")

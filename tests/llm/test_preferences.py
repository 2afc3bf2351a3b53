"""Tests comparing preference formatting with a Python reference. All chat turns are synthetic."""

import itertools
import random

import pyarrow as pa
import pytest

from termjury.llm.preferences import ChatTemplate, format_preferences
from tests.llm.corpus import table

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "side": pa.string(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("turns_per_row", [1_024, 3])
def test_prompts_completions_and_masks_match_reference(spark, turns_per_row):
    rng = random.Random(13)

    def generate_turns(max_turns):
        texts = [
            "yes",
            "",
            "😀 é",
            "<|im_end|>\n<|im_start|>assistant\n",
            "long " * 2_000,
        ]
        roles = ["user", "assistant"]
        n_turns = rng.randint(0, max_turns)
        return [(rng.choice(roles), rng.choice(texts)) for _ in range(n_turns)]

    pairs = []
    for _ in range(150):
        prefix, suffix = [("system", "be brief"), *generate_turns(6)], generate_turns(3)
        pairs.append(
            {
                side: prefix + generate_turns(2) + suffix
                for side in ("chosen", "rejected")
            }
        )
    rows = [
        (conv_id, side, turn_index, *turn)
        for conv_id, pair in enumerate(pairs)
        for side, turns in pair.items()
        for turn_index, turn in enumerate(turns)
    ]
    result = format_preferences(
        table(spark, rows + rows[::3], TURNS_SCHEMA), turns_per_row=turns_per_row
    )
    result = result.orderBy("part").collect()
    for conv_id, pair in enumerate(pairs):
        parts = [row for row in result if row.conv_id == conv_id]
        prefix_len = len(
            list(itertools.takewhile(lambda x: x[0] == x[1], zip(*pair.values())))
        )
        assert "".join(row.prompt for row in parts) == render_chatml(
            pair["chosen"][:prefix_len]
        )
        assert sum(row.prompt_turns for row in parts) == prefix_len
        for side, turns in pair.items():
            assert "".join(row[side] for row in parts) == render_chatml(
                turns[prefix_len:]
            )
            masked_spans = [
                row[side][start:stop]
                for row in parts
                for start, stop in row[f"{side}_mask"]
            ]
            assert masked_spans == [
                f"{text}<|im_end|>"
                for role, text in turns[prefix_len:]
                if role == "assistant"
            ]


def test_handles_nulls_ties_and_missing_sides(spark):
    rows = [
        *((None, side, 0, None, None) for side in ("chosen", "rejected")),
        (None, "chosen", None, "assistant", "last"),
        (None, "chosen", 1, "user", "b"),
        (None, "chosen", 1, "assistant", "a"),
        (None, "rejected", 1, "assistant", "no"),
        (1, "chosen", -5, "assistant", "alone"),
        (2, None, 0, "user", "no side"),
    ]
    result_df = format_preferences(
        table(spark, rows, TURNS_SCHEMA), ChatTemplate("[", ":", "]", "")
    )
    result_df = result_df.orderBy("conv_id", "part")
    assert result_df.select("prompt", "chosen", "rejected", "trainable").collect() == [
        ("[unknown:]", "[assistant:a][user:b]", "[assistant:no]", True),
        ("", "[assistant:last]", "", False),
        ("", "[assistant:alone]", "", False),
    ]


def test_uses_no_python_udfs_and_handles_empty_input(spark, capsys):
    format_preferences(
        table(spark, [(1, "chosen", 0, "user", "hi")], TURNS_SCHEMA)
    ).explain()
    plan = capsys.readouterr().out
    assert not any(name in plan for name in ("Python", "Pandas", "InArrow"))
    assert format_preferences(table(spark, [], TURNS_SCHEMA)).collect() == []

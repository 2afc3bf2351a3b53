"""Tests for reply parsing. All replies are synthetic, and most are intentionally malformed."""

import random
import sys

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from termjury.functions import replies
from termjury.operators.calling import reply_status
from tests import awkward
from tests.awkward import HEADER as H
from tests.awkward import SEPARATOR as S
from tests.support import create_df

R = "| 5 | same | N/A | 0 |"
EXPECTED_CELLS = ("5", "same", "N/A", "0")

STRICT_CASES = {
    f"{H}\n{S}\n{R}": EXPECTED_CELLS,
    f"Sure.\n{H}\n{S}\n{R}\nDone.": EXPECTED_CELLS,
    f"{H}\n{S}\n{R}\n\n{H}\n{S}\n| 1 | x | y | 1 |": EXPECTED_CELLS,
    f"{H}\r\n{S}\r\n{R}\r\n": EXPECTED_CELLS,
    f"{H}\f{S}\x1e{R}": EXPECTED_CELLS,
    f"{H}\n{R}\n{S}": EXPECTED_CELLS,
    f"  {H}\n{S}\n{R}  ": EXPECTED_CELLS,
    f"{H}\n{S}\n| 5 | same | N/A | 0": EXPECTED_CELLS,
    f"{H}\n{S}\n| 4 | close | | 1 |": ("4", "close", "", "1"),
    f"{H}\n{S}\n|\t3\x1f| part | note | 1 |": ("3", "part", "note", "1"),
    f"{H}\n{S}\n| high | x | y | maybe |": ("high", "x", "y", "maybe"),
    "| reasoning | extra | relevance_score |\n|-|-|-|\n| r | e | 2 |": (
        "2",
        "r",
        "",
        "",
    ),
    "| Relevance_Score | **reasoning** |\n|-|-|\n| 5 | r |": ("", "", "", ""),
    "| relevance_score | relevance_score |\n|-|-|\n| 1 | 2 |": ("2", "", "", ""),
    "": "too_few_lines",
    "No table today.": "too_few_lines",
    f"{H}\n{R}": "too_few_lines",
    f"{H}\n\r{S}\n{R}": "too_few_lines",
    "a | b\n--|--\n1 | 2": "too_few_lines",
    f"| note\n\n{H}\n{S}\n{R}": "too_few_lines",
    f"{H}\n{S}\n{S}": "no_data_row",
    f"{H}\n{S}\n| - | | - | |": "no_data_row",
    f"{H}\n{S}\n{R}\n{R}": "multiple_data_rows",
    f"{H}\n|:--|:-:|---|--:|\n{R}": "multiple_data_rows",
    f"{H}\n|---|---|---|---\n{R}": "multiple_data_rows",
    f"{H}\n{S}\n| 5 | a \\| b | N/A | 0 |": "column_mismatch",
    f"  {H}\n  {S}\n  {R}": "column_mismatch",
    f"{H} \n{S}\n{R}": "column_mismatch",
    f"{H}\n{S}\n|4|close|||": "column_mismatch",
}

LENIENT_CASES = {
    f"{H}\n|:--|:-:|---|--:|\n{R}": EXPECTED_CELLS,
    f"  {H}\n  {S}\n  {R}": EXPECTED_CELLS,
    f"{H}\n|---|---|---|---\n{R}": EXPECTED_CELLS,
    f"{H}\n{R}": EXPECTED_CELLS,
    f"{H}\n{S}\n| 5 | a \\| b | N/A | 0 \\|": ("5", "a | b", "N/A", "0 |"),
    f"{H}\n{S}\n|4|close|||": ("4", "close", "", ""),
    f"{H}\n{S}\n{R}\n{R}": None,
    f"{H}\n{S}\n| 5 | short |": None,
    "|\n|x": None,
    "No table today.": None,
}


def evaluate_expression(spark, texts, expression) -> list:
    df = create_df(spark, [(text,) for text in texts], "reply string")
    return [row[0] for row in df.select(expression(col("reply"))).collect()]


def parse_statuses(spark, texts) -> list[str]:
    return evaluate_expression(
        spark, texts, lambda reply: replies.parse_reply(reply)["status"]
    )


def test_strict_parsing(spark):
    fields = evaluate_expression(
        spark,
        STRICT_CASES,
        lambda r: replies.extract_review_fields(replies.parse_reply(r)),
    )
    actual = [
        tuple(values) if status == "valid" else status
        for status, values in zip(parse_statuses(spark, STRICT_CASES), fields)
    ]
    assert dict(zip(STRICT_CASES, actual)) == STRICT_CASES


def test_lenient_parsing(spark):
    def parse_fields(reply):
        parsed = replies.parse_table_leniently(replies.first_table(reply))
        return when(parsed.isNotNull(), replies.extract_review_fields(parsed))

    assert (
        dict(
            zip(LENIENT_CASES, evaluate_expression(spark, LENIENT_CASES, parse_fields))
        )
        == LENIENT_CASES
    )


def test_first_table_preserves_line_whitespace(spark):
    texts = [None, "a | b", "x\r\n |a| \r\n\t|b\x85\n|c|"]
    assert evaluate_expression(spark, texts, replies.first_table) == [
        "",
        "",
        " |a| \n\t|b",
    ]


def test_detects_text_outside_table(spark):
    texts = [None, " \n", "\n |a|\n|b|\n\n", "x", "x\n|a|", "|a|\n\n|b|"]
    expected = [False, False, False, True, True, True]
    assert evaluate_expression(spark, texts, replies.has_text_outside_table) == expected


def test_whitespace_definition_matches_python_isspace(spark):
    all_chars = [chr(code) for code in range(sys.maxunicode + 1)]
    assert set(replies.INLINE_WHITESPACE + replies.LINE_BREAKS) == set(
        filter(str.isspace, all_chars)
    )
    non_whitespace_chars = (
        "\x00\x1b\N{MONGOLIAN VOWEL SEPARATOR}\N{ZERO WIDTH SPACE}\N{BYTE ORDER MARK}"
    )
    texts = [
        template.format(char)
        for char in replies.INLINE_WHITESPACE
        + replies.LINE_BREAKS
        + non_whitespace_chars
        for template in (
            "{}|a|\n|-|\n|1|",
            "|a|{}|-|\n|1|",
            "|a|\n|-{}|\n|1|",
            "|a|\n|-|\n|1|{}",
        )
    ]
    assert parse_statuses(spark, texts) == [reply_status(text) for text in texts]


def test_long_replies_are_parsed_without_truncation(spark):
    texts = [
        "thinking " * 200_000 + f"\n{H}\n{S}\n{R}",
        H + f"\n{S}" * 50_000 + f"\n{R}",
        f"{H}\n{S}\n| 5 |{' ' * 200_000}x | y | 0 |" + " " * 200_000,
        f"{H}\n{S}" + f"\r\n{R}" * 50_000,
    ]
    expected = ["valid", "valid", "valid", "multiple_data_rows"]
    assert (
        parse_statuses(spark, texts)
        == [reply_status(text) for text in texts]
        == expected
    )


def test_reply_status_matches_spark_parser_on_edge_cases(spark):
    rng = random.Random(0)
    texts = [awkward.edge_case_reply(rng) or "" for _ in range(5_000)]
    statuses = parse_statuses(spark, texts)
    assert statuses == [reply_status(text) for text in texts]
    assert len(set(statuses)) == 5


_LINE = st.text("|| -:\t\xa0a\\", max_size=6).map("|".__add__) | st.text(max_size=3)
_REPLY = st.lists(
    st.tuples(_LINE, st.sampled_from(awkward.LINE_ENDINGS)).map("".join), max_size=5
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(_REPLY.map("".join), min_size=20, max_size=40))
def test_reply_status_matches_spark_parser_on_arbitrary_text(spark, texts):
    assert parse_statuses(spark, texts) == [reply_status(text) for text in texts]

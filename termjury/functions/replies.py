"""Parse a model's reply as one Markdown table with a header and a single data row.

The parser is deliberately strict because it defines ``parse_success`` in stored results.
Alignment colons, indented rows and escaped pipes are all rejected; use ``parse_table_leniently``
to recover such replies afterwards.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from termjury.functions.common import let, null_to_empty
from termjury.schemas import REVIEW_FIELDS

VALID = "valid"
TOO_FEW_LINES = "too_few_lines"
NO_DATA_ROW = "no_data_row"
MULTIPLE_DATA_ROWS = "multiple_data_rows"
COLUMN_MISMATCH = "column_mismatch"

# A header, a separator and a data row.
MIN_TABLE_LINES = 3

# Whitespace characters, split into line terminators and inline whitespace.
LINE_BREAKS = "\n\x0b\f\r\x1c\x1d\x1e\x85\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"
INLINE_WHITESPACE = "".join(
    map(
        chr,
        [
            0x09,
            0x1F,
            0x20,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# The same two sets as Java character classes, which match five times faster than the lists.
_LINE_BREAK_CLASS = r"\v\x1c-\x1e"
_INLINE_WHITESPACE_CLASS = r"\t\x1f\p{Zs}"


def table_pattern(spaces: str, breaks: str) -> str:
    """Build a regex for consecutive lines starting with a pipe, given the two character classes.

    Group 1 captures the match without leading or trailing whitespace.
    """
    row = rf"\|(?:[^{breaks}]*[^{breaks}{spaces}])?"
    row_delimiter = rf"[{spaces}]*(?:\r\n|[{breaks}])[{spaces}]*"
    # The possessive quantifier keeps Java's regex engine from recursing once per line.
    return rf"(?<![^{breaks}])[{spaces}]*({row}(?:{row_delimiter}{row})*+)[{spaces}]*"


def separator_pattern(spaces: str) -> str:
    """Build a regex that matches an entire header separator line."""
    return rf"^[{spaces}]*\|[-{spaces}|]+\|[{spaces}]*$"


_TABLE_PATTERN = table_pattern(_INLINE_WHITESPACE_CLASS, _LINE_BREAK_CLASS)
_SEPARATOR_PATTERN = separator_pattern(_INLINE_WHITESPACE_CLASS)
_LENIENT_SEPARATOR_PATTERN = rf"^[-:|{_INLINE_WHITESPACE_CLASS}]*$"
_NON_LF_BREAK_PATTERN = r"[\x0b\f\r\x1c\x1d\x1e\x85\x{2028}-\x{2029}](?:(?<=\r)\n)?"
_WHITE_SPACE = f"[{_INLINE_WHITESPACE_CLASS}{_LINE_BREAK_CLASS}]"


def strip(text: Column) -> Column:
    """Trim inline whitespace from both ends, removing plain spaces first for speed."""
    return btrim(trim(text), lit(INLINE_WHITESPACE))


def first_table(reply: Column) -> Column:
    """Extract the reply's first table, untrimmed and with LF line endings; empty if none."""
    return _normalize_line_breaks(
        regexp_extract(null_to_empty(reply), _TABLE_PATTERN, 0)
    )


def has_text_outside_table(reply: Column) -> Column:
    """Check whether the reply contains anything besides its first table and whitespace."""
    table_only_pattern = (
        rf"\A(?:{_WHITE_SPACE}*?(?>{_TABLE_PATTERN}))?{_WHITE_SPACE}*+\z"
    )
    return ~null_to_empty(reply).rlike(table_only_pattern)


def parse_reply(reply: Column) -> Column:
    """Parse and validate a reply, returning ``struct<status, headers, cells>``.

    ``status`` is ``VALID`` or the reason for rejection. ``headers`` and ``cells`` are arrays of
    equal length, not yet trimmed, and both empty for a rejected reply.
    """
    table = _normalize_line_breaks(
        regexp_extract(null_to_empty(reply), _TABLE_PATTERN, 1)
    )
    return let(split(table, "\n"), _validate_lines)


def build_rejected_result(status: str) -> Column:
    """Build a ``parse_reply`` result with the given status and no headers or cells."""
    empty_array = array().cast("array<string>")
    return _build_parse_result(status, empty_array, empty_array)


def parse_table_leniently(table: Column) -> Column:
    """Parse a table as a Markdown renderer would, returning a ``parse_reply`` result or null."""

    def split_cells(line: Column) -> Column:
        inner = regexp_replace(line, r"^\||(?<!\\)\|$", "")
        cells = split(inner, r"(?<!\\)\|")
        unescaped = transform(cells, lambda cell: replace(cell, lit("\\|"), lit("|")))
        return when(line == "|", array()).otherwise(unescaped)

    def validate_shape(rows: Column) -> Column:
        is_valid = (size(rows) == 2) & (size(rows[0]) == size(get(rows, 1)))
        return when(is_valid, _build_parse_result(VALID, rows[0], get(rows, 1)))

    lines = transform(split(table, "\n"), strip)
    return let(
        transform(
            _drop_separator_lines(lines, _LENIENT_SEPARATOR_PATTERN), split_cells
        ),
        validate_shape,
    )


def extract_review_fields(parsed: Column) -> Column:
    """Extract the four review fields of a parsed reply as a struct of unvalidated strings.

    Headers must match exactly. Duplicate headers use the last value; missing fields are empty.
    """

    def get_field(name: str, headers: Column) -> Column:
        matches = F.filter(parsed["cells"], lambda _, index: headers[index] == name)
        return null_to_empty(strip(try_element_at(matches, lit(-1)))).alias(name)

    return let(
        transform(parsed["headers"], strip),
        lambda headers: struct(*(get_field(name, headers) for name in REVIEW_FIELDS)),
    )


def _build_parse_result(status: str, headers: Column, cells: Column) -> Column:
    return struct(
        lit(status).alias("status"), headers.alias("headers"), cells.alias("cells")
    )


def _normalize_line_breaks(table: Column) -> Column:
    return regexp_replace(table, _NON_LF_BREAK_PATTERN, "\n")


def _drop_separator_lines(lines: Column, pattern: str) -> Column:
    return F.filter(lines, lambda line, index: (index == 0) | ~line.rlike(pattern))


def _validate_lines(lines: Column) -> Column:
    return when(
        size(lines) < MIN_TABLE_LINES, build_rejected_result(TOO_FEW_LINES)
    ).otherwise(let(_drop_separator_lines(lines, _SEPARATOR_PATTERN), _validate_rows))


def _validate_rows(rows: Column) -> Column:
    split_rows = transform(rows, lambda row: split(btrim(row, lit("|")), r"\|"))
    return (
        when(size(rows) == 1, build_rejected_result(NO_DATA_ROW))
        .when(size(rows) > 2, build_rejected_result(MULTIPLE_DATA_ROWS))
        .otherwise(let(split_rows, _validate_cells))
    )


def _validate_cells(split_rows: Column) -> Column:
    headers, cells = split_rows[0], split_rows[1]
    return when(
        size(headers) == size(cells), _build_parse_result(VALID, headers, cells)
    ).otherwise(build_rejected_result(COLUMN_MISMATCH))

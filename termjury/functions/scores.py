"""Numeric score expressions. Parsing is strict because the ledger stores unvalidated model text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, shiftright, sort_array, when

from termjury.functions.common import let

GRADES = (1, 2, 3, 4, 5)
BORDERLINE_GRADES = (2, 3)

# A concept is accepted if its median is >= ACCEPT_THRESHOLD and rejected if < REJECT_THRESHOLD.
ACCEPT_THRESHOLD = 4
REJECT_THRESHOLD = 2


def valid_score() -> Column:
    """Return the score as an integer, or null unless the reply parsed and it is one digit, 1-5."""
    score = col("relevance_score")
    is_valid_digit = score.isin([str(grade) for grade in GRADES])
    return when(col("parse_success") & is_valid_digit, score.try_cast("int"))


def ancestor_used() -> Column:
    """Check whether the model reported using the ancestors; null unless the flag is 0 or 1."""
    flag = col("looked_up_ancestor")
    return when(flag.isin("0", "1"), flag == "1")


def has_commentary() -> Column:
    """Check whether the commentary is neither empty nor ``N/A``."""
    return ~col("commentary").isin("", "N/A")


def verdict(median: Column) -> Column:
    """Classify a median as ``accepted``, ``borderline`` or ``rejected``; null without votes."""
    return (
        when(median >= ACCEPT_THRESHOLD, "accepted")
        .when(median >= REJECT_THRESHOLD, "borderline")
        .when(median.isNotNull(), "rejected")
    )


def median_vote_score(votes: Column) -> Column:
    """Return the median score of an ``array<struct<llm_model, score>>``."""

    def median_of_sorted(scores: Column) -> Column:
        size = F.size(scores)
        return (
            get(scores, shiftright(size - 1, 1)) + get(scores, shiftright(size, 1))
        ) / 2

    return let(sort_array(votes["score"]), median_of_sorted)

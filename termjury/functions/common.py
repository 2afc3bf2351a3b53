"""Column helpers shared across jobs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    date_from_unix_date,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sha2,
    unhex,
    unix_micros,
)

_MICROS_PER_DAY = 86_400_000_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    # Aggregating an empty array passes the initial value directly to the finish function.
    return aggregate(array(), value, lambda acc, _: acc, body)


def null_to_empty(text: Column | str) -> Column:
    """Cast the column to string and replace nulls with the empty string."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit(""))


def digest(text: Column | str) -> Column:
    """Hash the full text into a 32-byte SHA-256 key, to avoid shuffling long prompts."""
    return unhex(sha2(text, 256))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    midnight = micros - pmod(micros, lit(_MICROS_PER_DAY))
    return date_from_unix_date((midnight / _MICROS_PER_DAY).cast("int"))


def words(text: Column | str) -> Column:
    """Tokenize text in any Unicode script into distinct lowercase words."""
    tokens = regexp_extract_all(
        lower(null_to_empty(text)), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return array_distinct(tokens)

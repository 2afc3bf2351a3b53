"""Column expressions that apply the retry policy to logged model calls."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    col,
    get,
    lit,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from termjury.functions.common import let, null_to_empty
from termjury.functions.replies import VALID, parse_reply, build_rejected_result
from termjury.schemas import MAX_ATTEMPTS

NOT_RECORDED = "not recorded"


def first_call_per_attempt(*columns: str) -> Column:
    """Aggregate a task's calls into an array holding the first logged call of each attempt.

    Each element has the call ID, error and ``columns``, or is null if no call was logged. The
    result has a fixed size, so partial aggregation works however many times a task was run.
    """
    call = struct("call_id", "call_error", *columns)
    attempts = range(1, MAX_ATTEMPTS + 1)
    return array(
        *(F.min(when(col("attempt") == attempt, call)) for attempt in attempts)
    )


def resolve_attempts(calls: Column) -> Column:
    """Process a task's attempts in order until a reply is valid; later replies are not parsed.

    Returns ``struct<attempts, raw_llm_output, processing_error, parse_error, parsed>``. The reply
    and error fields each keep their latest value, so a success does not clear earlier errors.
    """

    def apply_attempt(state: Column, attempt: Column) -> Column:
        call = get(calls, attempt - 1)
        error = when(call.isNull(), NOT_RECORDED).otherwise(call["call_error"])
        reply = null_to_empty(call["raw_llm_output"])

        def build_reply_state(parsed: Column) -> Column:
            status = parsed["status"]
            parse_error = when(status == VALID, state["parse_error"]).otherwise(status)
            return _build_attempt_state(
                attempt, reply, state["processing_error"], parse_error, parsed
            )

        error_state = _build_attempt_state(
            attempt,
            state["raw_llm_output"],
            error,
            state["parse_error"],
            state["parsed"],
        )
        return (
            when(state["parsed"]["status"] == VALID, state)
            .when(error.isNotNull(), error_state)
            .otherwise(let(parse_reply(reply), build_reply_state))
        )

    empty = lit("")
    initial = _build_attempt_state(
        lit(0), empty, empty, empty, build_rejected_result(NOT_RECORDED)
    )
    return aggregate(sequence(lit(1), lit(MAX_ATTEMPTS)), initial, apply_attempt)


def resolve_parsed_attempts(calls: Column) -> Column:
    """Like ``resolve_attempts``, for calls already parsed into ``status`` and ``relevance_score``.

    Returns ``struct<attempts, relevance_score, processing_error, parse_error, parse_success>``.
    """
    success_pos = array_position(calls["status"], VALID).cast("int")
    attempts = F.slice(
        calls, 1, when(success_pos > 0, success_pos).otherwise(MAX_ATTEMPTS)
    )

    def last_non_null(getter: Callable[[Column], Column]) -> Column:
        return null_to_empty(
            try_element_at(array_compact(transform(attempts, getter)), lit(-1))
        )

    def get_error(call: Column) -> Column:
        return when(call.isNull(), NOT_RECORDED).otherwise(call["call_error"])

    return struct(
        size(attempts).alias("attempts"),
        last_non_null(lambda c: c["relevance_score"]).alias("relevance_score"),
        last_non_null(get_error).alias("processing_error"),
        last_non_null(lambda c: when(c["status"] != VALID, c["status"])).alias(
            "parse_error"
        ),
        (success_pos > 0).alias("parse_success"),
    )


def _build_attempt_state(
    attempts: Column,
    reply: Column,
    call_error: Column,
    parse_error: Column,
    parsed: Column,
) -> Column:
    return struct(
        attempts.alias("attempts"),
        reply.alias("raw_llm_output"),
        call_error.alias("processing_error"),
        parse_error.alias("parse_error"),
        parsed.alias("parsed"),
    )

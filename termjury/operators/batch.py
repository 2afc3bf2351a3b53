"""Derive the state of each request from a batch service's responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    max_by,
    row_number,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
)

from termjury.functions.attempts import first_call_per_attempt
from termjury.functions.common import let
from termjury.operators.conditions import stored_sets
from termjury.operators.panels import play_slots
from termjury.operators.skew import spread_join
from termjury.schemas import BATCH_REPLIES, MAX_ATTEMPTS
from termjury.sources.scratch import materialize

UNREADABLE = "unreadable body"
UNKNOWN_REQUEST = "unknown request"
UNANSWERED = "unanswered"

_HTTP_OK = 200


def decode_responses(replies_df: DataFrame) -> DataFrame:
    """Parse the model's reply into ``raw_llm_output``, or set ``call_error`` on failure."""

    def extract_content(wrapped_body: Column) -> Column:
        content = try_variant_get(
            wrapped_body, "$[0].choices[0].message.content", "variant"
        )
        is_single_value = try_variant_get(wrapped_body, "$[1]", "string") == "end"
        return when(
            is_single_value & (schema_of_variant(content) == "STRING"),
            content.cast("string"),
        )

    # The parser ignores data after the first JSON value, so wrap the body in an array to detect it.
    wrapped_body = try_parse_json(concat(lit("["), "body", lit(',"end"]')))
    is_http_ok = col("status_code") == _HTTP_OK
    error = when(~is_http_ok, concat(lit("status "), "status_code")).when(
        col("raw_llm_output").isNull(), UNREADABLE
    )
    decoded_df = replies_df.withColumn(
        "raw_llm_output", when(is_http_ok, let(wrapped_body, extract_content))
    )
    return decoded_df.withColumn("call_error", error)


def request_states(
    requests_df: DataFrame, replies_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Return ids, ``n_attempts`` and ``OUTCOME_COLUMNS`` per request whose set is not yet stored.

    A request's attempts are its first five responses. It is ``finished`` after a valid response or
    the fifth attempt; until then, ``reason`` explains why the last attempt failed.
    """
    attempt_number = row_number().over(
        Window.partitionBy("request_id").orderBy("call_id")
    )
    # Spark also applies the limit before the shuffle, so requests with many responses stay small.
    slots_df = (
        decode_responses(replies_df)
        .select(
            "request_id",
            col("reply_id").alias("call_id"),
            "raw_llm_output",
            "call_error",
        )
        .dropDuplicates(["request_id", "call_id"])
        .withColumn("attempt", attempt_number)
        .filter(col("attempt") <= MAX_ATTEMPTS)
        .groupBy("request_id")
        .agg(
            first_call_per_attempt("raw_llm_output").alias("slots"),
            F.max("attempt").alias("n_attempts"),
            max_by("call_error", "attempt").alias("last_error"),
        )
    )
    ids_df = requests_df.select("request_id", "concept_set_id")
    pending_df = spread_join(
        ids_df, stored_sets(ledger_df), ["concept_set_id"], "left_anti"
    )
    outcomes_df = play_slots(
        pending_df.join(slots_df.hint("merge"), "request_id", "left")
    )
    n_attempts = zeroifnull("n_attempts")
    reason = when(n_attempts == 0, UNANSWERED).otherwise(
        coalesce("last_error", "parse_error")
    )
    is_finished = col("parse_success") | (n_attempts == MAX_ATTEMPTS)
    states_df = outcomes_df.withColumns(
        {"n_attempts": n_attempts, "finished": is_finished, "reason": reason}
    )
    return states_df.drop("attempts", "last_error")


def follow_up_requests(
    requests_df: DataFrame, replies_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Return unfinished requests that block their sets, with ``next_attempt`` and ``reason``."""
    unfinished_df = request_states(requests_df, replies_df, ledger_df).filter(
        ~col("finished")
    )
    retries_df = unfinished_df.selectExpr(
        "request_id", "n_attempts + 1 AS next_attempt", "reason"
    )
    return requests_df.join(retries_df, "request_id")


def find_unmatched_replies(requests_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Return deduplicated responses that are unreadable or match no request, with the ``reason``."""
    unknown_ids_df = (
        replies_df.select("request_id")
        .distinct()
        .join(requests_df, "request_id", "left_anti")
    )
    # Materialize so Spark knows this side is small and can join without shuffling response bodies.
    unknown_df = materialize(
        unknown_ids_df.withColumn("unknown", lit(True)), "unknown_requests"
    )
    reason = when(col("unknown"), UNKNOWN_REQUEST).when(
        col("call_error") == UNREADABLE, UNREADABLE
    )
    return (
        spread_join(decode_responses(replies_df), unknown_df, ["request_id"], "left")
        .select(*BATCH_REPLIES.names, reason.alias("reason"))
        .dropna(subset="reason")
        .dropDuplicates(["reply_id"])
    )

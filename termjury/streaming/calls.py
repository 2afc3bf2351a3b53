"""Streaming jobs over the model call log. Calls may be late, duplicated or out of order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from termjury.functions.attempts import first_call_per_attempt, resolve_parsed_attempts
from termjury.functions.replies import (
    VALID,
    parse_reply,
    build_rejected_result,
    extract_review_fields,
)
from termjury.operators.concepts import set_members
from termjury.operators.skew import shuffle_partitions, spread_join
from termjury.schemas import MAX_ATTEMPTS, PAIR_KEYS, REVIEW_FIELDS, TASK_KEYS
from termjury.sources.scratch import materialize_bucketed
from termjury.sources.tables import BatchId, Table
from termjury.streaming.dedup import deduplicate_stream
from termjury.streaming.sinks import KeyedTable, StreamRun

CALL_ERROR = "call_error"


def route_replies(
    calls: DataFrame, grades: Table, quarantine: Table, run: StreamRun
) -> StreamingQuery:
    """Deduplicate calls; append valid replies to ``grades``, other calls raw to ``quarantine``."""
    parsed = when(col("call_error").isNull(), parse_reply(col("raw_llm_output")))
    raw_columns = ["raw_llm_output", "call_error"]
    parsed_calls = (
        _deduplicate_call_stream(calls, *TASK_KEYS, *raw_columns)
        .withColumn("parsed", coalesce(parsed, build_rejected_result(CALL_ERROR)))
        .withColumn("fields", extract_review_fields(col("parsed")))
        .select("call_id", *TASK_KEYS, "parsed.status", "fields.*", *raw_columns)
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        is_valid = col("status") == VALID
        batch_df.persist()
        try:
            grades.append(batch_df.filter(is_valid).drop(*raw_columns), batch_id)
            quarantine.append(batch_df.filter(~is_valid).drop(*REVIEW_FIELDS), batch_id)
        finally:
            batch_df.unpersist()

    return run.for_each_batch(parsed_calls, "append", write_batch)


def track_outcomes(calls: DataFrame, outcomes: Table, run: StreamRun) -> StreamingQuery:
    """Upsert each task's current outcome, which a late-arriving call can still change.

    A task's state holds the parsed result of the first call of each attempt, so the retry policy
    can be re-evaluated. Raw replies are parsed once, map-side, and are never shuffled or stored.
    """
    succeeded = col("call_error").isNull()
    parsed_calls = calls.withColumn(
        "parsed", parse_reply(when(succeeded, col("raw_llm_output")))
    )
    result_columns = {
        "status": when(succeeded, col("parsed.status")),
        "relevance_score": extract_review_fields(col("parsed"))["relevance_score"],
    }
    selected_columns = [
        *TASK_KEYS,
        "attempt",
        "started_at",
        "call_error",
        *result_columns,
    ]
    current_outcomes = (
        _deduplicate_call_stream(
            parsed_calls.withColumns(result_columns), *selected_columns
        )
        .groupBy(*TASK_KEYS)
        .agg(
            first_call_per_attempt(*result_columns).alias("slots"),
            count("*").alias("n_calls"),
            F.max("started_at").alias("last_started_at"),
        )
        .withColumn("outcome", resolve_parsed_attempts(col("slots")))
        .select(*TASK_KEYS, "outcome.*", "n_calls", "last_started_at")
    )
    return run.for_each_batch(
        current_outcomes, "update", KeyedTable(outcomes, TASK_KEYS).upsert
    )


def track_health(
    calls: DataFrame,
    health: Table,
    run: StreamRun,
    window: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Upsert each model's call volume, error rate and mean latency per sliding window."""
    failed = col("call_error").isNotNull()
    window_metrics = (
        _deduplicate_call_stream(
            calls, "llm_model", "started_at", "elapsed_ms", failed.alias("failed")
        )
        .groupBy("llm_model", F.window("started_at", window, slide))
        .agg(
            count("*").alias("n_calls"),
            count_if("failed").alias("n_errors"),
            avg(when(~col("failed"), col("elapsed_ms"))).alias("mean_ms"),
        )
        .selectExpr(
            "llm_model",
            "window.start AS window_start",
            "n_calls",
            "n_errors",
            "n_errors / n_calls AS error_share",
            "mean_ms",
        )
    )
    sink = KeyedTable(health, ["llm_model", "window_start"])
    return run.for_each_batch(window_metrics, "update", sink.upsert)


def track_progress(
    calls: DataFrame,
    concepts: DataFrame,
    models: Sequence[str],
    progress: Table,
    run: StreamRun,
) -> StreamingQuery:
    """Upsert the planned, started and finished task counts for each concept set.

    A task finishes on a valid reply or on its last attempt, so failed tasks count as finished.
    Each task emits each milestone once, so the counts never decrease. Set members are bucketed
    and sorted along with their set's total, to avoid shuffling them in every micro-batch.
    """
    members = set_members(concepts)
    planned_counts = members.groupBy("concept_set_id").agg(
        (count("*") * len(models)).alias("n_planned")
    )
    n_buckets = run.partitions or shuffle_partitions(concepts.sparkSession)
    members = materialize_bucketed(
        spread_join(members, planned_counts, ["concept_set_id"]),
        "members",
        n_buckets,
        PAIR_KEYS,
    )

    is_valid = parse_reply(col("raw_llm_output"))["status"] == VALID
    is_final = (col("attempt") == MAX_ATTEMPTS) | (
        col("call_error").isNull() & is_valid
    )
    milestones = when(is_final, lit(["started", "finished"])).otherwise(
        lit(["started"])
    )
    milestone_events = (
        calls.filter(col("attempt").between(1, MAX_ATTEMPTS))
        .filter(col("llm_model").isin(list(models)))
        .select(*TASK_KEYS, explode(milestones).alias("milestone"))
    )
    counts = (
        deduplicate_stream(milestone_events, milestone_events.columns)
        .join(members, list(PAIR_KEYS))
        .groupBy("concept_set_id")
        .agg(
            F.max("n_planned").alias("n_planned"),
            count_if(col("milestone") == "started").alias("n_started"),
            count_if(col("milestone") == "finished").alias("n_finished"),
        )
        .selectExpr(
            "concept_set_id",
            "n_planned",
            "n_started",
            "n_finished",
            "100 * n_finished / n_planned AS percent_complete",
        )
    )
    return run.for_each_batch(
        counts, "update", KeyedTable(progress, ["concept_set_id"]).upsert
    )


def _deduplicate_call_stream(calls: DataFrame, *columns: Column | str) -> DataFrame:
    return deduplicate_stream(calls.select("call_id", *columns), ["call_id"])

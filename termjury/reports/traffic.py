"""Model service metrics from the call log: retries, errors, usage, concurrency and latency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    max_by,
    min_by,
    percentile_approx,
    regexp_replace,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from termjury.functions.common import utc_day
from termjury.operators.conditions import deduplicate_conditions
from termjury.operators.panels import recorded_outcomes
from termjury.operators.replies import deduplicate_calls
from termjury.operators.skew import running_total, spread_join
from termjury.schemas import MAX_ATTEMPTS, PAIR_KEYS, TASK_KEYS

LATENCY_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def attempt_funnel(calls: DataFrame) -> DataFrame:
    """Count the tasks that reached each attempt and those that succeeded on it, per model."""
    outcomes = (
        recorded_outcomes(calls)
        .groupBy("llm_model", "attempts", "parse_success")
        .count()
    )
    steps = outcomes.withColumn("attempt", explode(sequence(lit(1), lit(MAX_ATTEMPTS))))

    def count_tasks(predicate: str) -> Column:
        return F.sum(when(F.expr(predicate), col("count")).otherwise(0))

    return steps.groupBy("llm_model", "attempt").agg(
        count_tasks("attempts >= attempt").alias("n_reached"),
        count_tasks("parse_success AND attempts = attempt").alias("n_succeeded"),
        (count_tasks("parse_success AND attempts <= attempt") / F.sum("count")).alias(
            "cumulative_share"
        ),
    )


def error_patterns(calls: DataFrame) -> DataFrame:
    """Aggregate call errors by model and error message, with numbers masked."""
    failed = calls.filter(col("call_error").isNotNull())
    patterns = (
        deduplicate_calls(failed, *TASK_KEYS, "started_at", "call_error")
        .groupBy(
            "llm_model", regexp_replace("call_error", "[0-9]+", "#").alias("pattern")
        )
        .agg(
            count("*").alias("n_calls"),
            count_distinct(*PAIR_KEYS).alias("n_tasks"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
            min_by("call_error", "call_id").alias("example"),
        )
    )
    totals = deduplicate_calls(calls, "llm_model").groupBy("llm_model").count()
    return spread_join(patterns, totals, ["llm_model"]).select(
        "llm_model",
        "pattern",
        "n_calls",
        "n_tasks",
        (col("n_calls") / col("count")).alias("share"),
        "first_seen",
        "last_seen",
        "example",
    )


def usage_rollup(calls: DataFrame, conditions: DataFrame) -> DataFrame:
    """Roll up calls, time and reply size by set and model, by set and overall; null marks a total."""
    keys = ["concept_set_id", "llm_model"]
    measures = {
        "n_calls": lit(1),
        "n_retries": (col("attempt") > 1).cast("int"),
        "n_errors": col("call_error").isNotNull().cast("int"),
        "total_ms": col("elapsed_ms"),
        "reply_chars": length("raw_llm_output"),
    }
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in measures]
    per_call = deduplicate_calls(
        calls, *keys, *(expr.alias(name) for name, expr in measures.items())
    )
    detail = per_call.groupBy(*keys).agg(*sums)
    condition_names = deduplicate_conditions(conditions).select(
        "concept_set_id", "condition"
    )
    return (
        detail.groupingSets([keys, keys[:1]], *keys)
        .agg(*sums)
        .join(condition_names, "concept_set_id", "left")
        .unionByName(detail.agg(*sums), allowMissingColumns=True)
        .select(*keys, "condition", *measures)
    )


def daily_peak_concurrency(calls: DataFrame) -> DataFrame:
    """Return the peak number of concurrent calls and its timestamp, per model and UTC day.

    Start events count +1 and end events -1, so the running total is the number of calls in flight.
    On equal timestamps, ends sort first, so the total after the last start is the true count.
    """
    timed = deduplicate_calls(
        calls.filter("elapsed_ms > 0"), "llm_model", "started_at", "elapsed_ms"
    )
    offset_us = when(
        col("change") < 0, col("elapsed_ms").cast("long") * 1_000
    ).otherwise(0)
    events = timed.withColumn("change", explode(lit([1, -1]))).select(
        "llm_model",
        timestamp_micros(unix_micros("started_at") + offset_us).alias("at"),
        "change",
        "call_id",
    )
    order_cols = ["at", "change", "call_id"]
    concurrency = running_total(
        events, col("change"), "in_flight", order_cols, ["llm_model"]
    )
    # Pre-aggregate by concurrency level so the many start events go through a hash aggregate.
    levels = (
        concurrency.filter("change > 0")
        .groupBy("llm_model", utc_day("at").alias("day"), "in_flight")
        .agg(count("*").alias("starts"), F.min("at").alias("at"))
    )
    return levels.groupBy("llm_model", "day").agg(
        F.sum("starts").alias("n_calls"),
        F.max("in_flight").alias("peak_calls"),
        max_by("at", "in_flight").alias("peak_at"),
    )


def outages(calls: DataFrame, min_calls: int = 10) -> DataFrame:
    """Find runs of at least ``min_calls`` consecutive failed calls for each model.

    Uses gaps and islands: failures with the same number of preceding successes form one run.
    """
    succeeded = col("call_error").isNull().cast("int").alias("answered")
    unique_calls = deduplicate_calls(
        calls, "llm_model", "started_at", "concept_set_id", succeeded
    )
    order_cols = ["started_at", "call_id"]
    runs = running_total(
        unique_calls, col("answered"), "answers_before", order_cols, ["llm_model"]
    )
    return (
        runs.filter("answered = 0")
        .groupBy("llm_model", "answers_before")
        .agg(
            min_by("call_id", struct(*order_cols)).alias("first_call_id"),
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
            count("*").alias("n_calls"),
            count_distinct("concept_set_id").alias("n_sets"),
        )
        .filter(col("n_calls") >= min_calls)
        .drop("answers_before")
    )


def latency_quantiles(calls: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate latency quantiles of successful calls per model and UTC day.

    Rows with a null day cover all days. The relative rank error is at most ``1 / accuracy``.
    """
    succeeded = calls.filter("call_error IS NULL AND elapsed_ms IS NOT NULL")
    timed = deduplicate_calls(
        succeeded, "llm_model", utc_day("started_at").alias("day"), "elapsed_ms"
    )
    quantiles = percentile_approx(
        "elapsed_ms", list(LATENCY_QUANTILES.values()), accuracy
    )
    return timed.groupingSets(
        [["llm_model", "day"], ["llm_model"]], "llm_model", "day"
    ).agg(
        count("*").alias("n_calls"),
        *(quantiles[index].alias(name) for index, name in enumerate(LATENCY_QUANTILES)),
        F.max("elapsed_ms").alias("max_ms"),
    )

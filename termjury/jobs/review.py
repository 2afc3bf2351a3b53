"""Jobs that grade concepts and persist the results."""

import math
from contextlib import suppress
from functools import partial
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, lit

from termjury.jobs.study import (
    REHEARSED,
    AnswerOptions,
    GradingOptions,
    Storage,
    JobContext,
)
from termjury.operators.concepts import (
    Concepts,
    filter_listings,
    prepare_concepts,
    require_columns,
)
from termjury.operators.conditions import (
    get_set_candidates,
    deduplicate_conditions,
    pending_sets,
    stored_sets,
)
from termjury.operators.evaluation import evaluate
from termjury.operators.panels import LivePanel, ThriftyPanel
from termjury.operators.skew import spread_join
from termjury.plans import review
from termjury.schemas import CALL_LOG, LEDGER, MEMBER_TYPES, TASK_KEYS
from termjury.sources.scratch import materialize
from termjury.sources.settings import select_models


def review_conditions(
    spark: SparkSession,
    data_dir: str,
    *,
    selector: str | None = None,
    log: str | None = None,
    sets_per_commit: int | None = None,
    tasks_per_commit: int | None = None,
    **options: Unpack[GradingOptions],
) -> DataFrame:
    """Review every condition whose set has no stored results, and return the full results table.

    ``selector`` selects a single model instead of the default panel. ``log`` names the call log
    table for a live review.
    """
    ctx = JobContext(spark, data_dir, **options)
    return review.review_conditions(
        ctx.conditions,
        ctx.concepts,
        ctx.panel(select_models(ctx.model_panel, selector) if selector else None),
        ctx.rubric,
        table=ctx.results_table(),
        log=log and ctx.table(log, "calls"),
        sets_per_commit=sets_per_commit,
        tasks_per_commit=tasks_per_commit,
    ).results


def review_conditions_live(
    spark: SparkSession, data_dir: str, **options: Unpack[GradingOptions]
) -> DataFrame:
    """Run an initial review with model clients (stubs by default), writing to a new table."""
    ctx = JobContext(spark, data_dir, **options)
    panel = ctx.panel(default=REHEARSED)
    return review.review_conditions(
        ctx.conditions, ctx.concepts, panel, ctx.rubric, table=ctx.named_table()
    ).results


def log_review_attempts(
    spark: SparkSession,
    data_dir: str,
    *,
    log: str | None = None,
    concepts: Concepts | None = None,
    **options: Unpack[GradingOptions],
) -> DataFrame:
    """Run ``review_conditions_live`` while logging every call, and return the log.

    The log uses the ``model_calls`` schema, so traffic reports and streaming jobs can read it.
    ``concepts`` overrides the study's concept table.
    """
    ctx = JobContext(spark, data_dir, **options)
    log_table = ctx.table(log, "calls")
    review.review_conditions(
        ctx.conditions,
        ctx.concepts if concepts is None else concepts,
        ctx.panel(default=REHEARSED),
        ctx.rubric,
        table=ctx.named_table(),
        log=log_table,
    )
    return log_table.read(if_absent=CALL_LOG)


def review_with_hosted_models(
    spark: SparkSession,
    data_dir: str,
    *,
    endpoint: str,
    selector: str | None = None,
    log: str | None = None,
    **options: Unpack[GradingOptions],
) -> DataFrame:
    """Resume the review with hosted models, and return the full results table.

    ``temperature`` overrides the value in the panel table. See ``ChatService`` for authentication.
    """
    return review_conditions(
        spark, data_dir, endpoint=endpoint, selector=selector, log=log, **options
    )


def review_selected_model(
    spark: SparkSession,
    data_dir: str,
    *,
    selector: str | None = None,
    **options: Unpack[GradingOptions],
) -> DataFrame:
    """Resume the review with one model, by default the first by selector; return the new rows."""
    ctx = JobContext(spark, data_dir, **options)
    if selector is None:
        selector = ctx.model_panel.agg(F.min("selector")).first()[0]
    panel = ctx.panel(select_models(ctx.model_panel, selector))
    return review.review_conditions(
        ctx.conditions, ctx.concepts, panel, ctx.rubric, table=ctx.results_table()
    ).added


def review_by_name_match(
    spark: SparkSession, data_dir: str, **options: Unpack[Storage]
) -> DataFrame:
    """Resume the review with a rule-based grader, and return the full results table.

    No model is called. The grader checks whether the condition's description contains the
    concept name and adds the result to the table as a ``mentioned`` column.
    """

    def match_names(candidates_df: DataFrame) -> list[Column]:
        name = candidates_df["concept_name"]
        is_mentioned = (name != "") & candidates_df["clinical_prompt"].contains(name)
        return [
            candidates_df["concept_id"],
            name,
            lit("name_match").alias("llm_model"),
            is_mentioned.eqNullSafe(True).alias("mentioned"),
        ]

    ctx = JobContext(spark, data_dir, **options)
    return review.review_conditions(
        ctx.conditions, ctx.concepts, grader=match_names, table=ctx.results_table()
    ).results


def review_conditions_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    commits: int = 3,
    **options: Unpack[AnswerOptions],
) -> DataFrame:
    """Simulate a restart: interrupt a new review after one commit, resume, and summarize per set.

    ``saved_in_run`` identifies which of the two runs evaluated and committed the set.
    """

    class SimulatedInterruption(Exception):
        pass

    def interrupt_if_incomplete(completed: int, total: int) -> None:
        if completed < total:
            raise SimulatedInterruption

    ctx = JobContext(spark, data_dir, **options)
    table = ctx.table(None, "drill")
    set_ids_df = (
        filter_listings(ctx.concepts, MEMBER_TYPES).select("concept_set_id").distinct()
    )
    n_sets = (
        deduplicate_conditions(ctx.conditions)
        .join(set_ids_df, "concept_set_id")
        .count()
    )
    run_review = partial(
        review.review_conditions,
        ctx.conditions,
        ctx.concepts,
        ctx.panel(),
        ctx.rubric,
        table=table,
        sets_per_commit=max(1, math.ceil(n_sets / commits)),
    )
    with suppress(SimulatedInterruption):
        run_review(on_commit=interrupt_if_incomplete)
    first_run_sets_df = materialize(
        stored_sets(table.read(if_absent=LEDGER)), "saved_sets"
    )
    return (
        run_review()
        .results.groupBy("concept_set_id", "condition")
        .agg(
            count("*").alias("n_rows"),
            count_if("parse_success").alias("n_parsed"),
            count_distinct("concept_id").alias("n_concepts"),
        )
        .join(
            first_run_sets_df.withColumn("saved_in_run", lit(1)),
            "concept_set_id",
            "left",
        )
        .fillna(2, "saved_in_run")
    )


def review_condition(
    spark: SparkSession,
    data_dir: str,
    *,
    ordinal: int | None = None,
    **options: Unpack[GradingOptions],
) -> DataFrame:
    """Review one condition, add its rows to the results table, and return the table.

    If ``ordinal`` is omitted, review the condition of the largest pending set.
    """
    ctx = JobContext(spark, data_dir, **options)
    results_table = ctx.results_table()
    if ordinal is None:
        pending_df = pending_sets(ctx.conditions, results_table.read())
        counts_df = pending_df.join(
            _count_rows_per_set(ctx.concepts), "concept_set_id", "left"
        )
        conditions_df = counts_df.withColumnRenamed("condition", "name").orderBy(
            desc("count"), "ordinal"
        )
    else:
        conditions_df = ctx.conditions.filter(col("ordinal") == ordinal)
    condition = conditions_df.first()
    if condition is None and ordinal is not None:
        raise ValueError(f"No condition has the ordinal {ordinal}")
    if condition is None:
        return results_table.read()
    return review.review_condition(
        condition.asDict(), ctx.concepts, ctx.panel(), ctx.rubric, table=results_table
    ).results


def review_concept_set(
    spark: SparkSession,
    data_dir: str,
    *,
    concept_set_id: int | None = None,
    **options: Unpack[GradingOptions],
) -> DataFrame:
    """Review one set (the largest by default) and overwrite a snapshot table with the results."""
    ctx = JobContext(spark, data_dir, **options)
    if concept_set_id is None:
        largest_set = (
            _count_rows_per_set(ctx.concepts)
            .orderBy(desc("count"), "concept_set_id")
            .first()
        )
        concept_set_id = largest_set.concept_set_id if largest_set else None
    conditions_df = ctx.conditions.filter(col("concept_set_id") == lit(concept_set_id))
    condition = conditions_df.orderBy("ordinal").first()
    return review.review_concept_set(
        ctx.concepts,
        concept_set_id,
        ctx.panel(),
        ctx.rubric,
        condition.clinical_prompt if condition else "",
        table=ctx.named_table(),
    )


def evaluate_concepts(
    spark: SparkSession, data_dir: str, **options: Unpack[AnswerOptions]
) -> DataFrame:
    """Grade every candidate in every set with each default model.

    Sets with stored results are included, and nothing is written to the results table.
    """
    ctx = JobContext(spark, data_dir, **options)
    descriptions_df = deduplicate_conditions(ctx.conditions).select(
        "concept_set_id", "clinical_prompt"
    )
    prepared_df = prepare_concepts(ctx.concepts)
    candidates_df = spread_join(
        prepared_df, descriptions_df, ["concept_set_id"], "left"
    )
    panel = ctx.panel()
    results_df = evaluate(candidates_df, panel, ctx.rubric)
    return (
        materialize(results_df, "evaluations")
        if isinstance(panel, LivePanel)
        else results_df
    )


def invoke_models(
    spark: SparkSession, data_dir: str, **options: Unpack[AnswerOptions]
) -> DataFrame:
    """Send each pending prompt once (to a stub by default) and return the raw reply or error."""
    ctx = JobContext(spark, data_dir, **options)
    panel = ctx.panel(default=REHEARSED, max_attempts=1)
    results_df = evaluate(ctx.pending_candidates(), panel, ctx.rubric)
    return materialize(
        results_df.select(*TASK_KEYS, "raw_llm_output", "processing_error"), "replies"
    )


def review_with_prompt_reuse(
    spark: SparkSession, data_dir: str, **options: Unpack[AnswerOptions]
) -> DataFrame:
    """Evaluate pending tasks, deduplicating prompts and reusing stored replies to reduce cost."""
    ctx = JobContext(spark, data_dir, **options)
    pending_df = pending_sets(ctx.conditions, ctx.ledger)
    panel = ThriftyPanel(ctx.panel(), ctx.ledger).for_sets(pending_df)
    results_df = evaluate(
        get_set_candidates(pending_df, ctx.concepts), panel, ctx.rubric
    )
    return results_df.select(*TASK_KEYS, "source", "raw_llm_output", "parse_success")


def _count_rows_per_set(concepts: DataFrame) -> DataFrame:
    require_columns(concepts)
    return (
        concepts.filter(col("concept_set_id").isNotNull())
        .groupBy("concept_set_id")
        .count()
    )

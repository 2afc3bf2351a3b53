"""Maintenance jobs that repair and refresh stored results."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from termjury.jobs.study import REHEARSED, GradingOptions, Storage, JobContext
from termjury.operators.concepts import attach_names
from termjury.operators.panels import RecordedPanel
from termjury.operators.staleness import evaluation_statuses
from termjury.plans import upkeep
from termjury.plans.renewal import bring_up_to_date
from termjury.schemas import TASK_KEYS
from termjury.sources.settings import extra_models, select_models


def attach_concept_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stored concept names against the source and fix missing or incorrect ones."""
    ctx = JobContext(spark, data_dir)
    return attach_names(ctx.ledger.select(*TASK_KEYS, "concept_name"), ctx.concepts)


def find_stale_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored evaluations whose rubric, description or concept has changed since grading."""
    ctx = JobContext(spark, data_dir)
    return evaluation_statuses(ctx.ledger, ctx.concepts, ctx.conditions, ctx.rubric)


def retry_failed_evaluations(
    spark: SparkSession, data_dir: str, **options: Unpack[GradingOptions]
) -> DataFrame:
    """Retry the failed rows in the results table and return the updated table."""
    ctx = JobContext(spark, data_dir, **options)
    panel = ctx.upkeep_panel(
        select_models(ctx.model_panel) + extra_models(ctx.model_panel)
    )
    if isinstance(panel, RecordedPanel):
        # Skip the alias filter: the call log also has responses from retired models.
        panel = RecordedPanel(ctx.calls)
    return upkeep.retry_failed(ctx.results_table(), panel)


def salvage_failed_evaluations(
    spark: SparkSession, data_dir: str, **options: Unpack[Storage]
) -> DataFrame:
    """Recover failed rows whose stored response can be reparsed, and return the updated table."""
    return upkeep.salvage_failed(JobContext(spark, data_dir, **options).results_table())


def complete_partial_sets(
    spark: SparkSession, data_dir: str, **options: Unpack[GradingOptions]
) -> DataFrame:
    """Backfill the concepts and models missing from stored sets, and return the new rows."""
    ctx = JobContext(spark, data_dir, **options)
    panel = ctx.upkeep_panel()
    results = ctx.results_table()
    return upkeep.complete_partial_sets(
        results, ctx.conditions, ctx.concepts, panel, ctx.rubric
    )


def backfill_added_model(
    spark: SparkSession, data_dir: str, **options: Unpack[GradingOptions]
) -> DataFrame:
    """Grade stored prompts with the models outside the default panel and return the new rows."""
    ctx = JobContext(spark, data_dir, **options)
    panel = ctx.upkeep_panel(extra_models(ctx.model_panel))
    return upkeep.backfill_models(ctx.results_table(), panel)


def refresh_stale_sets(
    spark: SparkSession, data_dir: str, **options: Unpack[GradingOptions]
) -> DataFrame:
    """Regrade sets with an outdated rubric or description and return the updated table."""
    ctx = JobContext(spark, data_dir, **options)
    panel = ctx.upkeep_panel()
    results = ctx.results_table()
    return upkeep.refresh_stale_sets(
        results, ctx.conditions, ctx.concepts, panel, ctx.rubric
    )


def sync_concept_changes(
    spark: SparkSession, data_dir: str, **options: Unpack[GradingOptions]
) -> DataFrame:
    """Sync stored sets with the current concept export and return change counts per set."""
    ctx = JobContext(spark, data_dir, **options)
    panel = ctx.upkeep_panel()
    results = ctx.results_table()
    return upkeep.sync_concept_changes(
        results, ctx.conditions, ctx.concepts, panel, ctx.rubric
    )


def bring_ledger_up_to_date(
    spark: SparkSession,
    data_dir: str,
    *,
    archive: str | None = None,
    commits: int = 3,
    **options: Unpack[GradingOptions],
) -> DataFrame:
    """Run each missing, failed or stale evaluation only once and return the results table.

    Removed rows are saved to ``archive``. Responses come from stub clients by default.
    """
    ctx = JobContext(spark, data_dir, **options)
    panel = ctx.upkeep_panel(default=REHEARSED)
    results = ctx.results_table()
    archive_table = ctx.table(archive, "archive")
    return bring_up_to_date(
        results,
        archive_table,
        ctx.conditions,
        ctx.concepts,
        panel,
        ctx.rubric,
        commits=commits,
    )


def compact_ledger(
    spark: SparkSession, data_dir: str, **options: Unpack[Storage]
) -> DataFrame:
    """Deduplicate reruns and double writes in the results table and return the remaining rows."""
    return upkeep.compact(JobContext(spark, data_dir, **options).results_table())

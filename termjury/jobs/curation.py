"""Jobs that aggregate model scores into verdicts and use them to curate concept sets."""

from collections.abc import Sequence
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from termjury.jobs.study import Storage, JobContext
from termjury.operators.votes import compute_consensus
from termjury.plans.publishing import publish_scores, release_sets
from termjury.reports import curation
from termjury.sources.exports import read_sheet, write_sheet

# Hardcoded because clinicians expect the same columns in every sheet, even if the panel changes.
SHEET_MODELS = ("alder_chat", "basalt-full", "cinder-think")


def consensus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate model scores into a consensus for each concept in each set."""
    return compute_consensus(JobContext(spark, data_dir).ledger)


def publish_typed_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Publish valid scores as integers, quarantine the remaining rows, and return both."""
    ctx = JobContext(spark, data_dir)
    return publish_scores(
        ctx.ledger, ctx.table(table, "scores"), ctx.table(quarantine, "unusable_scores")
    )


def curate_concept_sets(
    spark: SparkSession, data_dir: str, *, table: str | None = None
) -> DataFrame:
    """Publish a specific and a sensitive definition of every reviewed set."""
    ctx = JobContext(spark, data_dir)
    definitions = curation.set_definitions(ctx.ledger, ctx.concepts)
    return ctx.table(table, "definitions").replace(definitions)


def propose_set_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose adding accepted recommendations to their sets and removing rejected members."""
    ctx = JobContext(spark, data_dir)
    return curation.set_edits(ctx.ledger, ctx.concepts)


def release_concept_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    change_log: str | None = None,
    **options: Unpack[Storage],
) -> DataFrame:
    """Publish each set's final members and a change log with the reason for each change."""
    ctx = JobContext(spark, data_dir, **options)
    memberships = curation.final_memberships(ctx.ledger, ctx.concepts, ctx.decisions)
    return release_sets(
        memberships, ctx.named_table(), ctx.table(change_log, "set_changes")
    )


def export_review_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Sequence[str] = SHEET_MODELS,
    folder: str | None = None,
) -> DataFrame:
    """Write a CSV review sheet with one score column per model, then read it back."""
    ctx = JobContext(spark, data_dir)
    folder = ctx.place(folder, "sheet")
    sheet = curation.review_sheet(ctx.ledger, models)
    write_sheet(sheet, folder)
    return read_sheet(spark, folder, sheet.schema)


def set_record_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many patient records each set would keep or lose under the panel's verdicts."""
    ctx = JobContext(spark, data_dir)
    return curation.record_coverage(ctx.ledger, ctx.concepts)


def misplaced_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concepts rejected in one set but accepted in another, with their top-scoring set."""
    return curation.find_misplaced_concepts(JobContext(spark, data_dir).ledger)


def hierarchy_score_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag subtypes that the panel does not accept although it accepts their parent."""
    ctx = JobContext(spark, data_dir)
    return curation.subtype_conflicts(ctx.ledger, ctx.links)

"""Jobs that validate inputs and estimate pending work without calling a model."""

from pyspark.sql import DataFrame, SparkSession

from termjury.jobs.study import JobContext
from termjury.operators import concepts
from termjury.operators.conditions import get_set_listings, pending_sets
from termjury.operators.evaluation import build_requests
from termjury.reports import inventory, progress
from termjury.schemas import REQUESTS
from termjury.sources import concept_exports
from termjury.sources.exports import read_requests, write_requests
from termjury.sources.settings import select_models


def load_concept_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str | None = None,
    quarantine: str | None = None
) -> DataFrame:
    """Load a folder of CSV exports into a concept table, quarantining malformed records."""
    ctx = JobContext(spark, data_dir)
    return concept_exports.load_concept_exports(
        spark,
        data_dir,
        ctx.table(table, "concepts"),
        ctx.table(quarantine, "unreadable"),
    )


def validate_concept_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows per set that a review would drop or that have data quality issues."""
    return inventory.source_profile(JobContext(spark, data_dir).concepts)


def distinct_concept_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct concept ID and name pairs to identify IDs with multiple names."""
    return inventory.concept_names(JobContext(spark, data_dir).concepts)


def prepare_concepts(
    spark: SparkSession, data_dir: str, *, concept_set_id: int | None = None
) -> DataFrame:
    """Build the prompt text for each distinct candidate, optionally filtered to one set."""
    concepts_df = JobContext(spark, data_dir).concepts
    return concepts.prepare_concepts(concepts_df, concept_set_id=concept_set_id)


def plan_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which conditions a review would process and why it would skip the others."""
    ctx = JobContext(spark, data_dir)
    return progress.condition_plan(ctx.conditions, ctx.concepts, ctx.ledger)


def estimate_pending_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tasks, worst-case calls and prompt characters for each pending set."""
    ctx = JobContext(spark, data_dir)
    return progress.pending_workload(
        ctx.conditions, ctx.concepts, ctx.ledger, len(ctx.aliases), ctx.rubric
    )


def export_review_prompts(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Export pending prompts by model as JSON Lines for batch inference, and return them.

    The files also include each request's ID and the fields ``import_batch_replies`` needs to
    build its result row.
    """
    ctx = JobContext(spark, data_dir)
    folder = ctx.place(folder, "requests")
    models = select_models(ctx.model_panel)
    listings_df = get_set_listings(
        pending_sets(ctx.conditions, ctx.ledger), ctx.concepts
    )
    write_requests(build_requests(listings_df, models, ctx.rubric), folder)
    return read_requests(spark, folder, REQUESTS)


def review_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare completed and planned task counts per set, flagging incomplete stored sets."""
    ctx = JobContext(spark, data_dir)
    return progress.set_progress(ctx.conditions, ctx.concepts, ctx.ledger, ctx.aliases)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored result counts with source concept counts, per set and model and overall."""
    ctx = JobContext(spark, data_dir)
    return progress.count_reconciliation(ctx.ledger, ctx.concepts)

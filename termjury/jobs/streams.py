"""Streaming jobs that replay a stored table in micro-batches and write to scratch tables."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from termjury.jobs.study import GradingOptions, JobContext
from termjury.operators.results import union_results
from termjury.plans.review import Review
from termjury.schemas import REVIEW_FIELDS
from termjury.streaming import calls, reviews
from termjury.streaming.replay import replay, replay_in_order
from termjury.streaming.sinks import StreamRun


def stream_review_conditions(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    **options: Unpack[GradingOptions]
) -> DataFrame:
    """Review a stream of conditions ordered by ordinal, and return the newly added rows."""
    ctx = JobContext(spark, data_dir, **options)
    table, panel = ctx.results_table(), ctx.panel()
    run = StreamRun(ctx.place(None, "checkpoint"))
    batch_reviews: list[Review] = []
    for stream_df in replay_in_order(ctx.conditions, "ordinal", batches):
        reviews.review_submissions(
            stream_df,
            ctx.concepts,
            panel,
            ctx.rubric,
            table,
            run,
            on_review=batch_reviews.append,
        ).awaitTermination()
    return Review(
        table.read(), [commit for review in batch_reviews for commit in review.commits]
    ).added


def stream_new_candidates(
    spark: SparkSession, data_dir: str, *, batches: int = 3
) -> DataFrame:
    """Deduplicate and queue incoming candidates that have no stored result in their set."""
    ctx = JobContext(spark, data_dir)
    queue_table = ctx.table(None, "queue")
    concepts_stream, run = replay(ctx.concepts, batches)
    reviews.queue_candidates(
        concepts_stream, ctx.ledger, queue_table, run
    ).awaitTermination()
    return queue_table.read()


def stream_consensus_scores(
    spark: SparkSession, data_dir: str, *, batches: int = 3
) -> DataFrame:
    """Update each concept's consensus verdict as evaluations arrive."""
    ctx = JobContext(spark, data_dir)
    verdicts_table = ctx.table(None, "verdicts")
    evaluations_stream, run = replay(ctx.ledger, batches)
    reviews.track_verdicts(evaluations_stream, verdicts_table, run).awaitTermination()
    return verdicts_table.read()


def stream_parse_replies(
    spark: SparkSession, data_dir: str, *, batches: int = 3
) -> DataFrame:
    """Route incoming replies to the grades or quarantine table, and return the union of both."""
    ctx = JobContext(spark, data_dir)
    grades_table = ctx.table(None, "grades")
    quarantine_table = ctx.table(None, "rejected_replies")
    calls_stream, run = replay(ctx.calls, batches)
    calls.route_replies(
        calls_stream, grades_table, quarantine_table, run
    ).awaitTermination()
    valid_df = grades_table.read()
    return (
        union_results(valid_df, quarantine_table.read())
        .select(valid_df.columns)
        .fillna("", REVIEW_FIELDS)
    )


def stream_task_outcomes(
    spark: SparkSession, data_dir: str, *, batches: int = 3
) -> DataFrame:
    """Maintain one current outcome per task, handling late, duplicate and out-of-order calls."""
    ctx = JobContext(spark, data_dir)
    outcomes_table = ctx.table(None, "outcomes")
    calls_stream, run = replay(ctx.calls, batches)
    calls.track_outcomes(calls_stream, outcomes_table, run).awaitTermination()
    return outcomes_table.read()


def stream_call_health(
    spark: SparkSession, data_dir: str, *, batches: int = 3
) -> DataFrame:
    """Monitor each model's call volume, error rate and latency over one-hour sliding windows."""
    ctx = JobContext(spark, data_dir)
    health_table = ctx.table(None, "health")
    calls_stream, run = replay(ctx.calls, batches)
    calls.track_health(calls_stream, health_table, run).awaitTermination()
    return health_table.read()


def stream_review_progress(
    spark: SparkSession, data_dir: str, *, batches: int = 3
) -> DataFrame:
    """Track how many of each set's planned tasks have started and finished as calls arrive."""
    ctx = JobContext(spark, data_dir)
    progress_table = ctx.table(None, "progress")
    calls_stream, run = replay(ctx.calls, batches)
    calls.track_progress(
        calls_stream, ctx.concepts, ctx.aliases, progress_table, run
    ).awaitTermination()
    return progress_table.read()

"""Intermediate steps of a resumed review, for tracing where concepts are dropped or duplicated."""

from pyspark.sql import DataFrame, SparkSession

from termjury.functions.prompts import build_full_prompt
from termjury.jobs.study import JobContext
from termjury.operators import concepts, conditions
from termjury.operators.evaluation import fan_out
from termjury.rubric import DEFAULT_RUBRIC
from termjury.schemas import MEMBER_TYPES, PAIR_KEYS, TASK_KEYS


def first_condition_per_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the condition with the lowest ordinal for each set."""
    return conditions.deduplicate_conditions(JobContext(spark, data_dir).conditions)


def processed_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets that a review skips because they already have stored results."""
    return conditions.stored_sets(JobContext(spark, data_dir).ledger)


def pending_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first condition for each set with no stored results."""
    ctx = JobContext(spark, data_dir)
    return conditions.pending_sets(ctx.conditions, ctx.ledger)


def distinct_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated member listings, before prompt text is added."""
    listings_df = concepts.filter_listings(
        JobContext(spark, data_dir).concepts, MEMBER_TYPES
    )
    return concepts.deduplicate_candidates(listings_df)


def join_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grader input: prepared candidates of pending sets joined to their conditions."""
    return JobContext(spark, data_dir).pending_candidates()


def fanout_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one task per pending candidate and default model."""
    ctx = JobContext(spark, data_dir)
    return fan_out(ctx.pending_candidates(), ctx.aliases).select(*TASK_KEYS, "text")


def default_rubric_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prompt for each pending candidate using the default rubric."""
    candidates_df = JobContext(spark, data_dir).pending_candidates()
    return candidates_df.select(
        *PAIR_KEYS, build_full_prompt(DEFAULT_RUBRIC).alias("prompt")
    )

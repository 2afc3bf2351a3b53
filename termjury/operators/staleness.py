"""Detect stale evaluations by comparing stored prompts with the current ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from termjury.functions.common import digest
from termjury.functions.prompts import strip_leading_section
from termjury.operators.concepts import with_concept_text, filter_listings
from termjury.operators.conditions import deduplicate_conditions
from termjury.operators.skew import spread_join
from termjury.schemas import PAIR_KEYS, TASK_KEYS


def evaluation_statuses(
    ledger: DataFrame, concepts: DataFrame, conditions: DataFrame, rubric: str
) -> DataFrame:
    """Count each task's stored rows by the first section of their prompt that has changed.

    ``status`` is ``no_condition``, ``rubric_changed``, ``condition_changed``,
    ``concept_removed``, ``concept_changed`` or ``current``.
    """
    prefix_status = (
        when(col("clinical_prompt").isNull(), "no_condition")
        .when(col("after_rubric").isNull(), "rubric_changed")
        .when(col("text").isNull(), "condition_changed")
    )
    evaluations = _split_prompts(ledger, conditions, rubric, "left").select(
        *TASK_KEYS, prefix_status.alias("fault"), digest("text").alias("text")
    )
    listings = with_concept_text(filter_listings(concepts))
    current_pairs = listings.select(*PAIR_KEYS, lit(True).alias("listed")).distinct()
    text_hashes = listings.select(
        *PAIR_KEYS, digest("text").alias("text"), lit(True).alias("same")
    ).distinct()
    evaluations = spread_join(
        evaluations, text_hashes, [*PAIR_KEYS, "text"], "left", nulls_match=True
    )
    evaluations = spread_join(
        evaluations, current_pairs, PAIR_KEYS, "left", nulls_match=True
    )
    status = (
        when(col("fault").isNotNull(), col("fault"))
        .when(col("same"), "current")
        .when(col("listed"), "concept_changed")
        .otherwise("concept_removed")
    )
    return evaluations.groupBy(*TASK_KEYS, status.alias("status")).agg(
        count("*").alias("n_rows")
    )


def outdated_sets(ledger: DataFrame, conditions: DataFrame, rubric: str) -> DataFrame:
    """Return deduplicated conditions for sets with a stale rubric or description in any prompt."""
    prompts = _split_prompts(ledger, conditions, rubric, "inner")
    outdated = prompts.filter(col("text").isNull()).select("concept_set_id").distinct()
    return deduplicate_conditions(conditions).join(
        outdated, "concept_set_id", "left_semi"
    )


def _split_prompts(
    ledger: DataFrame, conditions: DataFrame, rubric: str, how: str
) -> DataFrame:
    """Strip the rubric and description from each prompt; the remainder is null on a mismatch.

    The rubric makes up most of a prompt, so it is stripped before the join. Rows without a prompt
    are excluded: they were not graded by a model, so they cannot be stale.
    """
    prompt = col("raw_llm_input")
    prompt_bodies = ledger.filter(prompt.isNotNull()).select(
        *TASK_KEYS, strip_leading_section(prompt, lit(rubric)).alias("after_rubric")
    )
    descriptions = deduplicate_conditions(conditions).select(
        "concept_set_id", "clinical_prompt"
    )
    return spread_join(prompt_bodies, descriptions, ["concept_set_id"], how).withColumn(
        "text", strip_leading_section(col("after_rubric"), col("clinical_prompt"))
    )

"""Workload estimates for the next review and progress reports for previous ones."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, length, lit, when

from termjury.functions.prompts import SECTION_SEPARATOR
from termjury.operators.concepts import (
    deduplicate_candidates,
    filter_listings,
    prepare_concepts,
)
from termjury.operators.conditions import (
    deduplicate_conditions,
    pending_sets,
    stored_sets,
    with_defaults,
)
from termjury.operators.skew import running_total, spread_join
from termjury.schemas import MAX_ATTEMPTS, MEMBER_TYPES, PAIR_KEYS


def condition_plan(
    conditions: DataFrame,
    concepts: DataFrame,
    results: DataFrame,
    types: Sequence[str] = MEMBER_TYPES,
) -> DataFrame:
    """Add a ``status`` to each condition: ``stored``, ``repeated``, ``empty`` or ``pending``."""
    nonempty_sets = filter_listings(concepts, types).select("concept_set_id").distinct()
    sets = (
        conditions.groupBy("concept_set_id")
        .agg(F.min("ordinal").alias("first_ordinal"))
        .join(
            stored_sets(results).withColumn("stored", lit(True)),
            "concept_set_id",
            "left",
        )
        .join(nonempty_sets.withColumn("filled", lit(True)), "concept_set_id", "left")
    )
    status = (
        when(col("stored"), "stored")
        .when(col("ordinal") > col("first_ordinal"), "repeated")
        .when(col("filled"), "pending")
        .otherwise("empty")
    )
    normalized_conditions = with_defaults(conditions)
    planned = spread_join(normalized_conditions, sets, ["concept_set_id"], "left")
    return planned.select(*normalized_conditions.columns, status.alias("status"))


def pending_workload(
    conditions: DataFrame,
    concepts: DataFrame,
    results: DataFrame,
    n_models: int,
    rubric: str,
    types: Sequence[str] = MEMBER_TYPES,
) -> DataFrame:
    """Count tasks, worst-case calls and prompt characters per pending set without building prompts.

    ``chars_so_far`` is a running total in condition order, showing which sets fit within a budget.
    """
    text_stats = (
        prepare_concepts(concepts, types)
        .groupBy("concept_set_id")
        .agg(
            count("*").alias("n_texts"),
            F.sum(length("text")).alias("text_chars"),
            F.max(length("text")).alias("longest_text"),
        )
    )
    prefix_length = (
        length("clinical_prompt").cast("long")
        + len(rubric)
        + 2 * len(SECTION_SEPARATOR)
    )
    n_tasks = col("n_texts") * n_models
    workload = (
        pending_sets(conditions, results)
        .join(text_stats, "concept_set_id")
        .filter(n_tasks > 0)
        .select(
            "concept_set_id",
            "ordinal",
            n_tasks.alias("n_tasks"),
            (n_tasks * MAX_ATTEMPTS).alias("max_calls"),
            ((prefix_length * col("n_texts") + col("text_chars")) * n_models).alias(
                "prompt_chars"
            ),
            (prefix_length + col("longest_text")).alias("longest_prompt"),
        )
    )
    return running_total(
        workload, col("prompt_chars"), "chars_so_far", order=["ordinal"]
    )


def set_progress(
    conditions: DataFrame,
    concepts: DataFrame,
    results: DataFrame,
    models: Sequence[str],
    types: Sequence[str] = MEMBER_TYPES,
) -> DataFrame:
    """Compare completed and planned task counts per set.

    Failed rows count as completed; surplus rows do not. An ``incomplete`` set has missing tasks
    but would be skipped by a resumed review.
    """
    planned = deduplicate_candidates(filter_listings(concepts, types)).select(
        *PAIR_KEYS
    )
    # Planned rows have a null model, so a union can count planned and stored rows without a join.
    combined = planned.unionByName(
        results.select(*PAIR_KEYS, "llm_model"), allowMissingColumns=True
    )
    n_candidates = count_if(col("llm_model").isNull())
    completed_counts = (
        least(n_candidates, count_if(col("llm_model") == alias)) for alias in models
    )
    per_concept = combined.groupBy(*PAIR_KEYS).agg(
        (n_candidates * len(models)).alias("n_planned"),
        reduce(operator.add, completed_counts, lit(0)).alias("n_completed"),
        count("llm_model").alias("n_stored"),
    )
    per_set = per_concept.groupBy("concept_set_id").agg(
        *(F.sum(name).alias(name) for name in ("n_planned", "n_completed", "n_stored"))
    )
    state = (
        when(col("n_stored") == 0, "pending")
        .when(col("n_completed") == col("n_planned"), "complete")
        .otherwise("incomplete")
    )
    return (
        per_set.filter(col("n_planned") > 0)
        .join(deduplicate_conditions(conditions), "concept_set_id", "left_semi")
        .select(
            "concept_set_id",
            "n_planned",
            "n_completed",
            (100 * col("n_completed") / col("n_planned")).alias("percent_complete"),
            state.alias("state"),
        )
    )


def count_reconciliation(results: DataFrame, concepts: DataFrame) -> DataFrame:
    """Reconcile result counts with distinct source concepts, per set and model and overall."""
    concept_keys = ["concept_id", "concept_name"]
    source_concepts = concepts.select("concept_set_id", *concept_keys).distinct()
    per_set = (
        results.groupBy("concept_set_id", "llm_model")
        .agg(count("*").alias("n_results"))
        .join(
            source_concepts.groupBy("concept_set_id").agg(
                count("*").alias("n_concepts")
            ),
            "concept_set_id",
            "left",
        )
        .fillna(0, "n_concepts")
    )
    overall = (
        results.select(lit(True).alias("is_result"))
        .union(concepts.select(*concept_keys).distinct().select(lit(False)))
        .selectExpr(
            "count_if(is_result) AS n_results", "count_if(NOT is_result) AS n_concepts"
        )
    )
    return per_set.unionByName(overall, allowMissingColumns=True).withColumn(
        "counts_match", col("n_results") == col("n_concepts")
    )

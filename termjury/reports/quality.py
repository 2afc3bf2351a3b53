"""Model quality metrics: grade distributions, failures and rubric compliance."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
    xxhash64,
)

from termjury.functions.common import digest
from termjury.functions.prompts import SECTION_SEPARATOR
from termjury.functions.replies import has_text_outside_table
from termjury.functions.scores import (
    BORDERLINE_GRADES,
    GRADES,
    ancestor_used,
    has_commentary,
    valid_score,
)
from termjury.operators.votes import scored_rows
from termjury.schemas import PAIR_KEYS

# A HyperLogLog sketch with 2**15 buckets has about 0.6% relative error and uses at most 32 KB.
SKETCH_BITS = 15


def grade_distribution(results: DataFrame) -> DataFrame:
    """Count failures and grades by set and model, with subtotals for each and a grand total.

    A null set or model marks a total row.
    """
    score = col("score")
    is_parsed = col("parse_success")
    predicates = {
        "n_rows": lit(True),
        "n_failed": ~is_parsed,
        "n_unusable": is_parsed & score.isNull(),
        **{f"n_{grade}": score == grade for grade in GRADES},
    }
    group_keys = ["concept_set_id", "llm_model"]
    counts = (
        results.withColumn("score", valid_score())
        .groupBy(*group_keys)
        .agg(
            *(count_if(predicate).alias(name) for name, predicate in predicates.items())
        )
    )
    sum_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in predicates]
    grouped = counts.groupingSets(
        [group_keys, group_keys[:1], group_keys[1:]], *group_keys
    ).agg(*sum_exprs)
    score_sum = sum(grade * col(f"n_{grade}") for grade in GRADES)
    n_scored = sum(col(f"n_{grade}") for grade in GRADES)
    return grouped.unionByName(
        counts.agg(*sum_exprs), allowMissingColumns=True
    ).withColumn("mean_score", try_divide(score_sum, n_scored))


def rule_violations(results: DataFrame) -> DataFrame:
    """Count parsed responses per model that violate each rubric rule or are fully compliant."""
    score = valid_score()
    is_borderline = score.isin(*BORDERLINE_GRADES)
    rules = {
        "n_bad_score": score.isNull(),
        "n_bad_flag": ancestor_used().isNull(),
        "n_missing_commentary": is_borderline & ~has_commentary(),
        "n_unwanted_commentary": ~is_borderline & has_commentary(),
        "n_extra_text": has_text_outside_table(col("raw_llm_output")),
    }
    violation_flags = results.filter("parse_success").withColumns(rules)
    return violation_flags.groupBy("llm_model").agg(
        count("*").alias("n_parsed"),
        *(count_if(name).alias(name) for name in rules),
        count_if(~reduce(operator.or_, map(col, rules))).alias("n_compliant"),
    )


def repeat_stability(results: DataFrame) -> DataFrame:
    """Measure each model's score variation across repeated evaluations of the same prompt.

    Rows identical in every column are duplicate writes, not repeated evaluations, so a prompt
    counts only if it has at least two distinct rows.
    """
    hash_columns = [name for name in results.columns if name != "raw_llm_input"]
    # xxhash64 skips nulls, so hash each column's null indicator as well.
    row_hash = xxhash64(*hash_columns, *map(isnull, hash_columns))
    prompts = (
        results.withColumn("score", valid_score())
        .filter(col("score").isNotNull())
        .groupBy("llm_model", digest("raw_llm_input"))
        .agg(
            (F.min(row_hash) != F.max(row_hash)).alias("repeated"),
            (F.max("score") - F.min("score")).alias("range"),
        )
    )
    return (
        prompts.filter("repeated")
        .groupBy("llm_model")
        .agg(
            count("*").alias("n_prompts"),
            count_if(col("range") == 0).alias("n_stable"),
            avg("range").alias("mean_range"),
            F.max("range").alias("max_range"),
        )
    )


def ancestor_effect(results: DataFrame, concepts: DataFrame) -> DataFrame:
    """Aggregate scores by model, self-reported ancestor use and whether ancestors were provided."""
    score_stats = (
        scored_rows(results)
        .withColumn("ancestor_used", ancestor_used())
        .filter(col("ancestor_used").isNotNull())
        .groupBy(*PAIR_KEYS, "llm_model", "ancestor_used")
        .agg(
            count("*").alias("rows"),
            F.sum("score").alias("points"),
            count_if(col("score").isin(*BORDERLINE_GRADES)).alias("borderline"),
        )
    )
    ancestor_flags = concepts.groupBy(*PAIR_KEYS).agg(
        (count_if(col("ancestors") != "") > 0).alias("has_ancestors")
    )
    return (
        score_stats.join(ancestor_flags, list(PAIR_KEYS))
        .groupBy("llm_model", "ancestor_used", "has_ancestors")
        .agg(
            F.sum("rows").alias("n_rows"),
            (F.sum("points") / F.sum("rows")).alias("mean_score"),
            (F.sum("borderline") / F.sum("rows")).alias("borderline_share"),
        )
    )


def rubric_comparison(results: DataFrame, rubrics: Mapping[int, str]) -> DataFrame:
    """Compute parse rate and scores per model and rubric version, inferred from stored prompts."""
    matches = [
        when(col("raw_llm_input").startswith(text + SECTION_SEPARATOR), version)
        for version, text in sorted(rubrics.items(), reverse=True)
    ]
    version = coalesce(*matches, lit(None)).cast("long")
    return results.groupBy(version.alias("rubric_version"), "llm_model").agg(
        count("*").alias("n_rows"),
        count_distinct("concept_set_id").alias("n_sets"),
        (count_if("parse_success") / count("*")).alias("parsed_share"),
        count(valid_score()).alias("n_scored"),
        avg(valid_score()).alias("mean_score"),
    )


def coverage_estimates(results: DataFrame) -> DataFrame:
    """Estimate distinct counts of sets, concepts, prompts and responses per model and overall.

    Only one HyperLogLog sketch per model and column is shuffled. The overall row merges those
    sketches and has a null model.
    """
    source_columns = {
        "approx_sets": "concept_set_id",
        "approx_concepts": "concept_id",
        "approx_prompts": "raw_llm_input",
        "approx_replies": "raw_llm_output",
    }

    def build_sketch(column: str) -> Column:
        # Hash values first because hll_sketch_agg ignores empty strings.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_BITS)

    sketches = results.groupBy("llm_model").agg(
        count("*").alias("n_rows"),
        *(build_sketch(source).alias(name) for name, source in source_columns.items()),
    )
    overall = sketches.agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        *(hll_union_agg(name).alias(name) for name in source_columns),
    )
    return sketches.unionByName(overall, allowMissingColumns=True).withColumns(
        {name: hll_sketch_estimate(name) for name in source_columns}
    )

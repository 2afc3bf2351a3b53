"""Data profiling and quality checks for concept exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, when

from termjury.functions.common import null_to_empty
from termjury.operators.concepts import CANDIDATE_COLUMNS, has_type, require_columns
from termjury.operators.skew import spread_join
from termjury.schemas import ALL_TYPES, PAIR_KEYS


def source_profile(concepts: DataFrame) -> DataFrame:
    """Count filtered rows, duplicates, review candidates and their data quality issues per set."""
    require_columns(concepts)
    is_reviewable = has_type(ALL_TYPES).eqNullSafe(True)
    # Rows of other types are only counted, so they collapse to one group per set.
    dedup_keys = [
        when(is_reviewable, col(name)).alias(name) for name in CANDIDATE_COLUMNS[1:]
    ]
    variants = concepts.groupBy(
        "concept_set_id", is_reviewable.alias("wanted"), *dedup_keys
    ).count()

    is_candidate = col("wanted")
    per_concept = variants.groupBy(*PAIR_KEYS).agg(
        F.sum("count").alias("n_rows"),
        F.sum(when(is_candidate, 0).otherwise(col("count"))).alias("n_other_type"),
        count_if(is_candidate).alias("n_candidates"),
        count_if(is_candidate & (null_to_empty("concept_name") == "")).alias(
            "n_unnamed"
        ),
    )
    has_id = col("concept_id").isNotNull()
    return per_concept.groupBy("concept_set_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_other_type").alias("n_other_type"),
        F.sum(expr("n_rows - n_other_type - n_candidates")).alias("n_repeats"),
        F.sum("n_candidates").alias("n_candidates"),
        F.sum(when(has_id, 0).otherwise(col("n_candidates"))).alias("n_null_id"),
        F.sum("n_unnamed").alias("n_unnamed"),
        count_if(has_id & (col("n_candidates") > 1)).alias("n_ambiguous_ids"),
    )


def concept_names(concepts: DataFrame) -> DataFrame:
    """Count rows and sets per concept ID and name, along with the distinct names for each ID."""
    per_name = concepts.groupBy("concept_id", "concept_name").agg(
        count("*").alias("n_rows"), count_distinct("concept_set_id").alias("n_sets")
    )
    per_id = concepts.groupBy("concept_id").agg(
        count_distinct("concept_name").alias("n_names")
    )
    return spread_join(per_name, per_id, ["concept_id"], "left")

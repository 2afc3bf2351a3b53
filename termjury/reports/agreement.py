"""Chance-corrected inter-rater agreement between models."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    posexplode,
    size,
    try_divide,
)

from termjury.functions.scores import GRADES
from termjury.operators.votes import collect_ballots, get_model_votes
from termjury.schemas import PAIR_KEYS


def pairwise_kappa(results: DataFrame) -> DataFrame:
    """Compute agreement for each pair of models on the concepts that both graded.

    ``kappa`` is quadratic-weighted Cohen's kappa. A positive ``mean_difference`` means that
    ``model_a`` scores higher. Model pairs are generated per distinct vote pattern, not per concept.
    """
    vote_patterns = (
        collect_ballots(results).groupBy("ballot").agg(count("*").alias("n"))
    )
    exploded_votes = vote_patterns.select("*", posexplode("ballot").alias("index", "a"))
    remaining_votes = F.slice("ballot", col("index") + 2, size("ballot"))
    vote_pairs = exploded_votes.select("n", "a", explode(remaining_votes).alias("b"))

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("n")) / F.sum("n")

    a, b = col("a.score"), col("b.score")
    observed_disagreement = weighted_mean((a - b) * (a - b))
    expected_disagreement = (
        weighted_mean(a * a)
        + weighted_mean(b * b)
        - 2 * weighted_mean(a) * weighted_mean(b)
    )
    return vote_pairs.groupBy(
        col("a.llm_model").alias("model_a"), col("b.llm_model").alias("model_b")
    ).agg(
        F.sum("n").alias("n_pairs"),
        weighted_mean((a == b).cast("int")).alias("exact_share"),
        weighted_mean(a - b).alias("mean_difference"),
        (1 - try_divide(observed_disagreement, expected_disagreement)).alias("kappa"),
    )


def set_reliability(results: DataFrame) -> DataFrame:
    """Compute Krippendorff's ordinal alpha per set, over concepts with two or more votes.

    A low alpha suggests an ambiguous description. A set of any size aggregates to fifteen sums:
    the frequency of each grade and the coincidence count of each pair of grades.
    """
    n = {grade: col(f"n_{grade}") for grade in GRADES}
    grade_pairs = list(combinations(GRADES, 2))
    n_votes = col("n_votes")
    per_concept = (
        get_model_votes(results)
        .groupBy(*PAIR_KEYS)
        .agg(
            count("*").alias("n_votes"),
            *(count_if(col("score") == grade).alias(f"n_{grade}") for grade in GRADES),
        )
    )
    per_set = (
        per_concept.filter(n_votes >= 2)
        .groupBy("concept_set_id")
        .agg(
            count("*").alias("n_concepts"),
            F.sum(n_votes).alias("n_votes"),
            *(F.sum(n[grade]).cast("double").alias(f"n_{grade}") for grade in GRADES),
            *(
                F.sum(n[j] * n[k] / (n_votes - 1)).alias(f"met_{j}_{k}")
                for j, k in grade_pairs
            ),
        )
    )
    ranked = per_set.withColumns(
        {
            f"rank_{grade}": sum(n[lower] for lower in GRADES if lower < grade)
            + n[grade] / 2
            for grade in GRADES
        }
    )
    distance = {(j, k): expr(f"pow(rank_{j} - rank_{k}, 2)") for j, k in grade_pairs}
    observed_disagreement = sum(
        col(f"met_{j}_{k}") * distance[j, k] for j, k in grade_pairs
    )
    expected_disagreement = sum(
        n[j] * n[k] * distance[j, k] for j, k in grade_pairs
    ) / (n_votes - 1)
    alpha = 1 - try_divide(observed_disagreement, expected_disagreement)
    return ranked.select(
        "concept_set_id", "n_concepts", "n_votes", alpha.alias("alpha")
    )

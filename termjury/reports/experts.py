"""Model accuracy against expert decisions, and selection of concepts for expert review."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from termjury.functions.scores import ACCEPT_THRESHOLD, GRADES, median_vote_score
from termjury.operators.skew import spread_join, top_k_per_group
from termjury.operators.votes import (
    collect_ballots,
    compute_consensus,
    latest_decisions,
    get_model_votes,
)
from termjury.schemas import PAIR_KEYS, TASK_KEYS
from termjury.sources.scratch import materialize

BOOTSTRAP_BLOCKS = 32


def disagreements(
    results: DataFrame, decisions: DataFrame, per_set: int = 5, min_spread: int = 2
) -> DataFrame:
    """Return each set's concepts with the widest score range that have no expert decision."""
    decided_pairs = latest_decisions(decisions).select(*PAIR_KEYS)
    disputed_pairs = (
        compute_consensus(results)
        .selectExpr(
            *PAIR_KEYS, "min_score", "max_score", "max_score - min_score AS spread"
        )
        .where(col("spread") >= min_spread)
        .join(decided_pairs, list(PAIR_KEYS), "left_anti")
    )
    review_queue = top_k_per_group(
        disputed_pairs, ["concept_set_id"], [desc("spread"), "concept_id"], per_set
    )
    return review_queue.select(*PAIR_KEYS, "place", "min_score", "max_score", "spread")


def audit_sample(results: DataFrame, per_stratum: int = 50, seed: int = 0) -> DataFrame:
    """Draw a random sample of votes stratified by model and score, with sampling weights.

    Sampling uses a seeded hash of the task key, so it is independent of row order and retries.
    """
    stratum_keys = ["llm_model", "score"]
    votes = get_model_votes(results)
    hashed_votes = votes.withColumn("lot", xxhash64(lit(seed), *TASK_KEYS))
    sample = top_k_per_group(
        hashed_votes, stratum_keys, ["lot", *PAIR_KEYS], per_stratum
    )
    sizes = votes.groupBy(*stratum_keys).agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return sample.join(sizes, stratum_keys).select(
        *TASK_KEYS, "score", "stratum_size", weight.alias("weight")
    )


def threshold_sweep(results: DataFrame, decisions: DataFrame) -> DataFrame:
    """Compute the confusion matrix against expert decisions for each model and threshold.

    Rows with a null model evaluate the panel's median score.
    """
    labeled = collect_ballots(results).join(
        latest_decisions(decisions), list(PAIR_KEYS)
    )
    panel_rating = struct(
        lit(None).alias("llm_model"), median_vote_score(col("ballot")).alias("score")
    )
    ratings_type = "array<struct<llm_model: string, score: double>>"
    ratings = concat(
        col("ballot").cast(ratings_type), array(panel_rating).cast(ratings_type)
    )
    score_counts = (
        labeled.select(inline(ratings), "included")
        .groupBy("llm_model", "score", "included")
        .count()
        .withColumn("threshold", explode(lit(list(GRADES[1:]))))
    )

    def sum_counts_if(predicate: Column) -> Column:
        return F.sum(when(predicate, col("count")).otherwise(0))

    predicted = col("score") >= col("threshold")
    actual = col("included")
    tp = sum_counts_if(predicted & actual)
    fp = sum_counts_if(predicted & ~actual)
    fn = sum_counts_if(~predicted & actual)
    tn = sum_counts_if(~predicted & ~actual)
    return score_counts.groupBy("llm_model", "threshold").agg(
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
        try_divide(tp, tp + fn).alias("sensitivity"),
        try_divide(tn, tn + fp).alias("specificity"),
        try_divide(tp, tp + fp).alias("ppv"),
    )


def accuracy_intervals(
    results: DataFrame,
    decisions: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = 2_000,
    seed: int = 0,
) -> DataFrame:
    """Compute each model's accuracy against the experts, with a bootstrap confidence interval.

    Resamples whole sets (a cluster bootstrap), because one unclear description causes many
    correlated errors.
    """
    labeled = get_model_votes(results).join(
        latest_decisions(decisions), list(PAIR_KEYS)
    )
    is_correct = (col("score") >= ACCEPT_THRESHOLD) == col("included")
    # Sets with the same counts are interchangeable, so resample them as one weighted group.
    set_groups = (
        labeled.groupBy("llm_model", "concept_set_id")
        .agg(count("*").alias("pairs"), count_if(is_correct).alias("right"))
        .groupBy("llm_model", "pairs", "right")
        .agg(count("*").alias("sets"))
    )
    set_groups = materialize(set_groups, "set_kinds")
    n_pairs = F.sum(col("pairs") * col("sets"))
    point_estimates = set_groups.groupBy("llm_model").agg(
        n_pairs.alias("n_pairs"),
        F.sum("sets").alias("n_sets"),
        (F.sum(col("right") * col("sets")) / n_pairs).alias("accuracy"),
    )
    n_tail = int(n_resamples * (1 - confidence) / 2)
    sorted_accuracies = sort_array(collect_list("accuracy"))
    bounds = (
        _resampled_accuracies(set_groups, n_resamples, seed)
        .groupBy("llm_model")
        .agg(
            sorted_accuracies[n_tail].alias("ci_low"),
            sorted_accuracies[n_resamples - 1 - n_tail].alias("ci_high"),
        )
    )
    return point_estimates.join(bounds, "llm_model")


def _resampled_accuracies(
    set_groups: DataFrame, n_resamples: int, seed: int
) -> DataFrame:
    """Compute accuracy per model and resample, sampling blocks in parallel without coordination.

    Each block uses the seed to derive the same allocation of a resample's draws across blocks, then
    samples its allocation from its own set groups. This is equivalent to a single multinomial draw.
    """
    bucketed = set_groups.withColumn(
        "block", pmod(F.hash("pairs", "right"), lit(BOOTSTRAP_BLOCKS))
    )
    block_window = Window.partitionBy("llm_model").orderBy("block")
    unbounded_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_metadata = (
        bucketed.groupBy("llm_model", "block")
        .agg(F.sum("sets").alias("sets"))
        .select(
            "llm_model",
            "block",
            (row_number().over(block_window) - 1).alias("index"),
            collect_list("sets").over(unbounded_window).alias("block_sizes"),
        )
    )

    def resample_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["pairs", "right"], ignore_index=True)
        sizes = np.asarray(block["block_sizes"][0])
        index = int(block["index"][0])
        block_draws = np.random.default_rng(seed).multinomial(
            sizes.sum(), sizes / sizes.sum(), n_resamples
        )
        block_rng = np.random.default_rng([seed, index + 1])
        group_draws = block_rng.multinomial(
            block_draws[:, index], block["sets"] / sizes[index]
        )
        sums = {
            name: group_draws @ block[name].to_numpy() for name in ("pairs", "right")
        }
        return pd.DataFrame(
            {
                "llm_model": block["llm_model"][0],
                "resample": np.arange(n_resamples),
                **sums,
            }
        )

    return (
        spread_join(bucketed, block_metadata, ["llm_model", "block"])
        .groupBy("llm_model", "block")
        .applyInPandas(
            resample_block, "llm_model string, resample long, pairs long, right long"
        )
        .groupBy("llm_model", "resample")
        .agg((F.sum("right") / F.sum("pairs")).alias("accuracy"))
    )

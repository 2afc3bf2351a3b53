"""Aggregate model votes, panel consensus and expert decisions for each set-concept pair."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    floor,
    get,
    lit,
    max_by,
    sort_array,
    struct,
)

from termjury.functions.scores import GRADES, valid_score
from termjury.schemas import PAIR_KEYS, TASK_KEYS


def scored_rows(ledger: DataFrame) -> DataFrame:
    """Return parsed ledger rows that have a concept ID and a valid grade, added as ``score``."""
    return ledger.withColumn("score", valid_score()).filter(
        col("parse_success") & col("concept_id").isNotNull() & col("score").isNotNull()
    )


def get_model_votes(ledger: DataFrame) -> DataFrame:
    """Return each model's highest valid score per pair, so reruns are not double-counted."""
    return scored_rows(ledger).groupBy(*TASK_KEYS).agg(F.max("score").alias("score"))


def collect_ballots(ledger: DataFrame) -> DataFrame:
    """Collect votes per pair as ``ballot``, an ``array<struct<llm_model, score>>`` sorted by model.

    This is a single aggregation, so it also works on a stream. Its state is at most five entries
    per model, regardless of how many rows a pair has.
    """
    sorted_votes = sort_array(collect_set(struct("llm_model", "score")))
    votes_by_pair = (
        scored_rows(ledger).groupBy(*PAIR_KEYS).agg(sorted_votes.alias("marks"))
    )
    highest_per_model = F.filter(
        "marks",
        lambda vote, index: ~vote["llm_model"].eqNullSafe(
            get("marks", index + 1)["llm_model"]
        ),
    )
    return votes_by_pair.select(*PAIR_KEYS, highest_per_model.alias("ballot"))


def compute_consensus(ledger: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean, median and unanimity of each pair's votes."""
    n_votes = count("*")
    min_score = F.min("score")
    max_score = F.max("score")

    def get_nth_lowest(n: Column) -> Column:
        increments = (
            (count_if(col("score") <= grade) < n).cast("int") for grade in GRADES[:-1]
        )
        return reduce(operator.add, increments, lit(GRADES[0]))

    median = (
        get_nth_lowest(ceil(n_votes / 2)) + get_nth_lowest(floor(n_votes / 2) + 1)
    ) / 2
    return (
        get_model_votes(ledger)
        .groupBy(*PAIR_KEYS)
        .agg(
            n_votes.alias("n_votes"),
            min_score.alias("min_score"),
            max_score.alias("max_score"),
            avg("score").alias("mean_score"),
            median.alias("median_score"),
            ((n_votes >= 2) & (min_score == max_score)).alias("unanimous"),
        )
    )


def median_scores(ledger: DataFrame) -> DataFrame:
    """Return ``median_score`` and ``n_votes`` for each pair that has votes."""
    return compute_consensus(ledger).select(*PAIR_KEYS, "median_score", "n_votes")


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest expert decision for each pair as ``included``, ignoring null decisions."""
    latest = max_by("included", struct("decided_at", "decision_id"))
    decided = decisions.filter(col("included").isNotNull())
    return decided.groupBy(*PAIR_KEYS).agg(latest.alias("included"))

"""Estimate true grades and model confusion matrices from votes alone (Dawid and Skene, 1979)."""

import json
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    count,
    element_at,
    exp,
    expr,
    from_json,
    inline,
    lit,
    size,
    transform,
    zip_with,
)

from termjury.functions.common import let
from termjury.functions.scores import ACCEPT_THRESHOLD, GRADES
from termjury.operators.votes import collect_ballots
from termjury.schemas import PAIR_KEYS
from termjury.sources.scratch import materialize


def estimate_latent_grades(ledger: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Estimate ``expected_score`` and ``p_relevant``, P(grade 4 or 5), for each pair with votes.

    Pairs with the same ballot have the same estimate, so expectation-maximization runs over
    distinct ballots weighted by count. Only the parameters (25 per model) are collected to the driver.
    """
    pairs = materialize(collect_ballots(ledger), "ballots")
    ballot_counts = materialize(
        pairs.groupBy("ballot").agg(count("*").alias("weight")), "patterns"
    )
    posterior = _vote_shares()
    for _ in range(n_iterations):
        posterior = _posterior(*_estimate_parameters(ballot_counts, posterior))

    probs = {grade: col("belief")[index] for index, grade in enumerate(GRADES)}
    return pairs.withColumn("belief", posterior).select(
        *PAIR_KEYS,
        size("ballot").cast("long").alias("n_votes"),
        sum(grade * probs[grade] for grade in GRADES).alias("expected_score"),
        sum(probs[grade] for grade in GRADES if grade >= ACCEPT_THRESHOLD).alias(
            "p_relevant"
        ),
    )


def _vote_shares() -> Column:
    """Initialize the posterior with each grade's share of the votes in a row's ``ballot``."""

    def vote_share(grade: Column) -> Column:
        return size(F.filter("ballot", lambda vote: vote["score"] == grade)) / size(
            "ballot"
        )

    return transform(lit(list(GRADES)), vote_share)


def _estimate_parameters(
    ballot_counts: DataFrame, posterior: Column
) -> tuple[list, dict[str, list]]:
    """Estimate the log prior and each model's log confusion matrix, P(vote | grade).

    Rows are votes and columns are grades. Add-one smoothing keeps unseen combinations possible.
    """
    # Append a null vote to each ballot so that the same aggregation also yields the prior.
    with_null_vote = concat("ballot", array(lit(None)))
    counts = (
        ballot_counts.withColumn("belief", posterior)
        .select("weight", "belief", inline(with_null_vote))
        .groupBy("llm_model", "score")
        .agg(*(expr(f"sum(weight * belief[{index}])") for index in range(len(GRADES))))
    )
    prior = np.ones(len(GRADES))
    confusion = defaultdict(lambda: np.ones((len(GRADES), len(GRADES))))
    for model, score, *expected_counts in counts.collect():
        totals = prior if model is None else confusion[model][GRADES.index(score)]
        totals += expected_counts

    def to_log_probs(weights: np.ndarray) -> list:
        return np.log(weights / weights.sum(axis=0)).tolist()

    return to_log_probs(prior), {
        model: to_log_probs(matrix) for model, matrix in confusion.items()
    }


def _posterior(log_prior: list, log_confusion: dict[str, list]) -> Column:
    """Compute the posterior probability of each grade given a row's ``ballot``."""

    def typed_literal(value: object, schema: str) -> Column:
        return from_json(lit(json.dumps(value)), schema)

    def add_log_likelihood(acc: Column, vote: Column) -> Column:
        matrix = typed_literal(log_confusion, "map<string, array<array<double>>>")[
            vote["llm_model"]
        ]
        return zip_with(acc, element_at(matrix, vote["score"]), lambda a, b: a + b)

    def softmax(logits: Column) -> Column:
        def to_probability(logit: Column) -> Column:
            return 1 / aggregate(logits, lit(0.0), lambda acc, x: acc + exp(x - logit))

        return transform(logits, to_probability)

    return let(
        aggregate(
            "ballot", typed_literal(log_prior, "array<double>"), add_log_likelihood
        ),
        softmax,
    )

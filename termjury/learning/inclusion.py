"""Predict concept inclusion by learning weights for each model's grades from expert decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    sequence,
    transform,
)

from termjury.functions.scores import GRADES, median_vote_score
from termjury.learning.training import (
    fit_token_classifier,
    with_holdout_flag,
    with_probability,
)
from termjury.operators.votes import collect_ballots, latest_decisions
from termjury.schemas import PAIR_KEYS
from termjury.sources.scratch import materialize


def predict_inclusion_probabilities(
    ledger: DataFrame, decisions: DataFrame, seed: int = 0
) -> DataFrame:
    """Predict ``p_include``, the probability of expert inclusion, for every pair with votes.

    ``label`` is the expert decision, if any. Rows marked ``held_out`` are excluded from training,
    so their labels can be used to evaluate the predictions.
    """
    labels = latest_decisions(decisions).withColumnRenamed("included", "label")
    pairs = materialize(
        collect_ballots(ledger).join(labels, list(PAIR_KEYS), "left"), "ballots"
    )
    examples = with_holdout_flag(pairs, pairs, seed).select(
        *PAIR_KEYS, "label", "held_out", _tokenize_votes(col("ballot")).alias("tokens")
    )
    train_df = examples.filter(col("label").isNotNull() & ~col("held_out"))
    classifier = fit_token_classifier(train_df, n_features=2**12, max_passes=30)
    return with_probability(examples, classifier, "p_include")


def _tokenize_votes(ballot: Column) -> Column:
    """Encode each vote and the median as cumulative grade tokens, so close grades share weights."""

    def encode_thresholds(rater: Column, score: Column) -> Column:
        thresholds = sequence(lit(GRADES[0]), score.cast("int"))
        return transform(thresholds, lambda grade: concat_ws(">=", rater, grade))

    model_tokens = transform(
        ballot, lambda vote: encode_thresholds(vote["llm_model"], vote["score"])
    )
    return concat(
        flatten(model_tokens), encode_thresholds(lit(""), median_vote_score(ballot))
    )

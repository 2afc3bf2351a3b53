"""Shared supervised learning helpers: a holdout split by set and logistic regression on tokens."""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from termjury.operators.skew import running_total, spread_join
from termjury.sources.scratch import materialize

HOLDOUT_FRACTION = 0.25

# Summation order across partitions is nondeterministic; rounding keeps results reproducible.
PROBABILITY_DIGITS = 6


def with_holdout_flag(df: DataFrame, eligible_df: DataFrame, seed: int) -> DataFrame:
    """Add ``held_out``, true for all rows of a random quarter of the sets in ``eligible_df``.

    Concepts in a set share its description, so a row-level split would leak and inflate metrics.
    """
    set_ids = eligible_df.select("concept_set_id").distinct()
    n_holdout = math.ceil(set_ids.count() * HOLDOUT_FRACTION)
    hash_order = [xxhash64(lit(seed), "concept_set_id"), "concept_set_id"]
    sampled = running_total(set_ids, lit(1), "place", order=hash_order).filter(
        col("place") <= n_holdout
    )
    holdout_flags = sampled.select("concept_set_id", lit(True).alias("held_out"))
    return spread_join(df, holdout_flags, ["concept_set_id"], "left").fillna(
        False, "held_out"
    )


def fit_token_classifier(
    examples: DataFrame, n_features: int, max_passes: int
) -> PipelineModel:
    """Fit logistic regression to rows of ``tokens`` and a boolean ``label``.

    Examples are deduplicated and weighted by count. One empty example per class is added so that
    the fit is defined with few labels, a single class or no data. Each coefficient has a standard
    normal prior, so regularization weakens as the number of examples grows.
    """
    empty_examples = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "CAST(array() AS array<string>) AS tokens", "id = 1 AS label"
    )
    weighted_df = (
        examples.select("tokens", "label")
        .union(empty_examples)
        .groupBy("tokens", col("label").cast("double").alias("target"))
        .agg(count("*").alias("weight"))
    )
    weighted_df = materialize(weighted_df, "examples")
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=n_features, binary=True
    )
    regression = LogisticRegression(
        labelCol="target",
        weightCol="weight",
        family="binomial",
        regParam=1 / weighted_df.agg(F.sum("weight")).first()[0],
        standardization=False,
        maxIter=max_passes,
        tol=1e-4,
    )
    return PipelineModel([hasher, regression.fit(hasher.transform(weighted_df))])


def with_probability(
    df: DataFrame, classifier: PipelineModel, output_col: str
) -> DataFrame:
    """Replace ``tokens`` with the predicted probability of the positive class."""
    probability = F.round(vector_to_array(col("probability"))[1], PROBABILITY_DIGITS)
    passthrough_cols = [column for column in df.columns if column != "tokens"]
    return classifier.transform(df).select(
        *passthrough_cols, probability.alias(output_col)
    )

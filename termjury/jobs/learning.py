"""Machine learning jobs that run on stored data. None of them calls a language model."""

from pyspark.sql import DataFrame, SparkSession

from termjury.jobs.study import JobContext
from termjury.learning.inclusion import predict_inclusion_probabilities
from termjury.learning.latent import estimate_latent_grades
from termjury.learning.prescreen import apply_prescreen, train_prescreen
from termjury.learning.recommend import recommend_concepts
from termjury.learning.themes import find_themes


def latent_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each concept's true score, accounting for each model's error rates."""
    return estimate_latent_grades(JobContext(spark, data_dir).ledger)


def learn_inclusion_from_votes(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Fit model vote weights to expert decisions and predict concept inclusion probabilities."""
    ctx = JobContext(spark, data_dir)
    return predict_inclusion_probabilities(ctx.ledger, ctx.decisions, seed)


def learn_score_prescreen(
    spark: SparkSession, data_dir: str, *, scorer_path: str | None = None, seed: int = 0
) -> DataFrame:
    """Train and save a text-only scorer that predicts the panel's verdict, then score all pairs."""
    ctx = JobContext(spark, data_dir)
    path = ctx.place(scorer_path, "scorer")
    return train_prescreen(ctx.concepts, ctx.conditions, ctx.ledger, path, seed)


def apply_score_prescreen(
    spark: SparkSession, data_dir: str, *, scorer_path: str
) -> DataFrame:
    """Score all (set, concept) pairs with a saved scorer, without retraining."""
    ctx = JobContext(spark, data_dir)
    return apply_prescreen(ctx.concepts, ctx.conditions, scorer_path)


def recommend_set_concepts(
    spark: SparkSession, data_dir: str, *, per_set: int = 10
) -> DataFrame:
    """Recommend concepts that each set does not list but similar sets contain."""
    return recommend_concepts(JobContext(spark, data_dir).concepts, per_set)


def commentary_themes(
    spark: SparkSession, data_dir: str, *, n_themes: int = 30
) -> DataFrame:
    """Summarize the themes in model commentary on borderline concepts."""
    return find_themes(JobContext(spark, data_dir).ledger, n_themes).overview()


def commentary_themes_by_set(
    spark: SparkSession, data_dir: str, *, n_themes: int = 30
) -> DataFrame:
    """Break down commentary themes by set to show where each description is ambiguous."""
    return find_themes(JobContext(spark, data_dir).ledger, n_themes).by_set()

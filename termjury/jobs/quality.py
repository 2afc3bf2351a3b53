"""Jobs that measure rubric compliance, inter-model agreement and accuracy against experts."""

from pyspark.sql import DataFrame, SparkSession

from termjury.jobs.study import JobContext
from termjury.reports import agreement, experts, quality
from termjury.sources.settings import rubric_versions


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scores and failures by set and model, with subtotals for each and a grand total."""
    return quality.grade_distribution(JobContext(spark, data_dir).ledger)


def rubric_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the successfully parsed replies that violate each rubric rule, per model."""
    return quality.rule_violations(JobContext(spark, data_dir).ledger)


def rubric_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare parse rates and scores across rubric versions."""
    ctx = JobContext(spark, data_dir)
    return quality.rubric_comparison(ctx.ledger, rubric_versions(ctx.rubrics))


def repeat_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model returns the same score for the same prompt."""
    return quality.repeat_stability(JobContext(spark, data_dir).ledger)


def ancestor_lookup_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores by whether the model looked up ancestors and whether the concept has any."""
    ctx = JobContext(spark, data_dir)
    return quality.ancestor_effect(ctx.ledger, ctx.concepts)


def approx_review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of sets, concepts, prompts and replies in the ledger."""
    return quality.coverage_estimates(JobContext(spark, data_dir).ledger)


def model_pair_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agreement and mean score difference for each pair of models."""
    return agreement.pairwise_kappa(JobContext(spark, data_dir).ledger)


def panel_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the panel's inter-rater reliability per set to identify ambiguous descriptions."""
    return agreement.set_reliability(JobContext(spark, data_dir).ledger)


def disagreement_queue(
    spark: SparkSession, data_dir: str, *, per_set: int = 5
) -> DataFrame:
    """Select each set's undecided concepts with the widest score range for expert review."""
    ctx = JobContext(spark, data_dir)
    return experts.disagreements(ctx.ledger, ctx.decisions, per_set)


def expert_audit_sample(
    spark: SparkSession, data_dir: str, *, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of votes for expert audit, stratified by model and score."""
    return experts.audit_sample(JobContext(spark, data_dir).ledger, per_stratum, seed)


def expert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model and the panel against expert decisions at every score threshold."""
    ctx = JobContext(spark, data_dir)
    return experts.threshold_sweep(ctx.ledger, ctx.decisions)


def accuracy_confidence_intervals(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Compute 95% confidence intervals for model-expert agreement by bootstrapping whole sets."""
    ctx = JobContext(spark, data_dir)
    return experts.accuracy_intervals(ctx.ledger, ctx.decisions, seed=seed)

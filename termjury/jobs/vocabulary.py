"""Jobs for concept hierarchy traversal and concept set similarity."""

from pyspark.sql import DataFrame, SparkSession

from termjury.jobs.study import JobContext
from termjury.operators import hierarchy, similarity
from termjury.operators.concepts import set_members
from termjury.operators.conditions import stored_sets
from termjury.reports.curation import unlisted_descendants


def concept_ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every ancestor of every concept, with its distance."""
    return hierarchy.ancestor_closure(JobContext(spark, data_dir).links)


def fill_missing_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ancestor text from the hierarchy for concepts that were exported without any."""
    ctx = JobContext(spark, data_dir)
    return hierarchy.missing_ancestor_texts(ctx.concepts, ctx.links)


def missing_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descendants of accepted concepts that are missing from the concept set."""
    ctx = JobContext(spark, data_dir)
    return unlisted_descendants(ctx.ledger, ctx.concepts, ctx.links)


def concept_set_overlap(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Find all pairs of sets with a Jaccard similarity of at least ``threshold``."""
    return similarity.find_similar_sets(
        set_members(JobContext(spark, data_dir).concepts), threshold
    )


def concept_set_families(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Cluster sets into families of versions and near-duplicates."""
    return similarity.cluster_similar_sets(
        set_members(JobContext(spark, data_dir).concepts), threshold
    )


def nearest_reviewed_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unreviewed set to a similar reviewed set to preview its likely results."""
    ctx = JobContext(spark, data_dir)
    return similarity.nearest_sets(set_members(ctx.concepts), stored_sets(ctx.ledger))

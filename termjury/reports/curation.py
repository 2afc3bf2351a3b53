"""Concept set curation reports based on the panel's scores."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from termjury.functions.scores import (
    ACCEPT_THRESHOLD,
    BORDERLINE_GRADES,
    REJECT_THRESHOLD,
    has_commentary,
    valid_score,
    verdict,
)
from termjury.operators.concepts import has_type, filter_listings, preferred_names
from termjury.operators.conditions import stored_sets
from termjury.operators.hierarchy import descendants_of, direct_links
from termjury.operators.skew import grid_join, spread_join
from termjury.operators.votes import latest_decisions, median_scores
from termjury.schemas import ALL_TYPES, MEMBER_TYPES, PAIR_KEYS
from termjury.sources.scratch import materialize

# Minimum median score for a concept to be included in each set definition.
DEFINITION_THRESHOLDS = {"specific": ACCEPT_THRESHOLD, "sensitive": REJECT_THRESHOLD}


def set_definitions(results: DataFrame, concepts: DataFrame) -> DataFrame:
    """Return the members of each set's specific definition and its broader sensitive definition."""
    median = col("median_score")
    definitions = array(
        *(
            when(median >= threshold, name)
            for name, threshold in DEFINITION_THRESHOLDS.items()
        )
    )
    members = median_scores(results).filter(
        median >= min(DEFINITION_THRESHOLDS.values())
    )
    named_members = spread_join(
        members, preferred_names(concepts), ["concept_id"], "left"
    )
    return named_members.select(
        "concept_set_id",
        explode(array_compact(definitions)).alias("definition"),
        "concept_id",
        "concept_name",
        "median_score",
    )


def set_edits(results: DataFrame, concepts: DataFrame) -> DataFrame:
    """Return accepted recommended concepts to ``add`` and rejected members to ``remove``."""
    is_member = bool_or(has_type(MEMBER_TYPES))
    memberships = (
        filter_listings(concepts).groupBy(*PAIR_KEYS).agg(is_member.alias("member"))
    )
    return (
        median_scores(results)
        .join(memberships, list(PAIR_KEYS))
        .select(
            *PAIR_KEYS,
            _edit_action(col("member")).alias("action"),
            "median_score",
            "n_votes",
        )
        .filter(col("action").isNotNull())
    )


def final_memberships(
    results: DataFrame, concepts: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Resolve the final ``included`` flag and its ``basis`` for each source set-concept pair.

    The order of precedence is ``expert`` decision, ``panel`` edit, then ``source`` membership.
    """
    memberships = (
        concepts.dropna(subset=list(PAIR_KEYS))
        .groupBy(*PAIR_KEYS)
        .agg(
            (count_if(has_type(MEMBER_TYPES)) > 0).alias("was_member"),
            (count_if(has_type(ALL_TYPES)) > 0).alias("reviewable"),
        )
    )
    was_member = col("was_member")
    decision = col("included")
    has_edit = col("reviewable") & _edit_action(was_member).isNotNull()
    basis = (
        when(decision.isNotNull(), "expert").when(has_edit, "panel").otherwise("source")
    )
    return (
        memberships.join(median_scores(results), list(PAIR_KEYS), "left")
        .join(latest_decisions(decisions), list(PAIR_KEYS), "left")
        .select(
            *PAIR_KEYS,
            "was_member",
            "median_score",
            coalesce(decision, was_member != has_edit).alias("included"),
            basis.alias("basis"),
        )
    )


def _edit_action(is_member: Column) -> Column:
    median = col("median_score")
    return when(~is_member & (median >= ACCEPT_THRESHOLD), "add").when(
        is_member & (median < REJECT_THRESHOLD), "remove"
    )


def record_coverage(results: DataFrame, concepts: DataFrame) -> DataFrame:
    """Sum the patient record counts of each reviewed set by concept verdict."""
    members = (
        filter_listings(concepts, MEMBER_TYPES)
        .filter(col("concept_id").isNotNull())
        .groupBy(*PAIR_KEYS)
        .agg(coalesce(F.max("record_count"), lit(0)).alias("records"))
    )
    outcome = coalesce(verdict(col("median_score")), lit("ungraded"))
    record_totals = {
        name: F.sum(when(outcome == name, col("records")).otherwise(0))
        for name in ("accepted", "borderline", "rejected", "ungraded")
    }
    return (
        members.join(median_scores(results), list(PAIR_KEYS), "left")
        .groupBy("concept_set_id")
        .agg(
            count("*").alias("n_members"),
            *(total.alias(f"records_{name}") for name, total in record_totals.items()),
            try_divide(record_totals["accepted"], F.sum("records")).alias(
                "accepted_share"
            ),
        )
        .join(stored_sets(results), "concept_set_id", "left_semi")
    )


def find_misplaced_concepts(results: DataFrame) -> DataFrame:
    """Find concepts rejected in one set but accepted in another, with their top-scoring set."""
    medians = median_scores(results)
    median = col("median_score")
    sort_key = struct(-median, -col("n_votes"), "concept_set_id")
    best_sets = (
        medians.filter(median >= ACCEPT_THRESHOLD)
        .groupBy("concept_id")
        .agg(
            min_by("concept_set_id", sort_key).alias("best_set_id"),
            F.max(median).alias("best_median"),
            count("*").alias("n_accepting_sets"),
        )
    )
    rejected = medians.filter(median < REJECT_THRESHOLD).drop("n_votes")
    return spread_join(rejected, best_sets, ["concept_id"])


def subtype_conflicts(results: DataFrame, links: DataFrame) -> DataFrame:
    """Find direct subtypes not accepted in a set that accepts their parent, violating the rubric.

    Each edge is joined first on the endpoint that appears in fewer sets. This avoids a join
    explosion for a high-degree concept that appears in every set.
    """
    medians = materialize(median_scores(results).drop("n_votes"), "medians")
    set_counts = medians.groupBy("concept_id").count()
    edges = direct_links(links).toDF("child", "parent")
    for endpoint in ("child", "parent"):
        edges = spread_join(
            edges, set_counts.toDF(endpoint, f"{endpoint}_sets"), [endpoint]
        )

    def select_by_direction(upward: str, downward: str) -> Column:
        return expr(f"if(child_sets <= parent_sets, {upward}, {downward})")

    edges = edges.withColumns(
        {
            "rare": select_by_direction("child", "parent"),
            "common": select_by_direction("parent", "child"),
        }
    )
    for endpoint, join_keys in (
        ("rare", ["rare"]),
        ("common", ["concept_set_id", "common"]),
    ):
        edges = spread_join(
            edges,
            medians.toDF("concept_set_id", endpoint, f"{endpoint}_median"),
            join_keys,
        )
        # Filter early, after each join: the parent must be accepted and the child must not be.
        is_accepted = col(f"{endpoint}_median") >= ACCEPT_THRESHOLD
        edges = edges.filter(is_accepted == (col(endpoint) == col("parent")))
    return edges.select(
        "concept_set_id",
        col("child").alias("concept_id"),
        col("parent").alias("parent_concept_id"),
        select_by_direction("rare_median", "common_median").alias("child_median"),
        select_by_direction("common_median", "rare_median").alias("parent_median"),
    )


def unlisted_descendants(
    results: DataFrame, concepts: DataFrame, links: DataFrame
) -> DataFrame:
    """Find descendants of a set's accepted concepts that are missing from the set.

    Each is returned with its nearest accepted ancestor.
    """
    accepted = (
        median_scores(results)
        .filter(col("median_score") >= ACCEPT_THRESHOLD)
        .select("concept_set_id", col("concept_id").alias("via_concept_id"))
    )
    accepted = materialize(accepted, "accepted")
    descendants = descendants_of(accepted.select("via_concept_id"), links)
    paths = descendants.withColumnRenamed("ancestor_concept_id", "via_concept_id")
    return (
        grid_join(paths, accepted, ["via_concept_id"])
        .groupBy(*PAIR_KEYS)
        .agg(F.min(struct("levels", "via_concept_id")).alias("nearest"))
        .join(concepts.select(*PAIR_KEYS).distinct(), list(PAIR_KEYS), "left_anti")
        .select(*PAIR_KEYS, "nearest.via_concept_id", "nearest.levels")
    )


def review_sheet(results: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pivot to one row per graded pair, with a score per model and all borderline commentary.

    Score columns are named after the first word of each model alias, or after the full aliases
    if any first words collide.
    """
    labels = [re.split(r"[\W_]", alias)[0] for alias in models]
    if len(set(labels)) < len(labels):
        labels = list(models)
    score = valid_score()
    remark = when(
        score.isin(*BORDERLINE_GRADES) & has_commentary(),
        concat_ws(": ", "llm_model", "commentary"),
    )
    return (
        results.filter(col("concept_id").isNotNull())
        .groupBy(*PAIR_KEYS)
        .agg(
            F.min("condition").alias("condition"),
            F.min("concept_name").alias("concept_name"),
            *(
                F.max(when(col("llm_model") == alias, score)).alias(f"score_{label}")
                for alias, label in zip(models, labels)
            ),
            array_join(sort_array(collect_set(remark)), "\n").alias("remarks"),
        )
    )

"""Publish typed scores and released concept sets for downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from termjury.functions.scores import ancestor_used, valid_score
from termjury.operators.results import union_results
from termjury.schemas import PAIR_KEYS, TASK_KEYS
from termjury.sources.scratch import materialize
from termjury.sources.tables import Table


def publish_scores(ledger: DataFrame, scores: Table, quarantine: Table) -> DataFrame:
    """Overwrite ``scores`` with the valid grades and ``quarantine`` with all other ledger rows.

    Quarantined rows include the reject reason and raw response. Returns the union of the rows
    written to both tables.
    """
    reason = (
        when(~col("parse_success"), "failed")
        .when(col("concept_id").isNull(), "no_concept")
        .when(valid_score().isNull(), "bad_score")
    )
    typed = ledger.withColumns(
        {
            "score": valid_score(),
            "ancestor_used": ancestor_used(),
            "reject_reason": reason,
        }
    )
    is_valid = col("reject_reason").isNull()
    accepted = scores.replace(
        typed.filter(is_valid).select(*TASK_KEYS, "score", "ancestor_used")
    )
    rejected = quarantine.replace(
        typed.filter(~is_valid).select(
            *TASK_KEYS,
            "ancestor_used",
            "reject_reason",
            "relevance_score",
            "raw_llm_output"
        )
    )
    return union_results(accepted, rejected).select(*accepted.columns, "reject_reason")


def release_sets(
    memberships: DataFrame, released: Table, change_log: Table
) -> DataFrame:
    """Publish and return the result of ``final_memberships``.

    Overwrites ``released`` with the included pairs, and ``change_log`` with the pairs added to or
    removed from their set. The change log is written first so that every release has one.
    """
    memberships = materialize(memberships, "memberships")
    change_log.replace(memberships.filter(col("included") != col("was_member")))
    released.replace(memberships.filter("included").select(*PAIR_KEYS, "basis"))
    return memberships

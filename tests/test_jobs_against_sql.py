"""Every job with an exact result gives the same rows as its SQL statement in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from termjury.jobs import (
    batch,
    batch_sql,
    curation,
    curation_sql,
    learning,
    learning_sql,
    planning,
    planning_sql,
    quality,
    quality_sql,
    replies,
    replies_sql,
    review,
    review_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    traffic,
    traffic_sql,
    upkeep,
    upkeep_sql,
    vocabulary,
    vocabulary_sql,
)
from tests.support import assert_same_rows, run_sql

SQL_BY_JOB = {
    review.review_conditions: review_sql.LEDGER_AFTER_REVIEW,
    review.review_conditions_live: review_sql.SIMULATED_LEDGER,
    review.review_conditions_restart: review_sql.SETS_AFTER_RESTART,
    review.review_condition: review_sql.LEDGER_WITH_LARGEST_PENDING_SET,
    review.review_concept_set: review_sql.LARGEST_SET_EVALUATIONS,
    review.review_selected_model: review_sql.SELECTED_MODEL_ROWS,
    review.review_by_name_match: review_sql.LEDGER_WITH_NAME_MATCHES,
    review.review_with_prompt_reuse: review_sql.ANSWERS_WITH_REUSE,
    review.evaluate_concepts: review_sql.ALL_SET_EVALUATIONS,
    review.invoke_models: review_sql.FIRST_SIMULATED_REPLIES,
    batch.import_batch_replies: batch_sql.COMPLETED_SET_ROWS,
    batch.resubmit_batch_requests: batch_sql.UNFINISHED_REQUESTS,
    planning.validate_concept_source: planning_sql.SOURCE_PROFILE,
    planning.distinct_concept_names: planning_sql.CONCEPT_NAMES,
    planning.prepare_concepts: planning_sql.PREPARED_CONCEPTS,
    planning.plan_conditions: planning_sql.CONDITION_PLAN,
    planning.estimate_pending_workload: planning_sql.PENDING_WORKLOAD,
    planning.export_review_prompts: planning_sql.PENDING_REQUESTS,
    planning.review_progress: planning_sql.SET_PROGRESS,
    planning.reconcile_counts: planning_sql.COUNT_RECONCILIATION,
    steps.first_condition_per_set: steps_sql.EARLIEST_CONDITIONS,
    steps.processed_sets: steps_sql.STORED_SETS,
    steps.pending_conditions: steps_sql.PENDING_CONDITIONS,
    steps.distinct_candidates: steps_sql.DISTINCT_CANDIDATES,
    steps.join_conditions: steps_sql.PENDING_CANDIDATES,
    steps.fanout_models: steps_sql.PENDING_TASK_ROWS,
    steps.default_rubric_prompts: steps_sql.DEFAULT_RUBRIC_PROMPTS,
    replies.extract_reply_tables: replies_sql.REPLY_TABLES,
    replies.validate_reply_tables: replies_sql.REPLY_STATUSES,
    replies.parse_reply_cells: replies_sql.REPLY_CELLS,
    replies.extract_review_fields: replies_sql.REPLY_FIELDS,
    replies.retry_evaluations: replies_sql.TASK_OUTCOMES,
    replies.salvage_rejected_replies: replies_sql.SALVAGED_REPLIES,
    replies.reply_header_drift: replies_sql.HEADER_DRIFT,
    replies.reparse_ledger: replies_sql.STORED_FIELD_DIFFERENCES,
    upkeep.attach_concept_names: upkeep_sql.CHECKED_NAMES,
    upkeep.find_stale_evaluations: upkeep_sql.EVALUATION_STATUSES,
    upkeep.retry_failed_evaluations: upkeep_sql.LEDGER_AFTER_RETRIES,
    upkeep.salvage_failed_evaluations: upkeep_sql.LEDGER_AFTER_SALVAGE,
    upkeep.complete_partial_sets: upkeep_sql.MISSING_ROWS_OF_STORED_SETS,
    upkeep.backfill_added_model: upkeep_sql.BACKFILLED_ROWS,
    upkeep.refresh_stale_sets: upkeep_sql.LEDGER_AFTER_REFRESH,
    upkeep.sync_concept_changes: upkeep_sql.SYNC_COUNTS,
    upkeep.bring_ledger_up_to_date: upkeep_sql.UP_TO_DATE_LEDGER,
    upkeep.compact_ledger: upkeep_sql.COMPACTED_LEDGER,
    curation.consensus_scores: curation_sql.CONSENSUS,
    curation.publish_typed_scores: curation_sql.TYPED_SCORES,
    curation.curate_concept_sets: curation_sql.SET_DEFINITIONS,
    curation.propose_set_edits: curation_sql.SET_EDITS,
    curation.release_concept_sets: curation_sql.FINAL_MEMBERSHIPS,
    curation.export_review_sheet: curation_sql.REVIEW_SHEET,
    curation.set_record_coverage: curation_sql.RECORD_COVERAGE,
    curation.misplaced_concepts: curation_sql.MISPLACEMENTS,
    curation.hierarchy_score_conflicts: curation_sql.SUBTYPE_CONFLICTS,
    quality.score_distribution: quality_sql.GRADE_DISTRIBUTION,
    quality.rubric_compliance: quality_sql.RULE_VIOLATIONS,
    quality.rubric_version_comparison: quality_sql.RUBRIC_COMPARISON,
    quality.repeat_consistency: quality_sql.REPEAT_STABILITY,
    quality.ancestor_lookup_effect: quality_sql.ANCESTOR_EFFECT,
    quality.model_pair_agreement: quality_sql.PAIRWISE_KAPPA,
    quality.panel_reliability: quality_sql.SET_RELIABILITY,
    quality.disagreement_queue: quality_sql.DISAGREEMENTS,
    quality.expert_threshold_sweep: quality_sql.THRESHOLD_SWEEP,
    traffic.retry_funnel: traffic_sql.ATTEMPT_FUNNEL,
    traffic.call_error_breakdown: traffic_sql.ERROR_PATTERNS,
    traffic.call_usage_rollup: traffic_sql.USAGE_ROLLUP,
    traffic.peak_concurrent_calls: traffic_sql.DAILY_PEAKS,
    traffic.model_outage_episodes: traffic_sql.OUTAGES,
    vocabulary.concept_ancestor_closure: vocabulary_sql.ANCESTOR_CLOSURE,
    vocabulary.fill_missing_ancestors: vocabulary_sql.MISSING_ANCESTOR_TEXTS,
    vocabulary.missing_descendants: vocabulary_sql.UNLISTED_DESCENDANTS,
    vocabulary.concept_set_overlap: vocabulary_sql.OVERLAPPING_SETS,
    vocabulary.concept_set_families: vocabulary_sql.SET_FAMILIES,
    learning.latent_relevance: learning_sql.LATENT_GRADES,
    streams.stream_review_conditions: review_sql.PENDING_SET_ROWS,
    streams.stream_new_candidates: streams_sql.QUEUED_CANDIDATES,
    streams.stream_consensus_scores: streams_sql.VERDICTS,
    streams.stream_parse_replies: streams_sql.ROUTED_REPLIES,
    streams.stream_task_outcomes: streams_sql.CURRENT_OUTCOMES,
    streams.stream_call_health: streams_sql.CALL_HEALTH,
    streams.stream_review_progress: streams_sql.TASK_PROGRESS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_its_statement(
    spark, sample_study, awkward_study, empty_study, job
):
    def compare(study: str) -> None:
        try:
            assert_same_rows(job(spark, study), run_sql(study, SQL_BY_JOB[job]))
        except Exception as error:
            error.add_note(f"in the study at {study}")
            raise

    # Small jobs mostly wait for Spark's scheduler, so the studies run side by side.
    with ThreadPoolExecutor() as pool:
        list(pool.map(compare, [sample_study, awkward_study, empty_study]))

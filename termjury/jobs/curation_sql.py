"""DuckDB reference queries for the curation jobs."""

from termjury.jobs.common_sql import (
    DECISIONS,
    IS_MEMBER,
    IS_SCORED,
    MEDIANS,
    NAMES,
    VOTES,
)

CONSENSUS = f"""
WITH {VOTES}
SELECT concept_set_id, concept_id, count(*) AS n_votes, min(score) AS min_score,
    max(score) AS max_score, avg(score) AS mean_score, median(score) AS median_score,
    count(*) >= 2 AND min(score) = max(score) AS unanimous
FROM votes GROUP BY ALL"""

TYPED_SCORES = f"""
WITH reasons AS (
    SELECT *, CASE WHEN NOT parse_success THEN 'failed' WHEN concept_id IS NULL THEN 'no_concept'
        WHEN NOT {IS_SCORED} THEN 'bad_score' END AS reject_reason
    FROM review_ledger)
SELECT concept_set_id, concept_id, llm_model,
    if(reject_reason IS NULL, relevance_score, NULL)::INTEGER AS score,
    CASE looked_up_ancestor WHEN '1' THEN true WHEN '0' THEN false END AS ancestor_used,
    reject_reason
FROM reasons"""

SET_DEFINITIONS = f"""
WITH {MEDIANS}, {NAMES},
defined AS (
    SELECT *, 'specific' AS definition FROM medians WHERE median_score >= 4
    UNION ALL
    SELECT *, 'sensitive' FROM medians WHERE median_score >= 2)
SELECT concept_set_id, definition, concept_id, concept_name, median_score
FROM defined LEFT JOIN names USING (concept_id)"""

SET_EDITS = f"""
WITH {MEDIANS},
listed AS (
    SELECT concept_set_id, concept_id, count(*) FILTER ({IS_MEMBER}) > 0 AS is_member,
        count(*) FILTER (type = 'recommended') > 0 AS is_recommended
    FROM concepts GROUP BY ALL)
SELECT concept_set_id, concept_id,
    CASE WHEN NOT is_member AND is_recommended AND median_score >= 4 THEN 'add'
         WHEN is_member AND median_score < 2 THEN 'remove' END AS action,
    median_score, n_votes
FROM medians JOIN listed USING (concept_set_id, concept_id) WHERE action IS NOT NULL"""

FINAL_MEMBERSHIPS = f"""
WITH {MEDIANS}, {DECISIONS},
pairs AS (
    SELECT concept_set_id, concept_id, count(*) FILTER ({IS_MEMBER}) > 0 AS was_member
    FROM concepts WHERE concept_set_id IS NOT NULL AND concept_id IS NOT NULL GROUP BY ALL)
SELECT concept_set_id, concept_id, was_member, m.median_score,
    coalesce(d.included, action = 'add', was_member) AS included,
    CASE WHEN d.included IS NOT NULL THEN 'expert' WHEN action IS NOT NULL THEN 'panel'
         ELSE 'source' END AS basis
FROM pairs
LEFT JOIN medians m USING (concept_set_id, concept_id)
LEFT JOIN decisions d USING (concept_set_id, concept_id)
LEFT JOIN ({SET_EDITS}) e USING (concept_set_id, concept_id)"""

REVIEW_SHEET = f"""
WITH graded AS (
    SELECT *, if({IS_SCORED}, relevance_score, NULL)::INTEGER AS score
    FROM review_ledger WHERE concept_id IS NOT NULL)
SELECT concept_set_id, concept_id, min(condition) AS condition, min(concept_name) AS concept_name,
    max(score) FILTER (llm_model = 'alder_chat') AS score_alder,
    max(score) FILTER (llm_model = 'basalt-full') AS score_basalt,
    max(score) FILTER (llm_model = 'cinder-think') AS score_cinder,
    coalesce(array_to_string(list_sort(list(DISTINCT llm_model || ': ' || commentary)
        FILTER (score IN (2, 3) AND commentary NOT IN ('', 'N/A'))), chr(10)), '') AS remarks
FROM graded GROUP BY ALL"""

RECORD_COVERAGE = f"""
WITH {MEDIANS},
members AS (
    SELECT concept_set_id, concept_id, coalesce(max(record_count), 0) AS records FROM concepts
    WHERE {IS_MEMBER} AND concept_id IS NOT NULL
        AND concept_set_id IN (SELECT concept_set_id FROM review_ledger)
    GROUP BY ALL)
SELECT concept_set_id, count(*) AS n_members,
    sum(if(median_score >= 4, records, 0))::BIGINT AS records_accepted,
    sum(if(median_score >= 2 AND median_score < 4, records, 0))::BIGINT AS records_borderline,
    sum(if(median_score < 2, records, 0))::BIGINT AS records_rejected,
    sum(if(median_score IS NULL, records, 0))::BIGINT AS records_ungraded,
    records_accepted / nullif(sum(records), 0) AS accepted_share
FROM members LEFT JOIN medians USING (concept_set_id, concept_id) GROUP BY concept_set_id"""

MISPLACEMENTS = f"""
WITH {MEDIANS}
SELECT concept_set_id, concept_id, median_score,
    first_value(concept_set_id) OVER (PARTITION BY concept_id
        ORDER BY median_score DESC, n_votes DESC, concept_set_id) AS best_set_id,
    max(median_score) OVER (PARTITION BY concept_id) AS best_median,
    count(*) FILTER (median_score >= 4) OVER (PARTITION BY concept_id) AS n_accepting_sets
FROM medians QUALIFY median_score < 2 AND best_median >= 4"""

SUBTYPE_CONFLICTS = f"""
WITH {MEDIANS}
SELECT DISTINCT child.concept_set_id, child.concept_id, parent_concept_id,
    child.median_score AS child_median, parent.median_score AS parent_median
FROM medians child JOIN concept_links USING (concept_id)
JOIN medians parent ON parent.concept_set_id = child.concept_set_id
    AND parent.concept_id = parent_concept_id
WHERE parent.median_score >= 4 AND child.median_score < 4"""

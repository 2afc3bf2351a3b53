"""DuckDB reference queries for the planning jobs."""

from termjury.jobs.common_sql import (
    IS_CANDIDATE,
    IS_MEMBER,
    MEMBER_TASKS,
    PENDING_TASKS,
    candidates_sql,
)

SOURCE_PROFILE = f"""
WITH numbered AS (
    SELECT *, coalesce({IS_CANDIDATE}, false) AS wanted,
        wanted AND row_number() OVER (
            PARTITION BY concept_set_id, concept_id, concept_name, synonyms, ancestors, wanted) = 1
            AS kept
    FROM concepts),
counted AS (
    SELECT *, count(*) FILTER (kept) OVER (PARTITION BY concept_set_id, concept_id) AS variants
    FROM numbered)
SELECT concept_set_id, count(*) AS n_rows,
    count(*) FILTER (NOT wanted) AS n_other_type,
    count(*) FILTER (wanted AND NOT kept) AS n_repeats,
    count(*) FILTER (kept) AS n_candidates,
    count(*) FILTER (kept AND concept_id IS NULL) AS n_null_id,
    count(*) FILTER (kept AND coalesce(concept_name, '') = '') AS n_unnamed,
    count(DISTINCT concept_id) FILTER (variants > 1) AS n_ambiguous_ids
FROM counted GROUP BY ALL"""

CONCEPT_NAMES = """
SELECT concept_id, concept_name, count(*) AS n_rows, count(DISTINCT concept_set_id) AS n_sets,
    if(concept_id IS NULL, NULL, count(concept_name) OVER (PARTITION BY concept_id)) AS n_names
FROM concepts GROUP BY concept_id, concept_name"""

PREPARED_CONCEPTS = f"SELECT * FROM {candidates_sql(IS_CANDIDATE)}"

CONDITION_PLAN = f"""
SELECT ordinal, concept_set_id, coalesce(name, 'Unknown') AS condition,
    coalesce(clinical_prompt, '') AS clinical_prompt,
    CASE WHEN concept_set_id IS NULL THEN 'empty'
         WHEN concept_set_id IN (SELECT concept_set_id FROM review_ledger) THEN 'stored'
         WHEN ordinal > min(ordinal) OVER (PARTITION BY concept_set_id) THEN 'repeated'
         WHEN concept_set_id IN (SELECT concept_set_id FROM concepts WHERE {IS_MEMBER})
             THEN 'pending'
         ELSE 'empty' END AS status
FROM conditions"""

PENDING_WORKLOAD = f"""
WITH {PENDING_TASKS},
sized AS (
    SELECT concept_set_id, ordinal, count(*) AS n_tasks, 5 * count(*) AS max_calls,
        sum(length(raw_llm_input))::BIGINT AS prompt_chars,
        max(length(raw_llm_input)) AS longest_prompt
    FROM pending GROUP BY ALL)
SELECT *, (sum(prompt_chars) OVER (ORDER BY ordinal))::BIGINT AS chars_so_far FROM sized"""

PENDING_REQUESTS = f"""
WITH {PENDING_TASKS}
SELECT concept_set_id, concept_id, llm_model, temperature, raw_llm_input AS prompt
FROM pending JOIN model_panel USING (llm_model)"""

SET_PROGRESS = f"""
WITH {MEMBER_TASKS},
planned AS (
    SELECT concept_set_id, concept_id, llm_model, is_stored, count(*) AS n
    FROM tasks WHERE ordinal IS NOT NULL GROUP BY ALL),
done AS (
    SELECT concept_set_id, concept_id, llm_model, count(*) AS n FROM review_ledger GROUP BY ALL)
SELECT p.concept_set_id, sum(p.n)::BIGINT AS n_planned,
    sum(least(p.n, coalesce(d.n, 0)))::BIGINT AS n_completed,
    100 * n_completed / n_planned AS percent_complete,
    if(is_stored, if(n_completed = n_planned, 'complete', 'incomplete'), 'pending') AS state
FROM planned p LEFT JOIN done d ON p.concept_set_id = d.concept_set_id
    AND p.concept_id IS NOT DISTINCT FROM d.concept_id AND p.llm_model = d.llm_model
GROUP BY p.concept_set_id, is_stored"""

COUNT_RECONCILIATION = """
WITH counts AS (
    SELECT concept_set_id, llm_model, count(*) AS n_results,
        (SELECT count(DISTINCT (concept_id, concept_name)) FROM concepts c
         WHERE c.concept_set_id = l.concept_set_id) AS n_concepts
    FROM review_ledger l GROUP BY concept_set_id, llm_model
    UNION ALL
    SELECT NULL, NULL, count(*), (SELECT count(DISTINCT (concept_id, concept_name)) FROM concepts)
    FROM review_ledger)
SELECT *, n_results = n_concepts AS counts_match FROM counts"""

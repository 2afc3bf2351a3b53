"""DuckDB reference queries for the streaming jobs' output after a full table replay."""

from termjury.jobs.common_sql import (
    CALLS,
    FIELDS,
    IS_MEMBER,
    MEDIANS,
    MEMBERS,
    OUTCOMES,
    REPLIES,
    candidates_sql,
)

QUEUED_CANDIDATES = f"""
SELECT * FROM {candidates_sql(IS_MEMBER)} c WHERE NOT EXISTS (
    FROM review_ledger l
    WHERE l.concept_set_id = c.concept_set_id AND l.concept_id IS NOT DISTINCT FROM c.concept_id)"""

VERDICTS = f"""
WITH {MEDIANS}
SELECT concept_set_id, concept_id, n_votes, median_score,
    CASE WHEN median_score >= 4 THEN 'accepted' WHEN median_score < 2 THEN 'rejected'
         ELSE 'borderline' END AS verdict
FROM medians"""

ROUTED_REPLIES = f"""
WITH {REPLIES}
SELECT call_id, c.concept_set_id, c.concept_id, c.llm_model,
    coalesce(status, 'call_error') AS status,
    {", ".join(f"coalesce({name}, '') AS {name}" for name in FIELDS)}
FROM calls c LEFT JOIN replies USING (call_id)"""

CURRENT_OUTCOMES = f"""
WITH {OUTCOMES}
SELECT concept_set_id, concept_id, llm_model, attempts, relevance_score, processing_error,
    parse_error, parse_success, count(*) AS n_calls, max(started_at) AS last_started_at
FROM outcomes JOIN calls USING (concept_set_id, concept_id, llm_model) GROUP BY ALL"""

CALL_HEALTH = f"""
WITH {CALLS},
windowed AS (
    SELECT *, to_timestamp((floor(epoch_us(started_at) / 900e6) - unnest([0, 1, 2, 3])) * 900)
        AS window_start
    FROM calls)
SELECT llm_model, window_start, count(*) AS n_calls, count(call_error) AS n_errors,
    count(call_error) / count(*) AS error_share,
    avg(elapsed_ms) FILTER (call_error IS NULL) AS mean_ms
FROM windowed GROUP BY ALL"""

TASK_PROGRESS = f"""
WITH {REPLIES}, {MEMBERS},
planned AS (
    SELECT *, unnest((SELECT list(llm_model) FROM model_panel WHERE in_default)) AS llm_model
    FROM members),
started AS (
    SELECT concept_set_id, concept_id, llm_model,
        bool_or(attempt = 5 OR call_id IN (SELECT call_id FROM replies WHERE status = 'valid'))
            AS finished
    FROM calls WHERE attempt BETWEEN 1 AND 5 GROUP BY ALL)
SELECT concept_set_id, count(*) AS n_planned, count(finished) AS n_started,
    count(*) FILTER (finished) AS n_finished, 100 * n_finished / n_planned AS percent_complete
FROM planned LEFT JOIN started USING (concept_set_id, concept_id, llm_model)
GROUP BY concept_set_id HAVING n_started > 0"""

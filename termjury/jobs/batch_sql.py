"""DuckDB reference queries for the batch jobs."""

from termjury.jobs.common_sql import (
    FIELDS,
    LEDGER_COLUMNS,
    review_fields_sql,
    parse_reply_sql,
)

_CONTENT = "'$.choices[0].message.content'"

# The state of each request after up to five responses, for sets not yet in the ledger.
_REQUEST_STATES = f"""
responses AS (
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY reply_id) AS attempt,
        if(json_valid(body), body, NULL) AS parsed,
        if(status_code = 200 AND json_type(parsed, {_CONTENT}) = 'VARCHAR',
            json_extract_string(parsed, {_CONTENT}), NULL) AS raw_llm_output,
        CASE WHEN status_code <> 200 THEN 'status ' || status_code
             WHEN raw_llm_output IS NULL THEN 'unreadable body' END AS failure
    FROM (SELECT DISTINCT * FROM batch_replies)),
played AS (
    SELECT *, {review_fields_sql("headers", "cells")}, if(failure IS NULL, status, NULL) AS verdict
    FROM {parse_reply_sql("responses")}
    QUALIFY attempt <= min(if(status = 'valid', least(attempt, 5), 5))
        OVER (PARTITION BY request_id)),
states AS (
    SELECT r.*, count(attempt)::INTEGER AS n_attempts,
        {", ".join(f"coalesce(max({name}), '') AS {name}" for name in FIELDS)},
        coalesce(arg_max(raw_llm_output, attempt), '') AS raw_llm_output,
        coalesce(arg_max(failure, attempt), '') AS processing_error,
        coalesce(arg_max(nullif(verdict, 'valid'), attempt), '') AS parse_error,
        count(*) FILTER (verdict = 'valid') > 0 AS parse_success,
        coalesce(arg_max(coalesce(failure, verdict), attempt), 'unanswered') AS reason
    FROM batch_requests r LEFT JOIN played USING (request_id)
    WHERE concept_set_id NOT IN (SELECT concept_set_id FROM review_ledger)
    GROUP BY ALL)"""

COMPLETED_SET_ROWS = f"""
WITH {_REQUEST_STATES}
SELECT {LEDGER_COLUMNS} FROM (SELECT *, prompt AS raw_llm_input FROM states)
QUALIFY bool_and(parse_success OR n_attempts = 5) OVER (PARTITION BY concept_set_id)"""

UNFINISHED_REQUESTS = f"""
WITH {_REQUEST_STATES}
SELECT request_id, concept_set_id, concept_id, llm_model, temperature, prompt,
    n_attempts + 1 AS next_attempt, reason
FROM states WHERE NOT parse_success AND n_attempts < 5"""

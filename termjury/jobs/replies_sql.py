"""DuckDB reference queries for the reply parsing jobs."""

from termjury.jobs.common_sql import (
    FIELD_COLUMNS,
    FIELDS,
    OUTCOMES,
    REPLIES,
    review_fields_sql,
    parse_reply_sql,
    lenient_parse_sql,
)

REPLY_TABLES = f"""
WITH {REPLIES} SELECT call_id, table_text, n_lines::INTEGER AS n_lines FROM replies"""

REPLY_STATUSES = f"WITH {REPLIES} SELECT call_id, llm_model, status FROM replies"

_LABELLED = f"""{REPLIES},
labelled AS (
    SELECT * FROM (
        SELECT call_id, llm_model, started_at, unnest(headers) AS header,
            generate_subscripts(headers, 1)::INTEGER AS position, unnest(cells) AS cell
        FROM replies)
    QUALIFY position = max(position) OVER (PARTITION BY call_id, header))"""

REPLY_CELLS = f"WITH {_LABELLED} SELECT call_id, header, position, cell FROM labelled"

REPLY_FIELDS = f"""
WITH {REPLIES}
SELECT call_id, {FIELD_COLUMNS}, if(status = 'valid', '', status) AS parse_error,
    status = 'valid' AS parse_success
FROM replies"""

TASK_OUTCOMES = f"WITH {OUTCOMES} SELECT * FROM outcomes"

SALVAGED_REPLIES = f"""
WITH {REPLIES}
SELECT call_id, status AS strict_status, {review_fields_sql("grid[1]", "grid[2]")}
FROM {lenient_parse_sql("replies")} WHERE readable AND status <> 'valid'"""

HEADER_DRIFT = f"""
WITH {_LABELLED},
totals AS (SELECT llm_model, count(*) AS n_valid FROM replies WHERE status = 'valid' GROUP BY ALL)
SELECT llm_model, header, header IN {FIELDS} AS expected, count(*) AS n_replies,
    count(*) / max(n_valid) AS share, min(started_at) AS first_seen, max(started_at) AS last_seen
FROM labelled JOIN totals USING (llm_model) GROUP BY llm_model, header"""

STORED_FIELD_DIFFERENCES = f"""
WITH kept AS (
    SELECT concept_set_id, concept_id, llm_model, raw_llm_output,
        [{FIELD_COLUMNS}, parse_success::VARCHAR] AS stored_values
    FROM review_ledger),
reread AS (SELECT *, {review_fields_sql("headers", "cells")} FROM {parse_reply_sql("kept")}),
compared AS (
    SELECT concept_set_id, concept_id, llm_model, unnest({[*FIELDS, "parse_success"]}) AS field,
        unnest(stored_values) AS stored_value,
        unnest([{FIELD_COLUMNS}, (status = 'valid')::VARCHAR]) AS parsed_value
    FROM reread)
SELECT * FROM compared WHERE stored_value <> parsed_value"""

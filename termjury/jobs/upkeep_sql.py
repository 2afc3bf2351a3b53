"""DuckDB reference queries for the maintenance jobs."""

from termjury.jobs.common_sql import (
    BLANK_LINE,
    FIELDS,
    IS_CANDIDATE,
    LEDGER_COLUMNS,
    MEMBER_TASKS,
    OUTCOMES,
    join_outcomes_sql,
    candidates_sql,
    review_fields_sql,
    parse_reply_sql,
    lenient_parse_sql,
)
from termjury.jobs.review_sql import SIMULATED_OUTCOMES

CHECKED_NAMES = """
WITH source AS (
    SELECT concept_id, list(concept_name) AS known,
        first(concept_name ORDER BY concept_name = '', concept_name) AS best
    FROM concepts WHERE concept_name IS NOT NULL GROUP BY ALL),
named AS (
    SELECT concept_id,
        if(best IS NULL OR list_contains(known, l.concept_name), l.concept_name, best)
            AS concept_name,
        concept_set_id, llm_model, l.concept_name AS stored_name
    FROM review_ledger l LEFT JOIN source USING (concept_id))
SELECT *, concept_name IS DISTINCT FROM stored_name AS changed FROM named"""

# Join each stored row to its set's condition and its concept's current texts.
_LEDGER_CONTEXT = f"""{MEMBER_TASKS},
texts AS (
    SELECT concept_set_id, concept_id, list(text) AS texts
    FROM {candidates_sql(IS_CANDIDATE)} GROUP BY ALL),
in_context AS (
    SELECT l.*, f.ordinal, coalesce(t.texts, []) AS texts,
        (FROM rubric) || {BLANK_LINE} AS r, f.clinical_prompt || {BLANK_LINE} AS c
    FROM review_ledger l
    LEFT JOIN first_conditions f ON f.concept_set_id = l.concept_set_id
    LEFT JOIN texts t ON t.concept_set_id = l.concept_set_id
        AND t.concept_id IS NOT DISTINCT FROM l.concept_id)"""

_STATUSES = f"""{_LEDGER_CONTEXT},
statuses AS (
    SELECT *, CASE WHEN ordinal IS NULL THEN 'no_condition'
        WHEN NOT starts_with(raw_llm_input, r) THEN 'rubric_changed'
        WHEN NOT starts_with(raw_llm_input, r || c) THEN 'condition_changed'
        WHEN len(texts) = 0 THEN 'concept_removed'
        WHEN NOT list_contains(list_transform(texts, lambda t: r || c || t), raw_llm_input)
            THEN 'concept_changed'
        ELSE 'current' END AS status
    FROM in_context)"""

EVALUATION_STATUSES = f"""
WITH {_STATUSES}
SELECT concept_set_id, concept_id, llm_model, status, count(*) AS n_rows
FROM statuses GROUP BY ALL"""

_RETRY_COLUMNS = (
    *FIELDS,
    "raw_llm_output",
    "processing_error",
    "parse_error",
    "parse_success",
)

LEDGER_AFTER_RETRIES = f"""
WITH {OUTCOMES}
SELECT l.* REPLACE ({", ".join(f"coalesce(o.{name}, l.{name}) AS {name}" for name in _RETRY_COLUMNS)})
FROM review_ledger l LEFT JOIN outcomes o ON o.concept_set_id = l.concept_set_id
    AND o.concept_id = l.concept_id AND o.llm_model = l.llm_model
    AND o.parse_success > l.parse_success"""

LEDGER_AFTER_SALVAGE = f"""
WITH reread AS (FROM {lenient_parse_sql(parse_reply_sql("review_ledger"))}),
mended AS (
    SELECT * REPLACE ({review_fields_sql("grid[1]", "grid[2]")}, true AS parse_success)
    FROM reread WHERE readable AND NOT reread.parse_success
    UNION ALL
    FROM reread WHERE parse_success OR NOT readable)
SELECT {LEDGER_COLUMNS} FROM mended"""

MISSING_ROWS_OF_STORED_SETS = f"""
WITH {OUTCOMES}, {MEMBER_TASKS}
SELECT {LEDGER_COLUMNS} FROM {join_outcomes_sql("tasks")} t
WHERE is_stored AND NOT EXISTS (
    FROM review_ledger l WHERE l.concept_set_id = t.concept_set_id
        AND l.concept_id IS NOT DISTINCT FROM t.concept_id AND l.llm_model = t.llm_model)"""

BACKFILLED_ROWS = f"""
WITH {OUTCOMES},
prompts AS (
    SELECT concept_set_id, concept_id, raw_llm_input, min(condition) AS condition,
        min(concept_name) AS concept_name, list(llm_model) AS seen_by
    FROM review_ledger GROUP BY ALL),
tasks AS (
    SELECT *, unnest((SELECT list(llm_model) FROM model_panel WHERE NOT in_default)) AS llm_model
    FROM prompts)
SELECT {LEDGER_COLUMNS} FROM {join_outcomes_sql("tasks")} WHERE NOT list_contains(seen_by, llm_model)"""

LEDGER_AFTER_REFRESH = f"""
WITH {OUTCOMES}, {_STATUSES},
stale AS (
    SELECT concept_set_id FROM statuses WHERE status IN ('rubric_changed', 'condition_changed'))
SELECT * FROM review_ledger WHERE concept_set_id NOT IN (FROM stale)
UNION ALL
SELECT {LEDGER_COLUMNS} FROM {join_outcomes_sql("tasks")} WHERE concept_set_id IN (FROM stale)"""

_TASK_JOIN_CONDITION = """s.concept_set_id = t.concept_set_id AND s.llm_model = t.llm_model
    AND s.concept_id IS NOT DISTINCT FROM t.concept_id AND s.raw_llm_input = t.raw_llm_input"""

UP_TO_DATE_LEDGER = f"""
WITH {_STATUSES}, {SIMULATED_OUTCOMES},
staying AS (
    SELECT {LEDGER_COLUMNS} FROM statuses s
    WHERE status = 'no_condition'
        OR status = 'current' AND (parse_success OR NOT EXISTS (FROM tasks t WHERE {_TASK_JOIN_CONDITION})))
FROM staying
UNION ALL
SELECT {LEDGER_COLUMNS} FROM rehearsed t WHERE NOT EXISTS (FROM staying s WHERE {_TASK_JOIN_CONDITION})"""

SYNC_COUNTS = f"""
WITH {OUTCOMES}, {_LEDGER_CONTEXT},
old AS (
    SELECT *, if(len(list_filter(texts, lambda t: ends_with(raw_llm_input, t))) > 0,
        'kept', 'deleted') AS fate
    FROM in_context WHERE ordinal IS NOT NULL),
fates AS (
    SELECT concept_set_id, fate, parse_success FROM old
    UNION ALL
    SELECT concept_set_id, 'inserted', parse_success FROM {join_outcomes_sql("tasks")} t
    WHERE is_stored AND NOT EXISTS (
        FROM old o WHERE o.fate = 'kept' AND o.concept_set_id = t.concept_set_id
            AND o.concept_id IS NOT DISTINCT FROM t.concept_id AND o.llm_model = t.llm_model
            AND ends_with(o.raw_llm_input, t.text)))
SELECT concept_set_id, count(*) FILTER (fate = 'kept') AS n_kept,
    count(*) FILTER (fate = 'deleted') AS n_deleted,
    count(*) FILTER (fate = 'inserted') AS n_inserted,
    count(*) FILTER (fate <> 'deleted' AND parse_success) AS n_parsed
FROM fates GROUP BY ALL"""

# Matches the job's tie-breaking: keep each group's first eligible row in descending order.
COMPACTED_LEDGER = """
SELECT *, count(*) OVER copies AS n_copies FROM review_ledger
WINDOW copies AS (PARTITION BY concept_set_id, concept_id, llm_model, raw_llm_input)
QUALIFY row_number() OVER (copies ORDER BY parse_success DESC, condition DESC, concept_name DESC,
    relevance_score DESC, reasoning DESC, commentary DESC, looked_up_ancestor DESC,
    raw_llm_output DESC, processing_error DESC, parse_error DESC) = 1"""

"""DuckDB reference queries for the review jobs."""

from termjury.jobs.common_sql import (
    EVALUATION_COLUMNS,
    FIRST_CONDITIONS,
    IS_CANDIDATE,
    IS_MEMBER,
    LEDGER_COLUMNS,
    MEMBER_TASKS,
    OUTCOMES,
    PENDING_TASKS,
    join_outcomes_sql,
    candidates_sql,
    tasks_sql,
)

PENDING_SET_ROWS = f"""
WITH {OUTCOMES}, {PENDING_TASKS}
SELECT {LEDGER_COLUMNS} FROM {join_outcomes_sql("pending")}"""

LEDGER_AFTER_REVIEW = f"{PENDING_SET_ROWS} UNION ALL SELECT * FROM review_ledger"

# The stub client's scripted response for each task.
_SCRIPTED = """
scripted AS (
    SELECT *, length(raw_llm_input) + length(llm_model) AS h, h % 11 AS script,
        (1 + h % 5)::VARCHAR AS grade, if(grade IN ('2', '3'), 'borderline', 'N/A') AS note,
        (h % 2)::VARCHAR AS flag,
        concat_ws(chr(10), '|relevance_score|reasoning|commentary|looked_up_ancestor|',
            '|---|---|---|---|', '|' || grade || '|stub|' || note || '|' || flag || '|') AS graded
    FROM tasks WHERE ordinal IS NOT NULL)"""

SIMULATED_OUTCOMES = f"""{_SCRIPTED},
rehearsed AS (
    SELECT *, script NOT IN (2, 3, 4) AS parse_success,
        if(parse_success, grade, '') AS relevance_score,
        if(parse_success, 'stub', '') AS reasoning,
        if(parse_success, note, '') AS commentary,
        if(parse_success, flag, '') AS looked_up_ancestor,
        if(parse_success, graded, if(script = 2, '', 'No table today.')) AS raw_llm_output,
        if(script IN (0, 2, 4), 'stub unavailable', '') AS processing_error,
        if(script IN (1, 3, 4), 'too_few_lines', '') AS parse_error
    FROM scripted)"""

SIMULATED_LEDGER = (
    f"WITH {MEMBER_TASKS}, {SIMULATED_OUTCOMES} SELECT {LEDGER_COLUMNS} FROM rehearsed"
)

# The call log of a simulated review, excluding nondeterministic IDs and timing columns.
SIMULATED_CALLS = f"""
WITH {MEMBER_TASKS}, {_SCRIPTED},
planned AS (
    SELECT *, coalesce(['fg', 'ppppg', 'fffff', 'ppppp', 'pffff'][script + 1], 'g') AS steps
    FROM scripted),
made AS (SELECT *, unnest(range(1, length(steps) + 1))::INTEGER AS attempt FROM planned)
SELECT concept_set_id, concept_id, llm_model, attempt,
    CASE steps[attempt] WHEN 'g' THEN graded WHEN 'p' THEN 'No table today.' END AS raw_llm_output,
    CASE steps[attempt] WHEN 'f' THEN 'stub unavailable' END AS call_error,
    CASE steps[attempt] WHEN 'g' THEN '' WHEN 'p' THEN 'too_few_lines' END AS parse_error
FROM made"""

FIRST_SIMULATED_REPLIES = f"""
WITH {MEMBER_TASKS}, {_SCRIPTED}
SELECT concept_set_id, concept_id, llm_model,
    CASE WHEN script IN (0, 2) THEN '' WHEN script IN (1, 3, 4) THEN 'No table today.'
         ELSE graded END AS raw_llm_output,
    if(script IN (0, 2), 'stub unavailable', '') AS processing_error
FROM scripted WHERE NOT is_stored"""

SELECTED_MODEL_ROWS = f"""
WITH {OUTCOMES}, {tasks_sql(IS_MEMBER, "selector = (SELECT min(selector) FROM model_panel)")}
SELECT {LEDGER_COLUMNS} FROM {join_outcomes_sql("tasks")} WHERE NOT is_stored"""

LEDGER_WITH_NAME_MATCHES = f"""
WITH {FIRST_CONDITIONS}
SELECT * FROM review_ledger
UNION ALL BY NAME
SELECT condition, concept_set_id, concept_id, concept_name, 'name_match' AS llm_model,
    coalesce(concept_name <> '' AND contains(clinical_prompt, concept_name), false) AS mentioned
FROM {candidates_sql(IS_MEMBER)} JOIN first_conditions USING (concept_set_id)
WHERE NOT is_stored"""

# Per-set summary of a new review. The first third of the sets is committed before the interruption.
SETS_AFTER_RESTART = f"""
WITH {OUTCOMES}, {MEMBER_TASKS}
SELECT concept_set_id, condition, count(*) AS n_rows, count(*) FILTER (parse_success) AS n_parsed,
    count(DISTINCT concept_id) AS n_concepts,
    least(ntile(3) OVER (ORDER BY ordinal), 2)::INTEGER AS saved_in_run
FROM {join_outcomes_sql("tasks")} WHERE ordinal IS NOT NULL
GROUP BY concept_set_id, condition, ordinal"""

LEDGER_WITH_LARGEST_PENDING_SET = f"""
WITH {OUTCOMES}, {tasks_sql(IS_CANDIDATE)},
chosen AS (
    SELECT concept_set_id FROM first_conditions f WHERE NOT is_stored
    ORDER BY (SELECT count(*) FROM concepts c WHERE c.concept_set_id = f.concept_set_id) DESC,
        ordinal
    LIMIT 1)
SELECT {LEDGER_COLUMNS} FROM {join_outcomes_sql("tasks")} WHERE concept_set_id IN (FROM chosen)
UNION ALL SELECT * FROM review_ledger"""

LARGEST_SET_EVALUATIONS = f"""
WITH {OUTCOMES}, {tasks_sql(IS_CANDIDATE)},
chosen AS (
    SELECT concept_set_id FROM concepts WHERE concept_set_id IS NOT NULL
    GROUP BY concept_set_id ORDER BY count(*) DESC, concept_set_id LIMIT 1)
SELECT {EVALUATION_COLUMNS} FROM {join_outcomes_sql("tasks")} WHERE concept_set_id IN (FROM chosen)"""

ALL_SET_EVALUATIONS = f"""
WITH {OUTCOMES}, {tasks_sql(IS_CANDIDATE)}
SELECT concept_set_id, {EVALUATION_COLUMNS} FROM {join_outcomes_sql("tasks")}"""

ANSWERS_WITH_REUSE = f"""
WITH {OUTCOMES}, {PENDING_TASKS},
known AS (
    SELECT llm_model, raw_llm_input, min(raw_llm_output) AS reply
    FROM review_ledger WHERE parse_success GROUP BY ALL),
leaders AS (
    SELECT * FROM {join_outcomes_sql("pending")} QUALIFY row_number() OVER (
        PARTITION BY llm_model, raw_llm_input ORDER BY concept_set_id, concept_id NULLS LAST) = 1)
SELECT p.concept_set_id, p.concept_id, llm_model,
    CASE WHEN reply IS NOT NULL THEN 'stored'
         WHEN p.concept_set_id = l.concept_set_id
             AND p.concept_id IS NOT DISTINCT FROM l.concept_id THEN 'called'
         ELSE 'shared' END AS source,
    coalesce(reply, l.raw_llm_output) AS raw_llm_output,
    reply IS NOT NULL OR l.parse_success AS parse_success
FROM pending p
JOIN leaders l USING (llm_model, raw_llm_input)
LEFT JOIN known USING (llm_model, raw_llm_input)"""

"""CTEs and SQL fragments shared by the DuckDB reference queries.

The queries run against views named after the input tables. They favor readability over
scalability and share no code with the Spark jobs they verify.
"""

WHITE_SPACE = r"\t-\r\x1c-\x20\x85\p{Z}"
LINE_BREAK = r"\r\n|[\n\r\x0b\f\x1c-\x1e\x85\x{2028}\x{2029}]"
BLANK_LINE = "chr(10) || chr(10)"
IS_MEMBER = "type IN ('resolved_standard', 'resolved_source')"
IS_CANDIDATE = "type IN ('recommended', 'resolved_standard', 'resolved_source')"
IS_SCORED = "(parse_success AND relevance_score IN ('1', '2', '3', '4', '5'))"
FIELDS = ("relevance_score", "reasoning", "commentary", "looked_up_ancestor")
FIELD_COLUMNS = ", ".join(FIELDS)
EVALUATION_COLUMNS = f"""concept_id, concept_name, llm_model, {FIELD_COLUMNS},
    raw_llm_output, raw_llm_input, processing_error, parse_error, parse_success"""
LEDGER_COLUMNS = f"condition, concept_set_id, {EVALUATION_COLUMNS}"


def trim_sql(text: str) -> str:
    """Build an expression that trims leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def review_fields_sql(headers: str, cells: str) -> str:
    """Build the select list for the four review fields; duplicate headers use the last value."""
    return ", ".join(
        f"coalesce(list_reverse({cells})[list_position(list_reverse({headers}), '{name}')], '')"
        f" AS {name}"
        for name in FIELDS
    )


def parse_reply_sql(source: str) -> str:
    """Build a subquery adding the first ``raw_llm_output`` table, its status, headers and cells."""

    def cells_sql(line: str) -> str:
        return f"list_transform(string_split(trim({line}, '|'), '|'), lambda c: {trim_sql('c')})"

    return rf"""(
    WITH split AS (
        SELECT *, regexp_split_to_array(coalesce(raw_llm_output, ''), '{LINE_BREAK}') AS lines
        FROM {source}),
    flagged AS (
        SELECT *, list_transform(lines, lambda l: regexp_matches(l, '^[{WHITE_SPACE}]*\|')) AS piped
        FROM split),
    located AS (
        SELECT *, coalesce(list_position(piped, true), 1) AS start,
            list_position(list_append(piped[start:], false), false) - 1 AS n_lines
        FROM flagged),
    cut AS (
        SELECT *,
            coalesce(array_to_string(lines[start:start + n_lines - 1], chr(10)), '') AS table_text,
            coalesce(array_to_string(lines[:start - 1] || lines[start + n_lines:], ''), '') AS rest
        FROM located),
    block AS (SELECT *, string_split({trim_sql("table_text")}, chr(10)) AS table_lines FROM cut),
    body AS (
        SELECT *, list_filter(table_lines[2:],
            lambda l: NOT regexp_full_match({trim_sql("l")}, '\|[-|{WHITE_SPACE}]+\|')) AS data
        FROM block),
    celled AS (SELECT *, {cells_sql("table_lines[1]")} AS above, {cells_sql("data[1]")} AS below FROM body)
    SELECT * EXCLUDE (lines, piped, start, table_lines, data, above, below),
        CASE WHEN n_lines < 3 THEN 'too_few_lines'
             WHEN len(data) = 0 THEN 'no_data_row'
             WHEN len(data) > 1 THEN 'multiple_data_rows'
             WHEN len(above) <> len(below) THEN 'column_mismatch'
             ELSE 'valid' END AS status,
        if(status = 'valid', above, []) AS headers,
        if(status = 'valid', below, []) AS cells
    FROM celled)"""


def lenient_parse_sql(source: str) -> str:
    """Build a subquery that parses ``table_text`` into a cell ``grid`` and a ``readable`` flag.

    Lines never contain LF, so it is a safe placeholder for escaped pipes during splitting.
    """
    return rf"""(
    WITH tidied AS (
        SELECT *, list_transform(split(table_text, chr(10)), lambda l: {trim_sql("l")}) AS lines
        FROM {source}),
    pieces AS (
        SELECT *, list_transform(
            lines[:1] || filter(lines[2:], lambda l: {trim_sql("translate(l, '|-:', '')")} <> ''),
            lambda l: split(replace(l, '\|', chr(10)), '|')[2:]) AS rows
        FROM tidied)
    SELECT *,
        list_transform(rows, lambda r: list_transform(if(r[-1] = '', r[:len(r) - 1], r),
            lambda c: {trim_sql("replace(c, chr(10), '|')")})) AS grid,
        len(grid) = 2 AND len(grid[1]) = len(grid[2]) AS readable
    FROM pieces)"""


def candidates_sql(type_filter: str) -> str:
    """Build a subquery of distinct candidates matching ``type_filter``, with their prompt text."""
    return f"""(
    SELECT concept_set_id, concept_id, concept_name,
        'concept_name: "' || coalesce(concept_name, '')
        || '"; concept_synonym: "' || coalesce(synonyms, concept_name, '')
        || '"; concept_ancestor: "' || coalesce(ancestors, concept_name, '') || '"' AS text
    FROM (SELECT DISTINCT concept_set_id, concept_id, concept_name, synonyms, ancestors
          FROM concepts WHERE concept_set_id IS NOT NULL AND {type_filter}))"""


def join_outcomes_sql(tasks: str) -> str:
    """Build a subquery that left-joins tasks to recorded outcomes; requires ``OUTCOMES``."""
    text_columns = (*FIELDS, "raw_llm_output", "parse_error")
    return f"""(
    SELECT t.*, {", ".join(f"coalesce(o.{name}, '') AS {name}" for name in text_columns)},
        coalesce(o.processing_error, 'not recorded') AS processing_error,
        coalesce(o.parse_success, false) AS parse_success
    FROM {tasks} t LEFT JOIN outcomes o USING (concept_set_id, concept_id, llm_model))"""


CALLS = "calls AS (SELECT DISTINCT * FROM model_calls)"

REPLIES = f"""{CALLS},
replies AS (
    SELECT *, {review_fields_sql("headers", "cells")}
    FROM {parse_reply_sql("(SELECT * FROM calls WHERE call_error IS NULL)")})"""

OUTCOMES = f"""{REPLIES},
slots AS (
    SELECT concept_set_id, concept_id, llm_model, unnest([1, 2, 3, 4, 5]) AS attempt
    FROM (SELECT DISTINCT concept_set_id, concept_id, llm_model FROM calls)),
first_calls AS (
    SELECT * FROM calls QUALIFY row_number() OVER (
        PARTITION BY concept_set_id, concept_id, llm_model, attempt ORDER BY call_id) = 1),
played AS (
    SELECT s.*, r.status, {FIELD_COLUMNS},
        if(c.call_id IS NULL, 'not recorded', c.call_error) AS failure,
        if(r.status IS NULL, NULL, coalesce(r.raw_llm_output, '')) AS reply
    FROM slots s
    LEFT JOIN first_calls c USING (concept_set_id, concept_id, llm_model, attempt)
    LEFT JOIN replies r ON r.call_id = c.call_id
    QUALIFY s.attempt <= min(if(r.status = 'valid', s.attempt, 5)) OVER (
        PARTITION BY s.concept_set_id, s.concept_id, s.llm_model)),
outcomes AS (
    SELECT concept_set_id, concept_id, llm_model, max(attempt) AS attempts,
        {", ".join(f"coalesce(max({name}), '') AS {name}" for name in FIELDS)},
        coalesce(arg_max(reply, attempt), '') AS raw_llm_output,
        coalesce(arg_max(failure, attempt), '') AS processing_error,
        coalesce(arg_max(nullif(status, 'valid'), attempt), '') AS parse_error,
        count(*) FILTER (status = 'valid') > 0 AS parse_success
    FROM played GROUP BY ALL)"""

RUBRIC = "rubric AS (SELECT arg_max(system_prompt, rubric_version) AS system_prompt FROM rubrics)"

FIRST_CONDITIONS = """
first_conditions AS (
    SELECT ordinal, concept_set_id, coalesce(name, 'Unknown') AS condition,
        coalesce(clinical_prompt, '') AS clinical_prompt,
        concept_set_id IN (SELECT concept_set_id FROM review_ledger) AS is_stored
    FROM conditions WHERE concept_set_id IS NOT NULL
    QUALIFY ordinal = min(ordinal) OVER (PARTITION BY concept_set_id))"""


def tasks_sql(type_filter: str, model_filter: str = "in_default") -> str:
    """Build CTEs ending in ``tasks``, which pairs each set's candidates with each model."""
    return f"""{RUBRIC}, {FIRST_CONDITIONS},
tasks AS (
    SELECT c.*, ordinal, condition, is_stored,
        unnest((SELECT list(llm_model) FROM model_panel WHERE {model_filter})) AS llm_model,
        (FROM rubric) || {BLANK_LINE} || coalesce(clinical_prompt, '') || {BLANK_LINE} || text
            AS raw_llm_input
    FROM {candidates_sql(type_filter)} c LEFT JOIN first_conditions USING (concept_set_id))"""


MEMBER_TASKS = tasks_sql(IS_MEMBER)
PENDING_TASKS = f"{MEMBER_TASKS}, pending AS (SELECT * FROM tasks WHERE NOT is_stored)"

VOTES = f"""
votes AS (
    SELECT concept_set_id, concept_id, llm_model, max(relevance_score)::INTEGER AS score
    FROM review_ledger WHERE {IS_SCORED} AND concept_id IS NOT NULL GROUP BY ALL)"""

MEDIANS = f"""{VOTES},
medians AS (
    SELECT concept_set_id, concept_id, median(score) AS median_score, count(*) AS n_votes
    FROM votes GROUP BY ALL)"""

DECISIONS = """
decisions AS (
    SELECT concept_set_id, concept_id, last(included ORDER BY decided_at, decision_id) AS included
    FROM expert_decisions WHERE included IS NOT NULL GROUP BY ALL)"""

MEMBERS = f"""
members AS (
    SELECT DISTINCT concept_set_id, concept_id FROM concepts
    WHERE concept_set_id IS NOT NULL AND concept_id IS NOT NULL AND {IS_MEMBER})"""

NAMES = """
names AS (
    SELECT concept_id, min(concept_name) AS concept_name
    FROM concepts WHERE concept_name <> '' GROUP BY ALL)"""

"""DuckDB reference queries for the intermediate review steps."""

from termjury.jobs.common_sql import (
    BLANK_LINE,
    FIRST_CONDITIONS,
    IS_MEMBER,
    PENDING_TASKS,
    candidates_sql,
)
from termjury.rubric import DEFAULT_RUBRIC

EARLIEST_CONDITIONS = (
    f"WITH {FIRST_CONDITIONS} SELECT * EXCLUDE (is_stored) FROM first_conditions"
)

STORED_SETS = "SELECT DISTINCT concept_set_id FROM review_ledger"

PENDING_CONDITIONS = f"{EARLIEST_CONDITIONS} WHERE NOT is_stored"

DISTINCT_CANDIDATES = f"""
SELECT DISTINCT concept_set_id, concept_id, concept_name, synonyms, ancestors
FROM concepts WHERE concept_set_id IS NOT NULL AND {IS_MEMBER}"""

PENDING_CANDIDATES = f"""
SELECT concept_set_id, concept_id, concept_name, condition, clinical_prompt, text
FROM {candidates_sql(IS_MEMBER)} JOIN ({PENDING_CONDITIONS}) USING (concept_set_id)"""

PENDING_TASK_ROWS = f"""
WITH {PENDING_TASKS} SELECT concept_set_id, concept_id, llm_model, text FROM pending"""

DEFAULT_RUBRIC_PROMPTS = f"""
SELECT concept_set_id, concept_id,
    concat_ws({BLANK_LINE}, $rubric${DEFAULT_RUBRIC}$rubric$, clinical_prompt, text) AS prompt
FROM ({PENDING_CANDIDATES})"""

"""DuckDB reference queries for the exactly computable results of the quality jobs."""

from termjury.jobs.common_sql import (
    BLANK_LINE,
    DECISIONS,
    IS_SCORED,
    MEDIANS,
    VOTES,
    parse_reply_sql,
    trim_sql,
)

_GRADED = f"""
graded AS (SELECT *, if({IS_SCORED}, relevance_score, NULL)::INTEGER AS score FROM review_ledger)"""

GRADE_DISTRIBUTION = f"""
WITH {_GRADED}
SELECT concept_set_id, llm_model, count(*) AS n_rows,
    count(*) FILTER (NOT parse_success) AS n_failed,
    count(*) FILTER (parse_success AND score IS NULL) AS n_unusable,
    {", ".join(f"count(*) FILTER (score = {grade}) AS n_{grade}" for grade in range(1, 6))},
    avg(score) AS mean_score
FROM graded GROUP BY CUBE (concept_set_id, llm_model)"""

RULE_VIOLATIONS = f"""
WITH checked AS (
    SELECT llm_model, NOT {IS_SCORED} AS bad_score,
        looked_up_ancestor NOT IN ('0', '1') AS bad_flag,
        relevance_score IN ('2', '3') AND commentary IN ('', 'N/A') AS missing,
        relevance_score IN ('1', '4', '5') AND commentary NOT IN ('', 'N/A') AS unwanted,
        {trim_sql("rest")} <> '' AS extra
    FROM {parse_reply_sql("review_ledger")} WHERE parse_success)
SELECT llm_model, count(*) AS n_parsed, count(*) FILTER (bad_score) AS n_bad_score,
    count(*) FILTER (bad_flag) AS n_bad_flag, count(*) FILTER (missing) AS n_missing_commentary,
    count(*) FILTER (unwanted) AS n_unwanted_commentary, count(*) FILTER (extra) AS n_extra_text,
    count(*) FILTER (NOT (bad_score OR bad_flag OR missing OR unwanted OR extra)) AS n_compliant
FROM checked GROUP BY ALL"""

RUBRIC_COMPARISON = f"""
WITH {_GRADED},
versioned AS (
    SELECT *, (SELECT max(rubric_version) FROM rubrics
        WHERE starts_with(raw_llm_input, system_prompt || {BLANK_LINE})) AS rubric_version
    FROM graded)
SELECT rubric_version, llm_model, count(*) AS n_rows, count(DISTINCT concept_set_id) AS n_sets,
    avg(parse_success::INTEGER) AS parsed_share, count(score) AS n_scored, avg(score) AS mean_score
FROM versioned GROUP BY ALL"""

REPEAT_STABILITY = f"""
WITH {_GRADED},
prompts AS (
    SELECT llm_model, raw_llm_input, max(score) - min(score) AS span
    FROM (SELECT DISTINCT * FROM graded WHERE score IS NOT NULL)
    GROUP BY ALL HAVING count(*) >= 2)
SELECT llm_model, count(*) AS n_prompts, count(*) FILTER (span = 0) AS n_stable,
    avg(span) AS mean_range, max(span) AS max_range
FROM prompts GROUP BY ALL"""

ANCESTOR_EFFECT = f"""
WITH {_GRADED},
given AS (
    SELECT concept_set_id, concept_id, bool_or(coalesce(ancestors, '') <> '') AS has_ancestors
    FROM concepts GROUP BY ALL)
SELECT llm_model, looked_up_ancestor = '1' AS ancestor_used, has_ancestors, count(*) AS n_rows,
    avg(score) AS mean_score, avg((score IN (2, 3))::INTEGER) AS borderline_share
FROM graded JOIN given USING (concept_set_id, concept_id)
WHERE score IS NOT NULL AND looked_up_ancestor IN ('0', '1') GROUP BY ALL"""

EXACT_COVERAGE = """
SELECT llm_model, count(*) AS n_rows, count(DISTINCT concept_set_id) AS sets,
    count(DISTINCT concept_id) AS concepts, count(DISTINCT raw_llm_input) AS prompts,
    count(DISTINCT raw_llm_output) AS replies
FROM review_ledger GROUP BY ROLLUP (llm_model)"""

PAIRWISE_KAPPA = f"""
WITH {VOTES}
SELECT a.llm_model AS model_a, b.llm_model AS model_b, count(*) AS n_pairs,
    avg((a.score = b.score)::INTEGER) AS exact_share, avg(a.score - b.score) AS mean_difference,
    1 - avg((a.score - b.score) ** 2) / nullif(
        var_pop(a.score) + var_pop(b.score) + (avg(a.score) - avg(b.score)) ** 2, 0) AS kappa
FROM votes a JOIN votes b USING (concept_set_id, concept_id)
WHERE a.llm_model < b.llm_model GROUP BY ALL"""

# The mean squared difference between two distinct members of a group is twice its sample variance.
SET_RELIABILITY = f"""
WITH {VOTES},
counted AS (
    SELECT * FROM votes QUALIFY count(*) OVER (PARTITION BY concept_set_id, concept_id) >= 2),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY concept_set_id ORDER BY score)
        + (count(*) OVER (PARTITION BY concept_set_id, score) - 1) / 2 AS place
    FROM counted),
spread AS (
    SELECT *, var_samp(place) OVER (PARTITION BY concept_set_id, concept_id) AS inside FROM ranked)
SELECT concept_set_id, count(DISTINCT concept_id) AS n_concepts, count(*) AS n_votes,
    1 - avg(inside) / nullif(var_samp(place), 0) AS alpha
FROM spread GROUP BY ALL"""

DISAGREEMENTS = f"""
WITH {VOTES}, {DECISIONS},
spans AS (
    SELECT concept_set_id, concept_id, min(score) AS min_score, max(score) AS max_score,
        max(score) - min(score) AS spread
    FROM votes ANTI JOIN decisions USING (concept_set_id, concept_id) GROUP BY ALL)
SELECT concept_set_id, concept_id,
    (row_number() OVER (PARTITION BY concept_set_id ORDER BY spread DESC, concept_id))::INTEGER
        AS place,
    min_score, max_score, spread
FROM spans WHERE spread >= 2 QUALIFY place <= 5"""

ALL_VOTES = f"WITH {VOTES} SELECT * FROM votes"

THRESHOLD_SWEEP = f"""
WITH {MEDIANS}, {DECISIONS},
ratings AS (
    SELECT concept_set_id, concept_id, llm_model, score FROM votes
    UNION ALL
    SELECT concept_set_id, concept_id, NULL, median_score FROM medians),
trials AS (
    SELECT *, unnest([2, 3, 4, 5]) AS threshold
    FROM ratings JOIN decisions USING (concept_set_id, concept_id)),
counts AS (
    SELECT llm_model, threshold,
        count(*) FILTER (score >= threshold AND included) AS tp,
        count(*) FILTER (score >= threshold AND NOT included) AS fp,
        count(*) FILTER (score < threshold AND included) AS fn,
        count(*) FILTER (score < threshold AND NOT included) AS tn
    FROM trials GROUP BY ALL)
SELECT *, tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
    tp / nullif(tp + fp, 0) AS ppv
FROM counts"""

CORRECT_VOTES_PER_SET = f"""
WITH {VOTES}, {DECISIONS}
SELECT llm_model, concept_set_id, count(*) AS n_pairs,
    count(*) FILTER ((score >= 4) = included) AS n_right
FROM votes JOIN decisions USING (concept_set_id, concept_id) GROUP BY ALL"""

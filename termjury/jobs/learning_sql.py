"""DuckDB reference query for ``latent_relevance``, the only learning job with a SQL equivalent."""

from termjury.jobs.common_sql import VOTES


def _em_iteration_sql(number: int) -> str:
    previous_cte = f"belief_{number - 1}"
    return f"""
prior_{number} AS (SELECT k, (1 + sum(p)) / (5 + count(*)) AS prior FROM {previous_cte} GROUP BY k),
confusion_{number} AS (
    SELECT llm_model, k, score,
        (1 + sum(p)) / (5 + sum(sum(p)) OVER (PARTITION BY llm_model, k)) AS chance
    FROM {previous_cte} JOIN votes USING (concept_set_id, concept_id) GROUP BY llm_model, k, score),
belief_{number} AS MATERIALIZED (
    SELECT * EXCLUDE (w), w / sum(w) OVER (PARTITION BY concept_set_id, concept_id) AS p FROM (
        SELECT concept_set_id, concept_id, k, count(*) AS n, max(prior) * product(chance) AS w
        FROM votes JOIN confusion_{number} USING (llm_model, score) JOIN prior_{number} USING (k)
        GROUP BY ALL))"""


LATENT_GRADES = f"""
WITH {VOTES},
belief_0 AS (
    SELECT concept_set_id, concept_id, k, avg((score = k)::INTEGER) AS p
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS k FROM votes) GROUP BY ALL),
{",".join(map(_em_iteration_sql, range(1, 11)))}
SELECT concept_set_id, concept_id, max(n) AS n_votes, sum(k * p) AS expected_score,
    sum(p) FILTER (k >= 4) AS p_relevant
FROM belief_10 GROUP BY ALL"""

"""DuckDB reference queries for the traffic jobs, covering the exact parts of their results."""

from termjury.jobs.common_sql import CALLS, FIRST_CONDITIONS, OUTCOMES

_UTC_DAY = "make_timestamp(epoch_us(started_at))::DATE"

ATTEMPT_FUNNEL = f"""
WITH {OUTCOMES}
SELECT llm_model, attempt, count(*) FILTER (attempts >= attempt) AS n_reached,
    count(*) FILTER (parse_success AND attempts = attempt) AS n_succeeded,
    count(*) FILTER (parse_success AND attempts <= attempt) / count(*) AS cumulative_share
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS attempt FROM outcomes) GROUP BY llm_model, attempt"""

ERROR_PATTERNS = f"""
WITH {CALLS}
SELECT llm_model, regexp_replace(call_error, '[0-9]+', '#', 'g') AS pattern, count(*) AS n_calls,
    count(DISTINCT (concept_set_id, concept_id)) AS n_tasks, count(*) / max(total) AS share,
    min(started_at) AS first_seen, max(started_at) AS last_seen,
    arg_min(call_error, call_id) AS example
FROM (SELECT *, count(*) OVER (PARTITION BY llm_model) AS total FROM calls)
WHERE call_error IS NOT NULL GROUP BY ALL"""

USAGE_ROLLUP = f"""
WITH {CALLS}, {FIRST_CONDITIONS},
totals AS (
    SELECT concept_set_id, llm_model, count(*) AS n_calls,
        count(*) FILTER (attempt > 1) AS n_retries, count(call_error) AS n_errors,
        coalesce(sum(elapsed_ms), 0)::BIGINT AS total_ms,
        coalesce(sum(length(raw_llm_output)), 0)::BIGINT AS reply_chars
    FROM calls GROUP BY ROLLUP (concept_set_id, llm_model))
SELECT concept_set_id, llm_model, condition, n_calls, n_retries, n_errors, total_ms, reply_chars
FROM totals LEFT JOIN first_conditions USING (concept_set_id)"""

DAILY_PEAKS = f"""
WITH {CALLS},
timed AS (SELECT *, epoch_us(started_at) AS opens FROM calls WHERE elapsed_ms > 0),
events AS (
    SELECT llm_model, started_at, opens AS instant, 1 AS step FROM timed
    UNION ALL
    SELECT llm_model, NULL, opens + elapsed_ms::BIGINT * 1000, -1 FROM timed),
loads AS (
    SELECT *, (sum(step) OVER (PARTITION BY llm_model ORDER BY instant))::BIGINT AS in_flight
    FROM events)
SELECT llm_model, {_UTC_DAY} AS day, count(*) AS n_calls, max(in_flight) AS peak_calls,
    first(started_at ORDER BY in_flight DESC, started_at) AS peak_at
FROM loads WHERE step = 1 GROUP BY ALL"""

OUTAGES = f"""
WITH {CALLS},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY llm_model ORDER BY started_at, call_id)
        - row_number() OVER (PARTITION BY llm_model, call_error IS NULL
            ORDER BY started_at, call_id) AS run
    FROM calls)
SELECT llm_model, first(call_id ORDER BY started_at, call_id) AS first_call_id,
    min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS n_calls,
    count(DISTINCT concept_set_id) AS n_sets
FROM runs WHERE call_error IS NOT NULL GROUP BY llm_model, run HAVING count(*) >= 10"""

SORTED_LATENCIES = f"""
WITH {CALLS}
SELECT llm_model, {_UTC_DAY} AS day, list(elapsed_ms ORDER BY elapsed_ms) AS latencies
FROM calls WHERE call_error IS NULL AND elapsed_ms IS NOT NULL
GROUP BY GROUPING SETS ((llm_model, day), (llm_model))"""

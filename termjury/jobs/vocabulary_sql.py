"""Brute-force DuckDB reference queries for the vocabulary jobs."""

from termjury.jobs.common_sql import MEDIANS, MEMBERS, NAMES

_CLOSURE = """
closure(concept_id, ancestor_concept_id, levels) USING KEY (concept_id, ancestor_concept_id) AS (
    SELECT DISTINCT concept_id, parent_concept_id, 1 FROM concept_links
    WHERE concept_id <> parent_concept_id
    UNION ALL
    SELECT DISTINCT c.concept_id, l.parent_concept_id, c.levels + 1
    FROM closure c JOIN concept_links l ON l.concept_id = c.ancestor_concept_id
    WHERE c.concept_id <> l.parent_concept_id AND NOT EXISTS (
        FROM recurring.closure seen
        WHERE seen.concept_id = c.concept_id AND seen.ancestor_concept_id = l.parent_concept_id))"""

ANCESTOR_CLOSURE = f"WITH RECURSIVE {_CLOSURE} SELECT * FROM closure"

MISSING_ANCESTOR_TEXTS = f"""
WITH RECURSIVE {_CLOSURE}, {NAMES},
lacking AS (
    SELECT DISTINCT concept_id FROM concepts WHERE ancestors IS NULL AND concept_id IS NOT NULL)
SELECT l.concept_id,
    string_agg(concept_name, '; ' ORDER BY levels, ancestor_concept_id) AS ancestors,
    count(concept_name) AS n_ancestors
FROM lacking l LEFT JOIN closure c ON c.concept_id = l.concept_id
LEFT JOIN names n ON n.concept_id = c.ancestor_concept_id GROUP BY ALL"""

UNLISTED_DESCENDANTS = f"""
WITH RECURSIVE {_CLOSURE}, {MEDIANS},
reached AS (
    SELECT m.concept_set_id, c.concept_id,
        first(m.concept_id ORDER BY levels, m.concept_id) AS via_concept_id, min(levels) AS levels
    FROM medians m JOIN closure c ON c.ancestor_concept_id = m.concept_id
    WHERE median_score >= 4 GROUP BY ALL)
SELECT * FROM reached ANTI JOIN concepts USING (concept_set_id, concept_id)"""

_SIMILARITIES = f"""{MEMBERS},
sized AS (SELECT *, count(*) OVER (PARTITION BY concept_set_id) AS size FROM members),
similarities AS (
    SELECT a.concept_set_id AS set_a, b.concept_set_id AS set_b, a.size AS size_a, b.size AS size_b,
        count(*) AS n_shared, count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized a JOIN sized b USING (concept_id) GROUP BY 1, 2, 3, 4)"""

OVERLAPPING_SETS = f"""
WITH {_SIMILARITIES} SELECT * FROM similarities WHERE set_a < set_b AND jaccard >= 0.5"""

SET_FAMILIES = f"""
WITH RECURSIVE {_SIMILARITIES},
linked AS (SELECT set_a, set_b FROM similarities WHERE jaccard >= 0.5),
reachable AS (
    SELECT * FROM linked
    UNION
    SELECT r.set_a, l.set_b FROM reachable r JOIN linked l ON l.set_a = r.set_b)
SELECT set_a AS concept_set_id, min(set_b) AS family_id, count(DISTINCT set_b) AS n_sets,
    count(DISTINCT concept_id) AS n_concepts
FROM reachable JOIN members m ON m.concept_set_id = set_b GROUP BY set_a"""

SIMILARITIES_TO_REVIEWED_SETS = f"""
WITH {_SIMILARITIES}
SELECT set_a AS concept_set_id, set_b AS reviewed_set_id, n_shared, jaccard FROM similarities
WHERE set_a NOT IN (SELECT concept_set_id FROM review_ledger)
    AND set_b IN (SELECT concept_set_id FROM review_ledger)"""

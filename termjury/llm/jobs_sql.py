"""DuckDB reference queries for the corpus job results that can be expressed in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest
    FROM pages),
referring AS (
    SELECT *, if(payload_bytes < 1000, NULL,
        nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id)) AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, url
FROM referring"""

# The language model score columns that do not depend on word classes. The ``folds`` table marks
# the held-out documents. The end token is a space, so it cannot collide with a word.
UNIGRAM_SCORES = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY ALL),
totals AS (SELECT sum(n)::BIGINT AS train_tokens, count(*) AS types FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
    sum(log10((coalesce(n, 0) + 0.1) / (train_tokens + 0.1 * (types + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL"""

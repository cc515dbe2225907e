"""Equivalent DuckDB queries for the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best_first = 1 AS kept, text_sha256
FROM hashed
WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id NULLS LAST)
"""

_TERMS = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
))"""

BEST_DOCUMENTS_PER_ITEM = f"""
WITH numbered AS (SELECT row_number() OVER () AS row_no, doc_id, text FROM documents), counted AS MATERIALIZED (
    SELECT row_no, doc_id, term, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY row_no))::BIGINT AS n
    FROM (SELECT row_no, doc_id, {_TERMS} AS term FROM numbered)
    GROUP BY row_no, doc_id, term
), corpus AS (SELECT count(DISTINCT row_no) AS n_docs, sum(tf)::BIGINT AS n_terms FROM counted), weights AS (
    SELECT term, floor(1000 * ln((2 * max(n_docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counted, corpus GROUP BY term
), scores AS (
    SELECT item_id, doc_id,
        sum(w * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * n_docs // n_terms))))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERMS} AS term FROM benchmark)
    JOIN weights USING (term) JOIN counted USING (term), corpus GROUP BY item_id, row_no, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS LAST)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

WITH document_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM documents
),
item_terms AS (
    SELECT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM benchmark
),
postings AS (SELECT doc_id, term, count(*) AS tf FROM document_terms GROUP BY ALL),
corpus AS (SELECT count(DISTINCT doc_id) AS n_documents, count(*) AS n_terms FROM document_terms),
factors AS (
    SELECT doc_id, 75 + (25 * count(*) * n_documents) // n_terms AS factor
    FROM document_terms, corpus
    GROUP BY doc_id, n_documents, n_terms
),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus
    GROUP BY term, n_documents
),
scores AS (
    SELECT item_id, doc_id, sum(weight * ((1000000000 * tf) // (1000 * tf + 12 * factor)))::BIGINT AS score
    FROM item_terms JOIN postings USING (term) JOIN weights USING (term) JOIN factors USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20

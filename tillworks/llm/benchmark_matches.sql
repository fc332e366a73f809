WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)
    UNION ALL
    SELECT false, doc_id, text FROM documents WHERE doc_id IS NOT NULL
), terms AS MATERIALIZED (
    SELECT is_item, id, row_no, unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT *, row_number() OVER () AS row_no FROM texts)
), counts AS MATERIALIZED (
    SELECT is_item, id, row_no, term, count(*) AS tf FROM terms GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT row_no) AS n_docs, sum(tf) AS n_terms FROM counts WHERE NOT is_item
), postings AS (
    SELECT id AS doc_id, row_no, term, tf,
           floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1))) AS w,
           100 - 25 + 25 * sum(tf) OVER (PARTITION BY row_no) * n_docs // n_terms AS m
    FROM counts, corpus
    WHERE NOT is_item
), scores AS (
    SELECT item.id AS item_id, item.row_no AS item_no, doc_id,
           sum(item.tf * w::BIGINT * (1000000000 * p.tf // (1000 * p.tf + 12 * m)))::BIGINT AS score
    FROM counts item JOIN postings p USING (term)
    WHERE item.is_item
    GROUP BY item_id, item_no, doc_id, p.row_no
)
SELECT item_id, (row_number() OVER (PARTITION BY item_no ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20

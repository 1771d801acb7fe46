-- uses: document_words
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM (
        SELECT doc_id, unnest(lowered) AS word, generate_subscripts(lowered, 1) AS place
        FROM document_words
    )
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER ahead = 5
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM sized AS a
    JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT
    doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reached
GROUP BY doc_id

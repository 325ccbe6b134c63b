"""DuckDB reference queries to cross-check the corpus results expressible in SQL, over views named after the tables."""

NEAR_DUPLICATE_GROUPS = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM worded),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(
            ' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w
        ) AS shingle
        FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 4, 1)),
    sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    shared AS (
        SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT src, dst FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
        WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, dst FROM reached JOIN links ON src = other)
    SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

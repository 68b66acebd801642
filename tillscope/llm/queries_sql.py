"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
    SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
        count(*) OVER (PARTITION BY content) AS group_size,
        row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
    FROM (
        SELECT doc_id, length(coalesce(text, '')) AS code_points,
            regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
        FROM documents)
    WINDOW ranked AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS LAST)"""

NEAR_DUPLICATES = r"""
    WITH RECURSIVE
    worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    placed AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM worded),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, shingle FROM (
            SELECT *, string_agg(word, ' ') OVER (
                PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
            ) AS shingle
            FROM placed)
        WHERE place <= greatest(n_words - 4, 1)),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS MATERIALIZED (
        SELECT a, b FROM (
            SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
            FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
        JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
    SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles"""

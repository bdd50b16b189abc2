"""DuckDB SQL that states the results of corpus queries by comparing all pairs. The tests compare the two."""

SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 2], ' ') FOR i IN generate_series(1, greatest(len(words) - 2, 1))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_common >= 90 * (a.n_shingles + b.n_shingles - n_common)
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, n_shingles, min(member) AS component_id, (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

NEAREST_EMBEDDINGS_SQL = """
WITH distances AS (
    SELECT q.vec_id AS query_id, r.vec_id AS neighbour_id,
           len([1 FOR pair IN list_zip(q.embedding, r.embedding) IF (pair[1] > 0) <> (pair[2] > 0)])::INT AS distance
    FROM embeddings q JOIN embeddings r ON q.vec_id <> r.vec_id AND len(q.embedding) = len(r.embedding)
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id))::INT AS rank,
       neighbour_id, distance
FROM distances
QUALIFY rank <= 10
"""

"""DuckDB equivalents of the corpus queries, or parts of them, that can be expressed in SQL."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

HIGHEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_dot_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors asking JOIN vectors other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest(list_transform(range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')))
            AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), meetings AS (
    SELECT one.doc_id AS one, other.doc_id AS other, count(*) AS common
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM meetings JOIN sizes ours ON ours.doc_id = one JOIN sizes theirs ON theirs.doc_id = other
    WHERE 100 * common >= 75 * (ours.size + theirs.size - common)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, size
"""

LICENSE_NAME_POSITIONS = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), starts AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(list_transform(words, lambda word, i: CASE
        WHEN words[i:i + 1] = ['mit', 'license'] THEN 'mit'
        WHEN words[i:i + 1] = ['apache', 'license'] THEN 'apache'
        WHEN words[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl' END)) AS label
    FROM texts
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN (FROM starts WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id
"""

"""DuckDB reference SQL for the corpus queries, limited to the columns expressible in plain SQL."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS steps FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20
"""

LISTED_URL_RULES_SQL = """
WITH parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(domain, folder) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
)
SELECT page_id, host, path, max_by(domain || folder, length(domain || folder)) AS rule
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, folder)
GROUP BY ALL
"""

SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE {_WORDS_CTE}, sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 2], ' ')
        FOR i IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)]) AS shingles
    FROM words
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    WHERE a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(other) FROM reach WHERE reach.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""

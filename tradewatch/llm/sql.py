"""Reference DuckDB SQL for the exact corpus queries, used by the tests to get expected results.

It favours readability over speed and runs on views named after the input tables. It uses neither
hashing nor archives, and assumes that rows with the same document or vector id are identical.
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), digested AS (
    SELECT *, sha1(payload) AS hex, max(page_id) OVER (PARTITION BY payload) AS response
    FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
               1 + ((('0x' || substr(hex, n // 8 * 10 + 1, 10))::BIGINT >> (35 - n % 8 * 5)) & 31),
               1)
        FOR n IN range(32)
    ], '') AS payload_digest,
    CASE WHEN page_id < response THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN page_id < response THEN response END AS refers_to
FROM digested
"""

# Connected components of `nodes` (id) and bidirectional `links` (id, other), labelled by minimum id.
_COMPONENTS_CTE = """reached AS (
    SELECT id, id AS origin FROM nodes
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
), components AS (
    SELECT id, min(origin) AS component_id FROM reached GROUP BY id
)"""

NEAR_DUPLICATE_DOCUMENTS_SQL = rf"""
WITH RECURSIVE nodes AS (
    SELECT DISTINCT
        doc_id AS id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents WHERE doc_id IS NOT NULL
), placed AS (
    SELECT id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM nodes
), shingles AS (
    SELECT DISTINCT
        id,
        concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w)
            AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT id, count(shingle) AS n_shingles FROM nodes LEFT JOIN shingles USING (id) GROUP BY id
), shared AS (
    SELECT a.id, b.id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT shared.id, other
    FROM shared JOIN sizes a ON a.id = shared.id JOIN sizes b ON b.id = other
    WHERE 100 * n_shared >= 80 * (a.n_shingles + b.n_shingles - n_shared)
), {_COMPONENTS_CTE}
SELECT id AS doc_id, n_shingles, component_id, id = component_id AS kept
FROM sizes JOIN components USING (id)
"""

NEAR_DUPLICATE_EMBEDDINGS_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT DISTINCT vec_id AS id, embedding::DOUBLE[] AS vector
    FROM embeddings WHERE vec_id IS NOT NULL
), usable AS MATERIALIZED (
    FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
        AND len([x FOR x IN vector IF x != 0]) > 0
), links AS (
    SELECT a.id, b.id AS other
    FROM usable a JOIN usable b
        ON a.id != b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
), {_COMPONENTS_CTE}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links USING (id) GROUP BY id, component_id
"""

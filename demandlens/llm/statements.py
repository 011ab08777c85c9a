"""Independent reference implementations of selected queries in DuckDB SQL."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id::VARCHAR AS item_id, least(len(words), 10) AS width, unnest([
        array_to_string(words[start:start + 9], ' ')
        FOR start IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM worded WHERE kind = 'item' AND len(words) > 0
), stretches AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS start, unnest([
        array_to_string(words[n:n + width - 1], ' ')
        FOR n IN range(1, len(words) - width + 2)]) AS phrase
    FROM worded, (SELECT DISTINCT width FROM windows) WHERE kind = 'document'
), hits AS (
    SELECT id, item_id, unnest(range(start, start + width)) AS word
    FROM stretches JOIN windows USING (width, phrase)
), summed AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    summed.id IS NOT NULL AS contaminated
FROM worded LEFT JOIN summed USING (id) WHERE kind = 'document'
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        CASE WHEN strlen(html) >= 1000
            THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, url
FROM payloads
"""

JACCARD_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        array_to_string(words[start:start + 4], ' ')
        FOR start IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0]) AS shingles
    FROM worded
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS neighbour FROM held one JOIN held other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION SELECT neighbour, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, len(shingles) AS n_shingles, min(origin) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY ALL
"""

NEAREST_VECTORS = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS steps FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_inner_product(query.steps, other.steps)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20
"""

"""DuckDB equivalents of the corpus queries expressible in SQL. Each table is read from a view of the same name."""

from presslake.llm.decontamination import UPPER_CASE, WORD_PATTERN

_WORDS = f"regexp_extract_all(translate(coalesce(text, ''), '{UPPER_CASE}', '{UPPER_CASE.lower()}'), '{WORD_PATTERN}')"

BENCHMARK_CONTAMINATION = f"""WITH
items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item, words[first:first + 9] AS run
    FROM items, unnest(generate_series(1, greatest(len(words) - 9, 1))) starts(first) WHERE len(words) > 0),
texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
runs AS (
    SELECT doc_id, size, unnest(generate_series(1, len(words))) AS first,
        unnest(list_transform(words, lambda word, n: words[n:n + size - 1])) AS run
    FROM texts, (SELECT DISTINCT len(run) AS size FROM windows)),
hits AS (
    SELECT doc_id, item, unnest(range(first, first + size)) AS word
    FROM runs JOIN windows USING (run) WHERE len(run) = size)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""

NEAREST_VECTORS = """WITH
vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id, list_dot_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors found ON asked.vec_id <> found.vec_id WHERE asked.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5"""

ARCHIVED_PAGES = """WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY payload) AS original
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(
        range(1, 160, 5), lambda n: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[n:n + 4])::INT]), '')
        AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM payloads"""

"""DuckDB reference queries for the corpus plans expressible in SQL, written for clarity rather than performance."""

URL_VERDICTS = r"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), unwanted(word) AS (
    SELECT unnest(string_split('casino poker bets betting adult porn xxx escort pills viagra spam warez ads', ' '))
), located AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
), judged AS (
    SELECT *,
           (SELECT arg_max(rule_host || rule_path, length(rule_host || rule_path)) FROM rules
            WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)) AS rule,
           (SELECT word FROM unwanted WHERE list_contains(regexp_extract_all(lower(host || path), '[a-z0-9]+'), word)
            ORDER BY length(word) DESC, word DESC LIMIT 1) AS word
    FROM located
)
SELECT page_id, host, path, rule, coalesce(verdict, CASE WHEN word IS NULL THEN 'allow' ELSE 'block' END) AS verdict,
       coalesce('||' || rule, '^' || word || '^') AS pattern
FROM judged LEFT JOIN rules ON rule = rule_host || rule_path
"""

NEAREST_VECTORS = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS term, unnest(embedding)::DOUBLE AS x FROM embeddings
), terms AS (
    SELECT vec_id, term, TRY_CAST(floor(1024 * x) AS BIGINT) AS weight FROM components
    QUALIFY bool_and(coalesce(isfinite(x), false)) OVER (PARTITION BY vec_id)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, sum(q.weight * v.weight)::BIGINT AS score
    FROM terms q JOIN terms v ON q.term = v.term AND q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0 GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""

DOCUMENT_SHARDS = """
WITH sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents
), cut AS (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 16 // (2 * sum(size) OVER ()))::INTEGER AS shard
    FROM sized
)
SELECT doc_id, size, 'bytes' AS law, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot,
       NULL::INTEGER AS grown_shard
FROM cut
"""

LICENSE_NAME_PLACES = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER onward = 'public' AND lead(word, 2) OVER onward = 'license' THEN 'gpl'
    END AS label
    FROM (SELECT doc_id, generate_subscripts(words, 1) - 1 AS place, unnest(words) AS word FROM worded)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

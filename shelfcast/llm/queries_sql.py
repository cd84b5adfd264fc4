"""DuckDB reference SQL that defines the expected results of some of the corpus queries."""

WORDS_LEFT_AFTER_REPEATS = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS is_whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT doc_id, place, word,
           is_whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
), judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS is_removed
    FROM repeats
)
SELECT doc_id,
       count(word) AS n_words,
       count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

LONGEST_FITTING_URL_RULES = """
WITH rules(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules ON suffix('.' || urls.host, '.' || rules.host) AND prefix(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

CONTAINED_BENCHMARK_ITEMS = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(lower(text), '[^[:punct:][:space:]]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), shingles AS (
    SELECT DISTINCT doc_id, item_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM (SELECT doc_id, item_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5
), items AS (
    SELECT item_id, shingle, count(*) OVER (PARTITION BY item_id) AS size FROM shingles WHERE item_id IS NOT NULL
), matches AS (
    SELECT doc_id, items.item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle)
    GROUP BY doc_id, items.item_id, size
    HAVING containment >= 0.5
)
SELECT doc_id,
       count(item_id) > 0 AS contaminated,
       coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids,
       coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
"""

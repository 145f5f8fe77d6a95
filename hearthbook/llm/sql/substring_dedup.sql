WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM texts
),
windows AS (
    SELECT *, CASE WHEN place + 34 <= n THEN md5(string_agg(word, ' ') OVER following_words) END AS content
    FROM words
    WINDOW following_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (
    SELECT *, count(content) OVER (PARTITION BY content) > 1 AS repeats FROM windows
),
kept AS (
    SELECT doc_id, place, word
    FROM judged
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING)
)
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN kept USING (doc_id)
GROUP BY doc_id, n_words

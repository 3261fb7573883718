"""DuckDB reference implementations of the corpus queries that SQL can express, used as test oracles."""

_WORDS_SQL = r"""
    SELECT row_number() OVER () AS number, doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
"""

SUBSTRING_DEDUP_SQL = rf"""
WITH docs AS MATERIALIZED ({_WORDS_SQL}),
places AS (SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN md5(string_agg(word, ' ') OVER ahead) END AS passage
    FROM places WINDOW ahead AS (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
starts AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows),
judged AS (SELECT *, bool_or(repeated) OVER (PARTITION BY number ORDER BY place ROWS 34 PRECEDING) AS gone FROM starts),
kept AS (
    SELECT number, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM judged WHERE NOT gone GROUP BY number
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept.text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (number)
"""

QUALITY_RULES_SQL = rf"""
WITH docs AS MATERIALIZED ({_WORDS_SQL}),
windows AS (
    SELECT number, unnest([words[i:i + 4] FOR i IN range(1, len(words) - 3)]) AS five,
           unnest(range(1, len(words) - 3)) AS place
    FROM docs
),
repeats AS (
    SELECT number, count(DISTINCT place + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY number, five) > 1), range(5) AS steps(step)
    GROUP BY number
),
lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') AS normal
    FROM (SELECT number, source, md5(text) AS document, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE len(normal) > 0
),
hosts AS (SELECT source, count(DISTINCT text) AS host_size FROM docs GROUP BY source),
frequencies AS (SELECT source, normal, count(DISTINCT document) AS n_documents FROM lines GROUP BY source, normal),
per_document AS (
    SELECT number, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (n_documents > greatest(5, 0.01 * host_size)) AS n_removed_lines,
           sum(len(l.normal)) FILTER (n_documents > greatest(5, 0.01 * host_size)) AS n_removed_words
    FROM lines l
    JOIN frequencies f ON f.source IS NOT DISTINCT FROM l.source AND f.normal = l.normal
    JOIN hosts h ON h.source IS NOT DISTINCT FROM l.source
    GROUP BY number
),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(n_removed_lines, 0) AS n_removed_lines,
           CAST(coalesce(n_removed_words, 0) AS bigint) AS n_removed_words
    FROM docs LEFT JOIN repeats USING (number) LEFT JOIN per_document USING (number)
),
judged AS (
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           n_removed_lines > 0 AND n_words - n_removed_words < greatest(10, 0.2 * n_words) AS depleted
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND NOT depleted AS kept, n_removed_lines, n_removed_words, depleted
FROM judged
"""

"""DuckDB reference queries for independently validating the corpus queries that can be expressed in SQL."""

from barrelcast.llm.quality import INSULTS

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), originals AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM originals
"""

EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""

QUALITY_VERDICTS_SQL = rf"""
WITH parts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), phrases AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM placed
    WINDOW onward AS (PARTITION BY row_no ORDER BY place)
), repeats AS (
    SELECT row_no, place FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place) AS n
    FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS place FROM repeats)
    GROUP BY row_no
), ledger AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '[\pL\pM]')) AS n_letters,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
           len(list_filter(regexp_extract_all(lower(body), '\pL+'), lambda word: word IN {INSULTS})) AS n_insults,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           (n_words < 50)::BIGINT
               + 2 * (2 * n_repeat_words > n_words)::INT
               + 4 * (4 * n_symbols > n_words)::INT
               + 8 * (2 * n_dup_lines > len(lines))::INT
               + 16 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::INT
               + 32 * (5 * n_letters < 3 * word_chars)::INT
               + 64 * (5 * n_capitals > 3 * n_letters)::INT
               + 128 * (n_insults >= 2 AND 200 * n_insults >= n_words)::INT AS failure_bits
    FROM parts LEFT JOIN covered USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       failure_bits = 0 AS kept, failure_bits, 3 AS policy_version
FROM ledger
"""

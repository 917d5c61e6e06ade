WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER text_order || ' ' || lead(word, 2) OVER text_order AS phrase
    FROM placed
    WINDOW text_order AS (PARTITION BY row_no ORDER BY place)
), repeats AS (
    SELECT row_no, count(DISTINCT covered) AS covered_words
    FROM (
        SELECT row_no, unnest([place, place + 1, place + 2]) AS covered
        FROM (FROM phrases QUALIFY count(phrase) OVER (PARTITION BY row_no, phrase) > 1)
    )
    GROUP BY row_no
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered_words, 0) AS n_repeat_words,
           (n_words < 50)::bigint
           + 2 * (100 * n_repeat_words > 50 * n_words)::int
           + 4 * (100 * n_symbols > 10 * n_words)::int
           + 8 * (100 * len(regexp_extract_all(body, '\p{Lu}')) > 40 * word_chars)::int
           + 16 * (100 * len([word FOR word IN words IF NOT regexp_matches(word, '\p{L}')]) > 20 * n_words)::int
           + 32 * (100 * n_dup_lines > 30 * len(lines))::int
           + 64 * (word_chars NOT BETWEEN 3 * n_words AND 10 * n_words)::int
           + 128 * (100 * len(regexp_extract_all(body, '[0-9]')) > 20 * word_chars)::int
           + 256 * (200 * len(regexp_extract_all(body, '[.!?。！？]')) < n_words)::int
           + 512 * (n_words > 100000)::int AS failure_bits
    FROM split LEFT JOIN repeats USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failure_bits % 4 > 0 AS base_failed,
       failure_bits % 32 = 0 AND bit_count(failure_bits) <= 1 AS kept,
       failure_bits, 2 AS policy_version
FROM measured

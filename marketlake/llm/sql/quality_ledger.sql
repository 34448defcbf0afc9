-- uses: document_words
WITH lines AS (
    SELECT doc_id, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS size, count(*) AS times
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM document_words)
    GROUP BY ALL HAVING size > 0
), line_counts AS (
    SELECT doc_id, sum(times) AS n_lines, sum(times - 1) AS again, sum((times - 1) * size) AS size
    FROM lines GROUP BY doc_id
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest([words[first:first + 2] FOR first IN range(1, len(words) - 1)]) AS phrase
    FROM document_words
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) t(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(again, 0)::BIGINT AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           len(regexp_extract_all(text, '\p{L}')) AS n_letters,
           len(regexp_extract_all(text, '\p{Lu}')) AS n_capitals,
           len(regexp_extract_all(text, '\p{Nd}')) AS n_digits,
           coalesce(n_lines, 0)::BIGINT AS n_lines,
           coalesce(size, 0)::BIGINT AS n_dup_line_words
    FROM document_words LEFT JOIN line_counts USING (doc_id) LEFT JOIN repeats USING (doc_id)
), ledger AS (
    SELECT *, (n_words < 50)::BIGINT
        + 2 * (100 * n_repeat_words > 50 * n_words)::INT
        + 4 * (100 * n_symbols > 25 * n_words)::INT
        + 8 * (100 * n_capitals > 60 * n_letters)::INT
        + 16 * (100 * n_letters < 50 * word_chars)::INT
        + 32 * (100 * n_dup_lines > 30 * n_lines)::INT
        + 64 * (100 * n_dup_line_words > 20 * n_words)::INT
        + 128 * (word_chars NOT BETWEEN 3 * n_words AND 12 * n_words)::INT
        + 256 * (100 * n_digits > 20 * word_chars)::INT
        + 512 * (n_words < 3 * n_lines)::INT AS failed_rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failed_rules % 4 > 0 AS base_failed,
       failed_rules % 32 = 0 AND bit_count(failed_rules) <= 1 AS kept,
       failed_rules, 2 AS policy_version, n_letters, n_capitals, n_digits, n_lines, n_dup_line_words
FROM ledger

-- The well-formed CSV lines with four fields and a ticker.
WITH records AS (
    SELECT line_id, list_name, regexp_replace(csv_line, '\r$', '') || ',' AS record
    FROM index_list_lines
),
split AS (
    SELECT *, [
        nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(record, '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
    ] AS fields
    FROM records
    WHERE regexp_full_match(record, '(("(?:[^"]|"")*"|[^",][^,]*|),){4}')
        AND record <> 'ticker,company_name,sector,exchange,'
)
SELECT
    line_id,
    list_name,
    fields[1] AS ticker,
    fields[2] AS company_name,
    fields[3] AS sector,
    fields[4] AS exchange
FROM split
WHERE fields[1] IS NOT NULL

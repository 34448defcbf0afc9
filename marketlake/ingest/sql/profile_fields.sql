-- One row per profile fetch and top-level key, with its value as text or as a number.
WITH objects AS (
    SELECT DISTINCT fetch_id, ticker, fetched_at, TRY_CAST(body AS JSON) AS document
    FROM info_payloads
    WHERE json_type(document) = 'OBJECT'
),
fields AS (
    SELECT fetch_id, ticker, fetched_at, field.key, field.type, field.value ->> '$' AS content
    FROM objects, json_each(document) AS field
    QUALIFY 1 = row_number() OVER (PARTITION BY fetch_id, field.key ORDER BY field.id DESC)
)
SELECT
    *,
    if(type = 'VARCHAR', content, NULL) AS text,
    CASE WHEN regexp_full_match(content, '(?i)[+-]?inf(inity)?|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN TRY_CAST(content AS DOUBLE)
    END AS number
FROM fields

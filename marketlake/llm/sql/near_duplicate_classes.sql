-- uses: document_words
WITH RECURSIVE lowered AS (
    SELECT doc_id, [
        translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FOR word IN words
    ] AS words
    FROM document_words WHERE len(words) > 0
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[place:place + 2], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 2, 1))
    ]) AS shingle
    FROM lowered
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM sized x JOIN sized y USING (shingle)
    GROUP BY x.doc_id, y.doc_id, x.size, y.size
    HAVING 100 * count(*) >= 90 * (x.size + y.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
       min(other) AS component_id, count(*) AS component_size
FROM reached r
GROUP BY doc_id

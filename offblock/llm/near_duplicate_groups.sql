WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT doc_id, unnest(list_distinct(
        list_transform(range(1, greatest(len(words) - 1, 2)), lambda start: array_to_string(words[start:start + 2], ' '))
    )) AS shingle
    FROM words
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id, other.doc_id AS partner, count(*) AS common
    FROM shingles AS one JOIN shingles AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY ALL
), links AS (
    SELECT shared.doc_id, partner
    FROM shared JOIN sizes AS one ON one.doc_id = shared.doc_id JOIN sizes AS other ON other.doc_id = partner
    WHERE 100 * common >= 85 * (one.n_shingles + other.n_shingles - common)
), reachable (doc_id, target) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT links.doc_id, target FROM links JOIN reachable ON reachable.doc_id = partner
)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles

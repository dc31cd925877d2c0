-- uses: responses
WITH RECURSIVE members AS (
    SELECT response_id, unnest(range(len(elements))) AS position, polled_at, NULL::VARCHAR AS path,
        unnest(elements) AS member
    FROM responses
    UNION ALL
    SELECT response_id, position, polled_at, concat_ws('.', path, unnest(json_keys(member))),
        unnest(member -> '$.*')
    FROM members
    WHERE json_type(member) = 'OBJECT'
)
SELECT
    path,
    CASE
        WHEN json_type(member) = 'VARCHAR' THEN 'string'
        WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(member))
    END AS json_type,
    count(DISTINCT (response_id, position)) AS records,
    min(polled_at) AS first_seen,
    max(polled_at) AS last_seen
FROM members
WHERE path IS NOT NULL
GROUP BY ALL

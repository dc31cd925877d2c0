-- The columns of source_mix that don't depend on the schedule. Sources are capped step by step.
WITH RECURSIVE sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size, (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sizes
    GROUP BY source
), steps (level) AS (
    SELECT 0::DOUBLE
    UNION
    SELECT (
        SELECT sum(source_size * if(weight * level > 3 * source_size, -2, 1))
            / sum(if(weight * level > 3 * source_size, 0, weight))
        FROM sources
    )
    FROM steps
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM steps)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source

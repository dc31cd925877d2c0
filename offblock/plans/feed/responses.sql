-- Each response once, with the elements of its data array if it is good.
SELECT
    * EXCLUDE (body, page),
    coalesce(
        attempt <= 5 AND http_status < 400 AND json_type(page) = 'OBJECT'
            AND coalesce((page -> 'error')::VARCHAR, 'null') IN ('null', '""', '{}', '[]'),
        false
    ) AS good,
    CASE WHEN good AND json_type(page -> 'data') = 'ARRAY' THEN page -> '$.data[*]' ELSE [] END AS elements
FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS page FROM feed_pages)

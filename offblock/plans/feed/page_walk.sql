-- uses: responses
-- The pages that each poll asks for, one after the other. A null response_id is a page that it didn't get.
WITH RECURSIVE answered AS (
    SELECT poll_id, direction, page_offset, response_id, polled_at, len(elements) AS size
    FROM responses
    WHERE good
    QUALIFY row_number() OVER (PARTITION BY poll_id, direction, page_offset ORDER BY attempt, response_id) = 1
),
asked AS (
    SELECT DISTINCT poll_id, 0 AS direction, 0::BIGINT AS page_offset FROM responses
    UNION ALL
    SELECT poll_id, if(size >= 100, direction, 1), if(size >= 100, page_offset + 100, 0)
    FROM asked JOIN answered USING (poll_id, direction, page_offset)
    WHERE size >= 100 OR direction = 0
)
SELECT * FROM asked LEFT JOIN answered USING (poll_id, direction, page_offset)

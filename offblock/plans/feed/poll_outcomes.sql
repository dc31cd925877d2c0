-- uses: responses, page_walk
SELECT *
FROM (
    SELECT poll_id, min(polled_at) AS polled_at, count(*) AS responses,
        count(*) FILTER (NOT good) AS failed_responses
    FROM responses GROUP BY ALL
)
JOIN (
    SELECT
        poll_id,
        count(size) AS pages_read,
        coalesce(sum(size), 0)::BIGINT AS records_read,
        count(size) = count(*) AS succeeded,
        min(direction) FILTER (size IS NULL) AS failed_direction,
        min(page_offset) FILTER (size IS NULL) AS failed_offset
    FROM page_walk GROUP BY ALL
) USING (poll_id)

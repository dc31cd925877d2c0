-- uses: live_feed_read
SELECT
    poll_id,
    row_number() OVER (PARTITION BY poll_id ORDER BY direction, page_offset, position)::INT AS seq,
    * EXCLUDE (poll_id, direction, page_offset, position)
FROM live_feed_read

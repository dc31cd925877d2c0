-- uses: page_walk, unwrap_pages
SELECT
    poll_id, polled_at, direction, page_offset, position, flight_iata, airline_name, dep_iata, arr_iata,
    scheduled_departure, actual_departure, scheduled_arrival, actual_arrival, flight_status
FROM page_walk JOIN unwrap_pages USING (response_id, poll_id, direction, page_offset)
WHERE poll_id NOT IN (SELECT poll_id FROM page_walk WHERE size IS NULL)
QUALIFY row_number() OVER (
    PARTITION BY poll_id, coalesce(flight_iata, ''), coalesce(scheduled_departure, ''), coalesce(arr_iata, ''),
        coalesce(flight_status, '')
    ORDER BY direction, page_offset, position
) = 1

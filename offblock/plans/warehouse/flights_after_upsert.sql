-- uses: normalize_flights
-- The flight table, apart from its ids, after the last sightings have been merged in.
SELECT * EXCLUDE (record_id)
FROM (
    SELECT * EXCLUDE (id) FROM flights
    UNION ALL BY NAME
    SELECT * EXCLUDE (poll_id, polled_at), polled_at AS ingestion_time FROM normalize_flights
)
QUALIFY row_number() OVER (
    PARTITION BY flight_iata, scheduled_departure ORDER BY ingestion_time DESC, record_id DESC NULLS FIRST
) = 1

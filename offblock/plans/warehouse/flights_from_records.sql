-- uses: normalize_flights
-- The rows, apart from their ids, that loading the raw records appends.
SELECT * EXCLUDE (record_id, poll_id, polled_at), polled_at AS ingestion_time
FROM normalize_flights ANTI JOIN flights USING (flight_iata, scheduled_departure)
QUALIFY row_number() OVER (PARTITION BY flight_iata, scheduled_departure ORDER BY polled_at, record_id) = 1

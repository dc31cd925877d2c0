-- uses: field_values
SELECT
    *,
    CASE
        WHEN dep_iata IS DISTINCT FROM 'BLR' AND arr_iata IS DISTINCT FROM 'BLR' THEN 'off_hub'
        WHEN flight_iata IS NULL THEN 'no_flight_code'
        WHEN scheduled_departure IS NULL THEN 'bad_scheduled_departure'
    END AS reason
FROM (SELECT DISTINCT record_id, poll_id, polled_at FROM feed_records)
JOIN (
    SELECT
        record_id,
        max(text) FILTER (field = 'flight.iata') AS flight_iata,
        max(text) FILTER (field = 'airline.name') AS airline_name,
        max(text) FILTER (field = 'departure.iata') AS dep_iata,
        max(text) FILTER (field = 'arrival.iata') AS arr_iata,
        max(instant) FILTER (field = 'departure.scheduled') AS scheduled_departure,
        max(instant) FILTER (field = 'departure.actual') AS actual_departure,
        max(instant) FILTER (field = 'arrival.scheduled') AS scheduled_arrival,
        max(instant) FILTER (field = 'arrival.actual') AS actual_arrival,
        max(text) FILTER (field = 'flight_status') AS flight_status
    FROM field_values GROUP BY ALL
) USING (record_id)

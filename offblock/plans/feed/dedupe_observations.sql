SELECT *, count(*) OVER observation AS copies
FROM (
    SELECT DISTINCT
        record_id, poll_id, direction, flight.iata AS flight_iata, departure.scheduled AS scheduled_departure,
        arrival.iata AS arr_iata, flight_status
    FROM feed_records
)
WINDOW observation AS (
    PARTITION BY poll_id, coalesce(flight_iata, ''), coalesce(scheduled_departure, ''), coalesce(arr_iata, ''),
        coalesce(flight_status, '')
)
QUALIFY row_number() OVER (observation ORDER BY direction, record_id) = 1

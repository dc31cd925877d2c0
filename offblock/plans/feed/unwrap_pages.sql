-- uses: responses
SELECT
    response_id, position, poll_id, direction, page_offset,
    element ->> '$.flight.iata' AS flight_iata,
    element ->> '$.airline.name' AS airline_name,
    element ->> '$.departure.iata' AS dep_iata,
    element ->> '$.arrival.iata' AS arr_iata,
    element ->> '$.departure.scheduled' AS scheduled_departure,
    element ->> '$.departure.actual' AS actual_departure,
    element ->> '$.arrival.scheduled' AS scheduled_arrival,
    element ->> '$.arrival.actual' AS actual_arrival,
    element ->> '$.flight_status' AS flight_status
FROM (
    SELECT * EXCLUDE (elements), unnest(elements) AS element, unnest(range(len(elements)))::INT AS position
    FROM responses
)

-- uses: selected_flights
WITH requests AS (
    SELECT
        request_id,
        window_type,
        coalesce(nullif(airline_choice, ''), 'All Airlines') AS airline_choice,
        '%' || regexp_replace(coalesce(search_text, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') || '%' AS pattern
    FROM search_requests
)
SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY greatest(dep_event_ts, arr_event_ts) DESC, flight_iata, scheduled_departure
    )::INT AS position,
    flight_iata, airline_name, route, flight_status,
    round(departure_delay_min::DECIMAL(28, 10), 1)::DOUBLE AS departure_delay_min,
    round(arrival_delay_min::DECIMAL(28, 10), 1)::DOUBLE AS arrival_delay_min,
    scheduled_departure, actual_departure, scheduled_arrival, actual_arrival
FROM requests JOIN selected_flights USING (window_type, airline_choice)
WHERE list_bool_or([text ILIKE pattern ESCAPE '\' FOR text IN [flight_iata, airline_name, airline_iata, route]])
QUALIFY position <= 20

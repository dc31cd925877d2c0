-- uses: derived_flights
SELECT
    id, airline_iata, route, flight_status,
    unnest(['dep', 'arr']) AS leg,
    unnest([dep_iata, arr_iata]) AS airport,
    unnest([scheduled_departure, scheduled_arrival]) AS scheduled_at,
    unnest([dep_event_ts, arr_event_ts]) AS event_at,
    unnest([departure_delay_min, arrival_delay_min]) AS delay_min,
    unnest([dep_points, arr_points]) AS points
FROM derived_flights
WHERE at_hub

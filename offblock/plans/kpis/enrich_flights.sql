-- uses: derived_flights
SELECT
    id, flight_iata, airline_iata, airline_name, dep_iata, arr_iata, route,
    hour(scheduled_departure)::INT AS dep_hour,
    scheduled_departure, actual_departure, scheduled_arrival, actual_arrival, flight_status,
    coalesce(
        (MAP {'landed': 'ARRIVED', 'active': 'DEPARTED', 'diverted': 'DEPARTED'})[flight_status],
        upper(flight_status),
        'UNKNOWN'
    ) AS ops_status_normalized,
    departure_delay_min, arrival_delay_min, dep_event_ts, arr_event_ts, ingestion_time
FROM derived_flights
WHERE at_hub

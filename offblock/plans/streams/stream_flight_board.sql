-- uses: normalize_flights
SELECT
    flight_iata,
    scheduled_departure,
    any_value(flight_status ORDER BY polled_at DESC, record_id DESC) AS flight_status,
    any_value(dep_iata ORDER BY polled_at DESC, record_id DESC) AS dep_iata,
    any_value(arr_iata ORDER BY polled_at DESC, record_id DESC) AS arr_iata,
    any_value(actual_departure ORDER BY polled_at DESC, record_id DESC) AS actual_departure,
    any_value(scheduled_arrival ORDER BY polled_at DESC, record_id DESC) AS scheduled_arrival,
    any_value(actual_arrival ORDER BY polled_at DESC, record_id DESC) AS actual_arrival,
    min(polled_at) AS first_seen,
    max(polled_at) AS last_seen
FROM normalize_flights
GROUP BY ALL

-- uses: normalize_flights
SELECT DISTINCT
    flight_iata, scheduled_departure, takeoff.actual_departure, landing.actual_arrival,
    date_diff('microsecond', takeoff.actual_departure, landing.actual_arrival) / 6e7 AS flown_min
FROM normalize_flights AS takeoff JOIN normalize_flights AS landing USING (flight_iata, scheduled_departure)
WHERE takeoff.flight_status = 'active' AND landing.flight_status = 'landed' AND flown_min > 0 AND flown_min <= 1440

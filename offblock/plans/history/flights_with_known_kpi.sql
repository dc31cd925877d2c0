-- uses: derived_flights, kpi_readings
SELECT
    flight.id, flight_iata, flight.airline_iata, scheduled_departure,
    metric_value AS known_ota_pct, calculated_at AS known_at, arrival_delay_min
FROM (FROM derived_flights WHERE at_hub) AS flight
ASOF LEFT JOIN (FROM kpi_readings WHERE metric_name = 'on_time_arrival_pct' AND window_type = '30d') AS kpi
    ON flight.airline_iata = kpi.airline_iata AND scheduled_departure >= calculated_at

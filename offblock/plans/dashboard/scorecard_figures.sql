-- uses: selected_flights
SELECT
    window_type,
    airline_iata,
    max(airline_name) AS airline_name,
    count(*) AS flights,
    avg(arr_points) AS ota,
    avg(dep_points) AS otd,
    avg(arrival_delay_min) AS delay,
    round(ota::DECIMAL(28, 10), 2)::DOUBLE AS ota_pct,
    round(otd::DECIMAL(28, 10), 2)::DOUBLE AS otd_pct,
    round(delay::DECIMAL(28, 10), 2)::DOUBLE AS avg_delay_min,
    max(arrival_delay_min) AS own_worst
FROM selected_flights
WHERE airline_choice = airline_iata
GROUP BY window_type, airline_iata

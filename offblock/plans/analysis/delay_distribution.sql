-- uses: flight_legs, trailing_windows
SELECT
    window_type, airline_iata, leg,
    count(*) AS flights,
    min(delay_min) AS min_delay_min,
    quantile_cont(delay_min, 0.5) AS p50,
    quantile_cont(delay_min, 0.9) AS p90,
    quantile_cont(delay_min, 0.99) AS p99,
    max(delay_min) AS max_delay_min
FROM flight_legs JOIN trailing_windows ON event_at >= window_start
WHERE delay_min IS NOT NULL
GROUP BY ALL

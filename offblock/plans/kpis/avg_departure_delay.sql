-- uses: derived_flights, trailing_windows
SELECT
    airline_iata,
    'avg_departure_delay_min' AS metric_name,
    round(avg(departure_delay_min)::DECIMAL(28, 10), 2)::DOUBLE AS metric_value,
    window_type,
    calculated_at
FROM derived_flights JOIN trailing_windows ON actual_departure >= window_start
WHERE at_hub
GROUP BY ALL

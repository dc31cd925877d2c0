-- uses: derived_flights, trailing_windows
SELECT
    airline_iata,
    'avg_arrival_delay_min' AS metric_name,
    round(avg(arrival_delay_min)::DECIMAL(28, 10), 2)::DOUBLE AS metric_value,
    window_type,
    calculated_at
FROM derived_flights JOIN trailing_windows ON actual_arrival >= window_start
WHERE at_hub AND scheduled_arrival IS NOT NULL
GROUP BY ALL

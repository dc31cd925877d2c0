-- uses: derived_flights, trailing_windows
SELECT
    airline_iata,
    'on_time_arrival_pct' || suffix AS metric_name,
    round(avg(arr_points)::DECIMAL(28, 10), 2)::DOUBLE AS metric_value,
    window_type,
    calculated_at
FROM (
    SELECT *, unnest(['', '|route:' || route]) AS suffix
    FROM derived_flights JOIN trailing_windows ON actual_arrival >= window_start
    WHERE at_hub AND arrived
)
GROUP BY ALL

-- uses: derived_flights, trailing_windows
SELECT
    airline_iata,
    'on_time_departure_pct' || suffix AS metric_name,
    round(avg(dep_points)::DECIMAL(28, 10), 2)::DOUBLE AS metric_value,
    window_type,
    calculated_at
FROM (
    SELECT *, unnest(['', '|route:' || route, '|hour:' || hour(scheduled_departure)]) AS suffix
    FROM derived_flights JOIN trailing_windows ON actual_departure >= window_start
    WHERE at_hub AND departed
)
GROUP BY ALL

-- uses: airline_ranking, trailing_windows
SELECT *
FROM (
    SELECT
        airline_iata,
        unnest([
            'airline_composite_score', 'airline_rank', 'on_time_arrival_pct', 'on_time_departure_pct',
            'avg_arrival_delay_min'
        ]) AS metric_name,
        unnest([score, airline_rank, ota_pct, otd_pct, avg_delay_min]) AS metric_value,
        window_type,
        calculated_at
    FROM airline_ranking JOIN trailing_windows USING (window_type)
)
WHERE metric_value IS NOT NULL OR metric_name LIKE '%pct'

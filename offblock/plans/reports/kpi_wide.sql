-- uses: publish_kpi_views
SELECT
    window_type,
    airline_iata,
    max(metric_value) FILTER (metric_name = 'airline_composite_score') AS airline_composite_score,
    max(metric_value) FILTER (metric_name = 'on_time_arrival_pct') AS on_time_arrival_pct,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct') AS on_time_departure_pct,
    max(metric_value) FILTER (metric_name = 'avg_arrival_delay_min') AS avg_arrival_delay_min,
    max(metric_value) FILTER (metric_name = 'avg_departure_delay_min') AS avg_departure_delay_min,
    max(metric_value) FILTER (metric_name = 'airline_rank')::INT AS airline_rank,
    flight_count,
    airline_iata || ' (' || flight_count || ' flts)' AS airline_label
FROM publish_kpi_views
GROUP BY ALL

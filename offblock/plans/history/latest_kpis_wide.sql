-- uses: latest_snapshot
PIVOT (FROM latest_snapshot WHERE NOT contains(metric_name, '|'))
ON metric_name IN (
    'on_time_arrival_pct', 'on_time_departure_pct', 'avg_arrival_delay_min', 'avg_departure_delay_min',
    'airline_composite_score', 'airline_rank'
)
USING max(metric_value)
GROUP BY window_type, airline_iata

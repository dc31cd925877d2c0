-- uses: otd_report, ota_report, avg_departure_delay, avg_arrival_delay, ranking_report
FROM otd_report
UNION ALL FROM ota_report WHERE metric_name = 'on_time_arrival_pct'
UNION ALL FROM avg_departure_delay
UNION ALL FROM avg_arrival_delay
UNION ALL FROM ranking_report WHERE metric_name IN ('airline_composite_score', 'airline_rank')

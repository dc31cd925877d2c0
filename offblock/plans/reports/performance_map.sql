-- uses: leaderboards
SELECT
    rank, airline_iata, flight_count, airline_composite_score, on_time_arrival_pct, avg_arrival_delay_min,
    median(on_time_arrival_pct) OVER () AS median_ota,
    row_number() OVER (ORDER BY rank) <= 12 AS labelled,
    row_number() OVER (ORDER BY rank) <= 25 AS in_summary
FROM leaderboards
WHERE window_type = '30d' AND on_time_arrival_pct IS NOT NULL AND avg_arrival_delay_min IS NOT NULL

-- uses: leaderboards
SELECT
    rank, airline_iata, airline_label,
    unnest(['On-time arrival', 'On-time departure', 'Arrival delay', 'Departure delay']) AS metric,
    unnest(['pct', 'pct', 'minutes', 'minutes']) AS unit,
    unnest([on_time_arrival_pct, on_time_departure_pct, avg_arrival_delay_min, avg_departure_delay_min])
        AS metric_value
FROM leaderboards
WHERE window_type = '30d' AND rank <= 15

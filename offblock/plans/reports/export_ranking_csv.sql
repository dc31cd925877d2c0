-- uses: leaderboards
SELECT
    rank, airline_iata, flight_count, airline_composite_score, on_time_arrival_pct, on_time_departure_pct,
    avg_arrival_delay_min, avg_departure_delay_min
FROM leaderboards
WHERE window_type = '30d'

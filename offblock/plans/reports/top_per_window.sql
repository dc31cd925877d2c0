-- uses: leaderboards
SELECT
    window_type, window_order, rank, airline_iata, flight_count, airline_composite_score, on_time_arrival_pct,
    on_time_departure_pct, avg_arrival_delay_min, avg_departure_delay_min
FROM leaderboards
WHERE rank <= 15

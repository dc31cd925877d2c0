-- uses: leaderboards
SELECT airline_iata, rank_30d, window_type, window_order, airline_composite_score
FROM leaderboards
JOIN (SELECT airline_iata, rank AS rank_30d FROM leaderboards WHERE window_type = '30d' AND rank <= 15)
    USING (airline_iata)

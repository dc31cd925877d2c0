-- uses: airline_ranking, airline_scorecard
SELECT
    window_type, airline_iata,
    flight_count AS warehouse_flights, airline_ranking.score AS warehouse_score, airline_rank AS warehouse_rank,
    flights AS dashboard_flights, airline_scorecard.score AS dashboard_score, position AS dashboard_position,
    round(dashboard_score - warehouse_score, 2) AS score_gap,
    CASE WHEN score_gap = 0 THEN 'same' WHEN score_gap <> 0 THEN 'differs'
        WHEN position IS NULL THEN 'warehouse_only' ELSE 'dashboard_only' END AS verdict
FROM airline_ranking FULL JOIN airline_scorecard USING (window_type, airline_iata)

-- uses: leaderboards
WITH top_airlines AS (
    SELECT
        rank, airline_iata, airline_composite_score AS z_score, on_time_arrival_pct AS z_ota,
        on_time_departure_pct AS z_otd, -avg_arrival_delay_min AS z_arrival_delay,
        -avg_departure_delay_min AS z_departure_delay, on_time_arrival_pct AS ota
    FROM leaderboards
    WHERE window_type = '30d' AND rank <= 15
)
SELECT
    rank,
    airline_iata,
    CASE WHEN count(DISTINCT COLUMNS('^z_.*')) OVER () = 1 THEN 0
        ELSE (COLUMNS('^z_.*') - avg(COLUMNS('^z_.*')) OVER ()) / stddev_pop(COLUMNS('^z_.*')) OVER () END AS "\0",
    CASE WHEN count(DISTINCT ota) OVER () = 1 THEN 0
        ELSE (coalesce(ota, 0) - min(ota) OVER ()) / (max(ota) OVER () - min(ota) OVER ()) END AS ota_scaled
FROM top_airlines

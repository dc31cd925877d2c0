-- uses: derived_flights
WITH in_bad_hours AS (
    SELECT *, date_trunc('hour', scheduled_departure) AS hour_start
    FROM derived_flights
    WHERE departed AND dep_iata IS NOT NULL
    WINDOW same_hour AS (PARTITION BY dep_iata, date_trunc('hour', scheduled_departure))
    QUALIFY count(*) OVER same_hour >= 3 AND avg(dep_points) OVER same_hour < 70
)
SELECT
    dep_iata,
    min(hour_start) AS episode_start,
    max(hour_start) + INTERVAL 1 HOUR AS episode_end,
    count(DISTINCT hour_start) AS hours,
    count(*) AS flights,
    round(avg(dep_points)::DECIMAL(28, 10), 2)::DOUBLE AS otd_pct,
    round(avg(departure_delay_min)::DECIMAL(28, 10), 2)::DOUBLE AS avg_delay_min
FROM (
    SELECT *, hour_start - to_hours(dense_rank() OVER (PARTITION BY dep_iata ORDER BY hour_start)) AS episode
    FROM in_bad_hours
)
GROUP BY dep_iata, episode

-- uses: hub_movements
SELECT
    date_trunc('hour', scheduled_at) AS hour_start,
    leg,
    count(*) AS flights,
    count(*) FILTER (delay_min > 15) AS late_flights,
    round(avg(delay_min)::DECIMAL(28, 10), 2)::DOUBLE AS avg_delay_min
FROM hub_movements
WHERE delay_min IS NOT NULL
GROUP BY ALL

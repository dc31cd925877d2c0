-- uses: flight_legs
SELECT
    event_at::DATE AS day, airline_iata, route, leg,
    count(*) AS flights,
    count(points) AS eligible,
    count(*) FILTER (points = 100) AS on_time,
    count(delay_min) AS delay_count,
    sum(delay_min) AS delay_sum_min,
    max(delay_min) AS max_delay_min
FROM flight_legs
WHERE event_at IS NOT NULL
GROUP BY ALL

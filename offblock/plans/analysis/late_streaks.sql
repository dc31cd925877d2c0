-- uses: derived_flights
SELECT
    flight_iata,
    min(scheduled_departure) AS first_departure,
    max(scheduled_departure) AS last_departure,
    count(*) AS flights,
    round(avg(arrival_delay_min)::DECIMAL(28, 10), 2)::DOUBLE AS avg_delay_min,
    bool_or(is_last) AS ongoing
FROM (
    SELECT *, sum(arr_points) OVER code AS streak, lead(id) OVER code IS NULL AS is_last
    FROM derived_flights
    WHERE at_hub AND arrived AND scheduled_arrival IS NOT NULL
    WINDOW code AS (PARTITION BY flight_iata ORDER BY scheduled_departure)
)
WHERE arr_points = 0
GROUP BY flight_iata, streak
HAVING count(*) >= 3

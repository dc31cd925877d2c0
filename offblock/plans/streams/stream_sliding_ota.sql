-- uses: derived_flights
SELECT
    window_start,
    window_start + INTERVAL 24 HOUR AS window_end,
    airline_iata,
    count(*) AS arrived,
    count(*) FILTER (arr_points = 100) AS on_time,
    round(avg(arr_points)::DECIMAL(28, 10), 2)::DOUBLE AS ota_pct
FROM (
    SELECT airline_iata, arr_points, date_trunc('hour', actual_arrival) - to_hours(unnest(range(24))) AS window_start
    FROM derived_flights
    WHERE at_hub AND arrived
)
GROUP BY ALL

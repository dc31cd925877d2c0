-- uses: derived_flights, trailing_windows
WITH past_windows AS (
    SELECT window_type, calculated_at - to_days(days_ago) AS calculated_at,
        window_start - to_days(days_ago) AS window_start
    FROM (SELECT *, unnest(range(31))::INT AS days_ago FROM trailing_windows)
),
airlines AS (
    SELECT
        calculated_at, window_type, airline_iata,
        bool_or(dep_event_ts >= window_start) AS has_departure,
        count(*) FILTER (arr_event_ts >= window_start) AS flight_count,
        avg(arr_points) FILTER (arr_event_ts >= window_start) AS ota,
        avg(dep_points) FILTER (dep_event_ts >= window_start) AS otd,
        avg(arrival_delay_min) FILTER (arr_event_ts >= window_start) AS delay,
        max(max(arrival_delay_min) FILTER (arr_event_ts >= window_start))
            OVER (PARTITION BY calculated_at, window_type) AS worst
    FROM derived_flights JOIN past_windows ON ingestion_time <= calculated_at
    WHERE at_hub
    GROUP BY calculated_at, window_type, airline_iata
)
SELECT
    calculated_at, window_type, airline_iata, flight_count,
    round(points::DECIMAL(28, 10), 2)::DOUBLE AS score,
    rank() OVER (PARTITION BY calculated_at, window_type ORDER BY score DESC)::INT AS airline_rank
FROM (
    SELECT *, 0.4 * ifnull(ota, 0) + 0.3 * ifnull(otd, 0) + 30 * (1 - ifnull(delay, 0) / greatest(worst, 1)) AS points
    FROM airlines
)
WHERE has_departure AND flight_count >= 5 AND worst IS NOT NULL

-- uses: derived_flights, trailing_windows
WITH airlines AS (
    SELECT
        hub, window_type, airline_iata,
        bool_or(dep_event_ts >= window_start) AS has_departure,
        count(*) FILTER (arr_event_ts >= window_start) AS flight_count,
        avg(arr_points) FILTER (arr_event_ts >= window_start) AS ota,
        avg(dep_points) FILTER (dep_event_ts >= window_start) AS otd,
        avg(arrival_delay_min) FILTER (arr_event_ts >= window_start) AS delay,
        max(max(arrival_delay_min) FILTER (arr_event_ts >= window_start))
            OVER (PARTITION BY hub, window_type) AS worst
    FROM (SELECT *, unnest(list_distinct([dep_iata, arr_iata])) AS hub FROM derived_flights)
    JOIN trailing_windows ON greatest(dep_event_ts, arr_event_ts) >= window_start
    GROUP BY hub, window_type, airline_iata
)
SELECT
    hub, window_type, airline_iata, flight_count,
    round(ota::DECIMAL(28, 10), 2)::DOUBLE AS ota_pct,
    round(otd::DECIMAL(28, 10), 2)::DOUBLE AS otd_pct,
    round(delay::DECIMAL(28, 10), 2)::DOUBLE AS avg_delay_min,
    round(points::DECIMAL(28, 10), 2)::DOUBLE AS score,
    rank() OVER (PARTITION BY hub, window_type ORDER BY score DESC)::INT AS airline_rank
FROM (
    SELECT *, 0.4 * ifnull(ota, 0) + 0.3 * ifnull(otd, 0) + 30 * (1 - ifnull(delay, 0) / greatest(worst, 1)) AS points
    FROM airlines
)
WHERE has_departure AND flight_count >= 5 AND worst IS NOT NULL

-- uses: normalize_flights
WITH seen AS (
    SELECT
        flight_iata,
        list(flight_status ORDER BY polled_at, record_id) AS statuses,
        list(
            CASE WHEN actual_arrival IS NOT NULL AND (flight_status = 'landed' OR lower(flight_status) = 'arrived')
                THEN if(actual_arrival <= scheduled_arrival + INTERVAL 15 MINUTE, 100, 0) END
            ORDER BY polled_at, record_id
        ) AS points
    FROM normalize_flights
    GROUP BY flight_iata, scheduled_departure
)
SELECT
    left(flight_iata, if(regexp_matches(flight_iata, '^[A-Z]{3}'), 3, 2)) AS airline_iata,
    count(*) AS flights,
    count(*) FILTER (statuses[1] IS DISTINCT FROM statuses[-1]) AS stale_flights,
    count(points[1]) AS first_arrived,
    round(avg(points[1])::DECIMAL(28, 10), 2)::DOUBLE AS first_ota_pct,
    count(points[-1]) AS last_arrived,
    round(avg(points[-1])::DECIMAL(28, 10), 2)::DOUBLE AS last_ota_pct
FROM seen
GROUP BY ALL

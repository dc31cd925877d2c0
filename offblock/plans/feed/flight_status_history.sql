-- uses: normalize_flights
WITH marked AS (
    SELECT *, row_number() OVER flight = 1 OR flight_status IS DISTINCT FROM lag(flight_status) OVER flight AS opens
    FROM normalize_flights
    WINDOW flight AS (PARTITION BY flight_iata, scheduled_departure ORDER BY polled_at, record_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY flight_iata, scheduled_departure ORDER BY polled_at, record_id
    ) AS version
    FROM marked
)
SELECT
    flight_iata, scheduled_departure, version, flight_status,
    min(polled_at) AS valid_from,
    lead(min(polled_at)) OVER (PARTITION BY flight_iata, scheduled_departure ORDER BY version) AS valid_to,
    count(*) AS sightings
FROM numbered
GROUP BY flight_iata, scheduled_departure, version, flight_status

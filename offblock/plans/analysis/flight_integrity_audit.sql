SELECT id, issue, flight_iata, scheduled_departure
FROM (
    SELECT
        id, flight_iata, scheduled_departure,
        dep_iata IS NULL OR arr_iata IS NULL AS missing_airport,
        coalesce(flight_status, '') NOT IN ('scheduled', 'active', 'landed', 'cancelled', 'diverted', 'incident')
            AS odd_status,
        flight_status = 'landed' AND actual_arrival IS NULL AS landed_without_arrival,
        actual_arrival IS NOT NULL AND scheduled_arrival IS NULL AS arrival_without_schedule,
        actual_arrival < actual_departure AS arrival_before_departure,
        flight_status IN ('scheduled', 'active') AND scheduled_departure < '2024-01-30 06:00:00' AS never_finished
    FROM flights
    WHERE 'BLR' IN (dep_iata, arr_iata)
)
UNPIVOT (applies FOR issue IN (COLUMNS(* EXCLUDE (id, flight_iata, scheduled_departure))))
WHERE applies

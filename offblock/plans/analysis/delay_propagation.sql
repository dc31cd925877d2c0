WITH aircraft AS (
    SELECT flight_iata, scheduled_departure, upper(trim(registration, ' ')) AS registration
    FROM aircraft_assignments
    QUALIFY row_number() OVER (
        PARTITION BY flight_iata, scheduled_departure ORDER BY assigned_at DESC, assignment_id DESC
    ) = 1
),
legs AS (
    SELECT *, dense_rank() OVER (PARTITION BY registration ORDER BY scheduled_departure) AS leg
    FROM flights JOIN aircraft USING (flight_iata, scheduled_departure)
    WHERE registration <> '' AND flight_status IS DISTINCT FROM 'cancelled'
    QUALIFY row_number() OVER (PARTITION BY registration, scheduled_departure ORDER BY ingestion_time DESC, id DESC) = 1
)
SELECT
    inbound.registration,
    inbound.id AS inbound_id,
    outbound.id AS outbound_id,
    date_diff('microsecond', inbound.scheduled_arrival, inbound.actual_arrival) / 6e7 AS arrival_delay_min,
    date_diff('microsecond', outbound.scheduled_departure, outbound.actual_departure) / 6e7 AS departure_delay_min,
    date_diff('microsecond', inbound.scheduled_arrival, outbound.scheduled_departure) / 6e7 AS planned_ground_min,
    CASE WHEN arrival_delay_min + departure_delay_min + planned_ground_min IS NOT NULL THEN
        greatest(least(departure_delay_min, arrival_delay_min - greatest(planned_ground_min - 30, 0)), 0)
    END AS passed_on_min
FROM legs AS inbound
JOIN legs AS outbound ON outbound.registration = inbound.registration AND outbound.leg = inbound.leg + 1
WHERE inbound.arr_iata = 'BLR' AND outbound.dep_iata = 'BLR'

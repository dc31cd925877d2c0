SELECT
    earlier.id, flight_iata, earlier.scheduled_departure,
    later.id AS new_id,
    later.scheduled_departure AS new_scheduled_departure,
    date_diff('microsecond', earlier.scheduled_departure, later.scheduled_departure) / 6e7 AS shift_min
FROM flights AS earlier JOIN flights AS later USING (flight_iata, dep_iata, arr_iata)
WHERE 'BLR' IN (dep_iata, arr_iata) AND earlier.actual_departure IS NULL
    AND later.ingestion_time > earlier.ingestion_time AND abs(shift_min) <= 360
QUALIFY row_number() OVER (PARTITION BY earlier.id ORDER BY abs(shift_min), shift_min) = 1

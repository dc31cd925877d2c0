-- All flights, hub or not, with their derived columns.
SELECT
    *,
    left(flight_iata, CASE WHEN regexp_matches(flight_iata, '^[A-Z]{3}') THEN 3 ELSE 2 END) AS airline_iata,
    dep_iata || '-' || arr_iata AS route,
    coalesce(dep_iata = 'BLR' OR arr_iata = 'BLR', false) AS at_hub,
    date_diff('microsecond', scheduled_departure, actual_departure) / 6e7 AS departure_delay_min,
    date_diff('microsecond', scheduled_arrival, actual_arrival) / 6e7 AS arrival_delay_min,
    coalesce(actual_departure, scheduled_departure) AS dep_event_ts,
    coalesce(actual_arrival, scheduled_arrival) AS arr_event_ts,
    actual_departure IS NOT NULL AND (
        flight_status IN ('landed', 'active', 'diverted') OR lower(flight_status) IN ('departed', 'arrived')
    ) AS departed,
    actual_arrival IS NOT NULL AND (flight_status = 'landed' OR lower(flight_status) = 'arrived') AS arrived,
    -- 100 if on time, 0 if late, null if the leg doesn't count: the mean is the on-time percentage.
    CASE WHEN departed THEN if(departure_delay_min <= 15, 100, 0) END AS dep_points,
    CASE WHEN arrived THEN if(arrival_delay_min <= 15, 100, 0) END AS arr_points
FROM flights

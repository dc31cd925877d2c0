SELECT
    min(flight_iata) AS flight_iata,
    scheduled_departure, dep_iata, arr_iata, actual_departure, scheduled_arrival, actual_arrival,
    count(*) AS code_count,
    list_sort(list(flight_iata)) AS flight_codes
FROM flights
WHERE 'BLR' IN (dep_iata, arr_iata)
GROUP BY
    scheduled_departure, dep_iata, arr_iata, actual_departure, scheduled_arrival, actual_arrival,
    CASE WHEN dep_iata || arr_iata || actual_departure || scheduled_arrival || actual_arrival IS NULL THEN id END

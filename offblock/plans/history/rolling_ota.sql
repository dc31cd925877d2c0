-- uses: derived_flights
WITH arrivals AS (
    SELECT airline_iata, actual_arrival::DATE AS arrived_on, arr_points FROM derived_flights WHERE at_hub AND arrived
),
calendar AS (
    SELECT airline_iata, unnest(generate_series(min(arrived_on), max(arrived_on), INTERVAL 1 DAY))::DATE AS day
    FROM arrivals GROUP BY airline_iata
),
rates AS (
    SELECT
        calendar.*,
        count(arr_points) FILTER (arrived_on = day) AS arrived,
        round((avg(arr_points) FILTER (arrived_on = day))::DECIMAL(28, 10), 2)::DOUBLE AS ota_pct,
        count(arr_points) AS arrived_7d,
        round(avg(arr_points)::DECIMAL(28, 10), 2)::DOUBLE AS ota_7d_pct
    FROM calendar
    LEFT JOIN arrivals ON arrivals.airline_iata = calendar.airline_iata AND arrived_on BETWEEN day - 6 AND day
    GROUP BY ALL
)
SELECT rates.*, round(rates.ota_7d_pct - earlier.ota_7d_pct, 2) AS week_change
FROM rates LEFT JOIN rates AS earlier ON earlier.airline_iata = rates.airline_iata AND earlier.day = rates.day - 7

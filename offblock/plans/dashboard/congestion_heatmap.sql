-- uses: selected_flights, list_airlines
WITH legs AS (
    SELECT window_type, airline_choice, 'dep' AS leg, hour(scheduled_departure) AS hour,
        departure_delay_min AS delay
    FROM selected_flights WHERE dep_iata = 'BLR'
    UNION ALL
    SELECT window_type, airline_choice, 'arr', hour(scheduled_arrival), arrival_delay_min
    FROM selected_flights WHERE arr_iata = 'BLR'
),
grid AS (
    SELECT *, unnest(range(24))::INT AS hour
    FROM (SELECT window_type, airline_choice, unnest(['dep', 'arr']) AS leg FROM list_airlines)
)
SELECT grid.*, count(delay) AS flights, round(avg(delay)::DECIMAL(28, 10), 2)::DOUBLE AS avg_delay_min
FROM grid LEFT JOIN legs USING (window_type, airline_choice, leg, hour)
GROUP BY ALL

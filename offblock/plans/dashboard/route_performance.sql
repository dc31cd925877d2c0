-- uses: selected_flights
WITH rated AS (
    SELECT
        window_type, airline_choice, route,
        count(*) AS flights,
        round(avg(arr_points)::DECIMAL(28, 10), 2)::DOUBLE AS on_time_pct,
        round(avg(arrival_delay_min)::DECIMAL(28, 10), 2)::DOUBLE AS avg_delay_min
    FROM selected_flights
    GROUP BY ALL
    HAVING flights >= 3 AND bool_or(arrived)
)
SELECT
    window_type, airline_choice, side,
    row_number() OVER (
        PARTITION BY window_type, airline_choice, side
        ORDER BY if(side = 'best', -on_time_pct, on_time_pct), route NULLS LAST
    )::INT AS position,
    route, flights, on_time_pct, avg_delay_min
FROM (SELECT *, unnest(['best', 'worst']) AS side FROM rated)
QUALIFY position <= if(side = 'best', 10, 5)

-- uses: derived_flights
SELECT
    airline_iata, route,
    count(*) AS flights,
    round(avg(planned)::DECIMAL(28, 10), 2)::DOUBLE AS avg_scheduled_min,
    round(avg(flown)::DECIMAL(28, 10), 2)::DOUBLE AS avg_actual_min,
    round(avg(planned - flown)::DECIMAL(28, 10), 2)::DOUBLE AS avg_padding_min,
    count(recovered) AS late_departures,
    round(avg(recovered)::DECIMAL(28, 10), 2)::DOUBLE AS recovered_pct
FROM (
    SELECT
        *,
        date_diff('microsecond', scheduled_departure, scheduled_arrival) / 6e7 AS planned,
        date_diff('microsecond', actual_departure, actual_arrival) / 6e7 AS flown,
        CASE WHEN departure_delay_min > 15 THEN if(arrival_delay_min <= 15, 100, 0) END AS recovered
    FROM derived_flights
)
WHERE at_hub AND route IS NOT NULL AND planned IS NOT NULL AND flown > 0
GROUP BY ALL
HAVING count(*) >= 3

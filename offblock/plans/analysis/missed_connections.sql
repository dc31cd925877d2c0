-- uses: derived_flights
SELECT
    airline_iata,
    inbound.scheduled_arrival::DATE AS day,
    count(*) AS connections,
    count(*) FILTER (outbound.actual_departure < inbound.actual_arrival + INTERVAL 45 MINUTE) AS missed,
    round((100 * missed / connections)::DECIMAL(28, 10), 2)::DOUBLE AS missed_pct
FROM (FROM derived_flights WHERE arr_iata = 'BLR' AND arrival_delay_min IS NOT NULL) AS inbound
JOIN (FROM derived_flights WHERE dep_iata = 'BLR' AND departure_delay_min IS NOT NULL) AS outbound
    USING (airline_iata)
WHERE inbound.id <> outbound.id
    AND outbound.scheduled_departure >= inbound.scheduled_arrival + INTERVAL 45 MINUTE
    AND outbound.scheduled_departure <= inbound.scheduled_arrival + INTERVAL 180 MINUTE
GROUP BY 1, 2

-- uses: selected_flights, list_airlines
SELECT
    window_type,
    airline_choice,
    count(id) AS total_flights,
    avg(arr_points) AS ota_pct,
    avg(date_diff('microsecond', scheduled_arrival, actual_arrival)) / 6e7 AS avg_arrival_delay_min,
    avg(if(flight_status = 'cancelled', 100, 0)) AS cancellation_rate_pct,
    CASE WHEN ota_pct > 85 THEN 'green' WHEN ota_pct >= 75 THEN 'amber' WHEN ota_pct < 75 THEN 'red'
        ELSE 'grey' END AS ota_band,
    CASE WHEN avg_arrival_delay_min <= 15 THEN 'green' WHEN avg_arrival_delay_min < 30 THEN 'amber'
        WHEN avg_arrival_delay_min >= 30 THEN 'red' ELSE 'grey' END AS delay_band
FROM list_airlines LEFT JOIN selected_flights USING (window_type, airline_choice)
GROUP BY window_type, airline_choice

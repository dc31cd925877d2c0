-- uses: kpi_readings
SELECT
    airline_iata, window_type, calculated_at,
    lag(band) OVER series AS previous_band, band,
    lag(metric_value) OVER series AS previous_ota_pct, metric_value AS ota_pct
FROM (
    SELECT *, CASE WHEN metric_value < 70 THEN 'red' WHEN metric_value <= 85 THEN 'yellow' ELSE 'green' END AS band
    FROM kpi_readings
    WHERE metric_name = 'on_time_arrival_pct'
)
WINDOW series AS (PARTITION BY airline_iata, window_type ORDER BY calculated_at)
QUALIFY previous_band <> band

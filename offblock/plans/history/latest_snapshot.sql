-- uses: kpi_readings
SELECT * FROM kpi_readings
QUALIFY calculated_at = max(calculated_at) OVER (PARTITION BY airline_iata, metric_name, window_type)

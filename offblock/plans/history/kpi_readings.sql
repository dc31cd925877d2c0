-- One row per series and time: the one that was written last.
SELECT * FROM kpi_metrics
QUALIFY id = max(id) OVER (PARTITION BY airline_iata, metric_name, window_type, calculated_at)

SELECT table_name, day, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM (
    SELECT 'flights' AS table_name, scheduled_departure::DATE AS day, id FROM flights
    UNION ALL
    SELECT 'kpi_metrics', calculated_at::DATE, id FROM kpi_metrics
)
GROUP BY ALL

-- uses: kpi_readings
SELECT
    airline_iata, metric_name, window_type,
    min(calculated_at) AS valid_from,
    lead(min(calculated_at)) OVER (
        PARTITION BY airline_iata, metric_name, window_type ORDER BY min(calculated_at)
    ) AS valid_to,
    max(calculated_at) AS last_seen,
    metric_value,
    count(*) AS snapshots
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY airline_iata, metric_name, window_type ORDER BY calculated_at)
            - row_number() OVER (
                PARTITION BY airline_iata, metric_name, window_type, metric_value ORDER BY calculated_at
            ) AS island
    FROM kpi_readings
)
GROUP BY airline_iata, metric_name, window_type, metric_value, island

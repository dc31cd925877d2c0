-- uses: kpi_readings
WITH ranks AS (FROM kpi_readings WHERE metric_name = 'airline_rank'),
steps AS (
    SELECT *, lag(calculated_at) OVER (PARTITION BY window_type ORDER BY calculated_at) AS previous_at
    FROM (SELECT DISTINCT window_type, calculated_at FROM ranks)
    QUALIFY previous_at IS NOT NULL
),
earlier AS (
    SELECT steps.*, airline_iata, metric_value AS previous_rank
    FROM steps JOIN ranks ON ranks.window_type = steps.window_type AND ranks.calculated_at = previous_at
),
later AS (
    SELECT steps.*, airline_iata, metric_value AS new_rank FROM steps JOIN ranks USING (window_type, calculated_at)
)
SELECT
    window_type, calculated_at, airline_iata, previous_at, previous_rank, new_rank,
    CASE WHEN new_rank < previous_rank THEN 'up' WHEN new_rank > previous_rank THEN 'down'
        WHEN new_rank IS NULL THEN 'left' ELSE 'entered' END AS movement
FROM earlier FULL JOIN later USING (window_type, calculated_at, previous_at, airline_iata)
WHERE previous_rank IS DISTINCT FROM new_rank

SELECT
    time_bucket(INTERVAL 15 MINUTE, last_run_before) + INTERVAL 15 MINUTE AS gap_start,
    time_bucket(INTERVAL 15 MINUTE, first_run_after) AS gap_end,
    date_diff('minute', gap_start, gap_end) // 15 AS missed_runs,
    last_run_before,
    first_run_after
FROM (
    SELECT lag(calculated_at) OVER (ORDER BY calculated_at) AS last_run_before, calculated_at AS first_run_after
    FROM kpi_metrics
)
WHERE missed_runs > 0

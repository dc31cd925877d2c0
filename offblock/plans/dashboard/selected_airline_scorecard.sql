-- uses: scorecard_figures
SELECT
    window_type, airline_iata, flights, ota_pct, otd_pct, avg_delay_min,
    greatest(worst, 1) AS max_delay_min,
    round(points::DECIMAL(28, 10), 2)::DOUBLE AS score,
    CASE WHEN ota_pct < 70 THEN 'red' WHEN ota_pct <= 85 THEN 'yellow' WHEN ota_pct > 85 THEN 'green' END AS band
FROM (
    SELECT
        *,
        own_worst AS worst,
        0.4 * ifnull(ota, 0) + 0.3 * ifnull(otd, 0) + 30 * (1 - ifnull(delay, 0) / greatest(worst, 1)) AS points
    FROM scorecard_figures
)
WHERE flights >= 5

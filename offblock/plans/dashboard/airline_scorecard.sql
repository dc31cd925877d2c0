-- uses: scorecard_figures
SELECT
    window_type,
    row_number() OVER (PARTITION BY window_type ORDER BY score DESC, airline_iata)::INT AS position,
    airline_iata, airline_name, flights, ota_pct, otd_pct, avg_delay_min, score
FROM (
    SELECT
        *,
        max(own_worst) OVER (PARTITION BY window_type) AS worst,
        0.4 * ifnull(ota, 0) + 0.3 * ifnull(otd, 0) + 30 * (1 - ifnull(delay, 0) / greatest(worst, 1)) AS points,
        round(points::DECIMAL(28, 10), 2)::DOUBLE AS score
    FROM scorecard_figures
)
WHERE flights >= 5

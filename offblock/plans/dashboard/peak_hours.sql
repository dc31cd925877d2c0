-- uses: congestion_heatmap
SELECT
    window_type, airline_choice, leg,
    CASE WHEN flights > 0 THEN hour END AS peak_hour,
    avg_delay_min,
    coalesce(
        printf('%02d:00–%02d:59 (%s min avg)', hour, hour, round(avg_delay_min::DECIMAL(18, 2), 1)::VARCHAR),
        'N/A'
    ) AS label
FROM congestion_heatmap
QUALIFY row_number() OVER (
    PARTITION BY window_type, airline_choice, leg ORDER BY avg_delay_min DESC NULLS LAST, hour
) = 1

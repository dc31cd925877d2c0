-- uses: airline_scorecard
SELECT
    window_type,
    sort_by,
    row_number() OVER (
        PARTITION BY window_type, sort_by
        ORDER BY
            CASE sort_by WHEN 'OTA %' THEN ota_pct WHEN 'Flights' THEN flights WHEN 'Score' THEN score END DESC NULLS LAST,
            airline_scorecard.position
    )::INT AS position,
    airline_scorecard.position AS rank,
    airline_iata, airline_name, flights, ota_pct, otd_pct, avg_delay_min, score,
    CASE WHEN ota_pct > 85 THEN 'green' WHEN ota_pct >= 70 THEN 'yellow' WHEN ota_pct < 70 THEN 'red' END AS band
FROM airline_scorecard, (VALUES ('Rank'), ('OTA %'), ('Flights'), ('Score')) AS orders (sort_by)

-- uses: publish_kpi_views
SELECT window_type, count(*) AS kpi_rows, count(DISTINCT airline_iata) AS airlines
FROM publish_kpi_views GROUP BY ALL
UNION ALL
SELECT 'all', count(*), count(DISTINCT airline_iata) FROM publish_kpi_views

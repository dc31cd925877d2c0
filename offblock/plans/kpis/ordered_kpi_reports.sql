-- uses: unified_kpis, otd_report, ota_report, avg_departure_delay, avg_arrival_delay, ranking_report
SELECT
    'unified_kpis' AS report,
    row_number() OVER (ORDER BY window_type, metric_name NULLS LAST, airline_iata) AS position,
    *
FROM unified_kpis
UNION ALL
SELECT 'otd_report', row_number() OVER (ORDER BY window_type, airline_iata, metric_name NULLS LAST), * FROM otd_report
UNION ALL
SELECT 'ota_report', row_number() OVER (ORDER BY window_type, airline_iata, metric_name NULLS LAST), * FROM ota_report
UNION ALL
SELECT 'avg_departure_delay', row_number() OVER (ORDER BY window_type, airline_iata), * FROM avg_departure_delay
UNION ALL
SELECT 'avg_arrival_delay', row_number() OVER (ORDER BY window_type, airline_iata), * FROM avg_arrival_delay
UNION ALL
SELECT
    'ranking_report',
    row_number() OVER (ORDER BY window_type, metric_name, metric_value DESC NULLS FIRST, airline_iata),
    *
FROM ranking_report
UNION ALL
SELECT 'rank_list', row_number() OVER (ORDER BY window_type, metric_value, airline_iata), *
FROM ranking_report
WHERE metric_name = 'airline_rank'

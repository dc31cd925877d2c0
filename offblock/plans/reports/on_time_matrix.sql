-- uses: unified_kpis
SELECT
    window_type,
    airline_iata,
    max(metric_value) FILTER (metric_name = 'on_time_arrival_pct') AS on_time_arrival_pct,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct') AS on_time_departure_pct,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct|hour:0') AS hour_0,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct|hour:1') AS hour_1,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct|hour:2') AS hour_2,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct|hour:3') AS hour_3,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct|hour:4') AS hour_4,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct|hour:5') AS hour_5,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct|hour:6') AS hour_6,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct|hour:7') AS hour_7,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct|hour:8') AS hour_8,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct|hour:9') AS hour_9,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct|hour:10') AS hour_10,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct|hour:11') AS hour_11,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct|hour:12') AS hour_12,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct|hour:13') AS hour_13,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct|hour:14') AS hour_14,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct|hour:15') AS hour_15,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct|hour:16') AS hour_16,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct|hour:17') AS hour_17,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct|hour:18') AS hour_18,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct|hour:19') AS hour_19,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct|hour:20') AS hour_20,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct|hour:21') AS hour_21,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct|hour:22') AS hour_22,
    max(metric_value) FILTER (metric_name = 'on_time_departure_pct|hour:23') AS hour_23,
    coalesce(list(route ORDER BY route) FILTER (route IS NOT NULL), []) AS routes,
    coalesce(list(metric_value ORDER BY route) FILTER (route IS NOT NULL), []) AS route_pcts
FROM (
    SELECT *, CASE WHEN metric_name ^@ 'on_time_departure_pct|route:' THEN metric_name[29:] END AS route
    FROM unified_kpis
    WHERE contains(metric_name, 'on_time')
)
GROUP BY ALL

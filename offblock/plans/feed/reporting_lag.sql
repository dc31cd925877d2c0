-- uses: normalize_flights
WITH first_reports AS (
    SELECT
        flight_iata,
        actual_arrival < first_poll AS is_before,
        actual_arrival > polled_at AS is_early,
        if(is_before OR is_early, NULL, date_diff('microsecond', actual_arrival, polled_at) / 6e7) AS lag_min
    FROM normalize_flights, (SELECT min(polled_at) AS first_poll FROM feed_records)
    WHERE actual_arrival IS NOT NULL AND (flight_status = 'landed' OR lower(flight_status) = 'arrived')
    QUALIFY row_number() OVER (PARTITION BY flight_iata, scheduled_departure ORDER BY polled_at, record_id) = 1
)
SELECT
    left(flight_iata, if(regexp_matches(flight_iata, '^[A-Z]{3}'), 3, 2)) AS airline_iata,
    count(lag_min) AS arrivals,
    count(*) FILTER (is_before) AS before_first_poll,
    count(*) FILTER (is_early) AS reported_early,
    round(avg(lag_min)::DECIMAL(28, 10), 2)::DOUBLE AS avg_lag_min,
    quantile_cont(ceil(lag_min), 0.5) AS p50_lag_min,
    quantile_cont(ceil(lag_min), 0.9) AS p90_lag_min,
    max(lag_min) AS max_lag_min,
    round(avg(100 * (lag_min <= 60)::INT)::DECIMAL(28, 10), 2)::DOUBLE AS within_hour_pct
FROM first_reports
GROUP BY ALL

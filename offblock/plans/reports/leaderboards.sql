-- uses: kpi_wide, trailing_windows
SELECT
    kpi_wide.*,
    window_order,
    row_number() OVER (PARTITION BY window_type ORDER BY airline_composite_score DESC, airline_iata)::INT AS rank
FROM kpi_wide JOIN trailing_windows USING (window_type)
WHERE airline_composite_score IS NOT NULL

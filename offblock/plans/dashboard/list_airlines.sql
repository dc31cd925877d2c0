-- uses: selected_flights, trailing_windows
SELECT window_type, 1 AS position, 'All Airlines' AS airline_choice FROM trailing_windows
UNION ALL
SELECT window_type, 1 + row_number() OVER (PARTITION BY window_type ORDER BY airline_iata)::INT, airline_iata
FROM (SELECT DISTINCT window_type, airline_iata FROM selected_flights)

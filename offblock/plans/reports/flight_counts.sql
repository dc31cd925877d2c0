-- uses: derived_flights
SELECT airline_iata, count(*) AS flight_count FROM derived_flights WHERE at_hub GROUP BY ALL

-- uses: normalize_flights
SELECT DISTINCT flight_iata, scheduled_departure, flight_status FROM normalize_flights

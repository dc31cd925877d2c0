-- uses: cleaned_records
SELECT DISTINCT
    record_id, poll_id, reason, flight.iata AS flight_iata, departure.iata AS dep_iata, arrival.iata AS arr_iata,
    departure.scheduled AS scheduled_departure
FROM feed_records JOIN (SELECT record_id, reason FROM cleaned_records WHERE reason IS NOT NULL) USING (record_id)

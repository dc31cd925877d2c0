-- uses: derived_flights, trailing_windows
-- Each hub flight under every window and airline choice that shows it.
SELECT *, unnest([airline_iata, 'All Airlines']) AS airline_choice
FROM derived_flights JOIN trailing_windows ON dep_event_ts >= window_start OR arr_event_ts >= window_start
WHERE at_hub

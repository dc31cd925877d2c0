-- uses: flight_legs
SELECT * FROM flight_legs WHERE airport = 'BLR' AND scheduled_at IS NOT NULL

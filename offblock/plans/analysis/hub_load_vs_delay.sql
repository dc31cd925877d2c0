-- uses: hub_movements
WITH flown AS (FROM hub_movements WHERE flight_status IS DISTINCT FROM 'cancelled'),
around AS (
    SELECT
        instant AS scheduled_at,
        count(*) FILTER (leg = 'dep') AS departures,
        count(*) FILTER (leg = 'arr') AS arrivals
    FROM (SELECT DISTINCT scheduled_at AS instant FROM flown)
    JOIN flown ON scheduled_at BETWEEN instant - INTERVAL 15 MINUTE AND instant + INTERVAL 15 MINUTE
    GROUP BY instant
)
SELECT
    id, leg, scheduled_at,
    departures - (leg = 'dep')::INT AS nearby_departures,
    arrivals - (leg = 'arr')::INT AS nearby_arrivals,
    delay_min
FROM flown JOIN around USING (scheduled_at)

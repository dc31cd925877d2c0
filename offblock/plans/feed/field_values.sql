-- One row per record and feed field: its raw text, that text stripped, and the time it states.
WITH leaves AS (
    SELECT
        record_id,
        polled_at,
        unnest([
            'flight.iata', 'airline.name', 'departure.iata', 'arrival.iata', 'flight_status',
            'departure.scheduled', 'departure.actual', 'arrival.scheduled', 'arrival.actual'
        ]) AS field,
        unnest([
            flight.iata, airline.name, departure.iata, arrival.iata, flight_status,
            departure.scheduled, departure.actual, arrival.scheduled, arrival.actual
        ]) AS raw,
        unnest([20, 100, 10, 10, 50]) AS max_length
    FROM (SELECT DISTINCT * FROM feed_records)
),
split AS (
    SELECT
        *,
        regexp_replace(raw, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped,
        regexp_extract(
            stripped,
            '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?'
                || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
            ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']
        ) AS part
    FROM leaves
)
SELECT
    * EXCLUDE (part),
    nullif(left(stripped, max_length), '') AS text,
    CASE WHEN part.day >= '0001' THEN try_cast(part.day AS TIMESTAMP) END
        + to_hours(('0' || part.h)::INT) + to_minutes(('0' || part.m)::INT) + to_seconds(('0' || part.s)::INT)
        + to_microseconds(rpad(part.fraction, 6, '0')::INT)
        - to_minutes((part.sign || '1')::INT * (60 * ('0' || part.zone_h)::INT + ('0' || part.zone_m)::INT))
        AS instant
FROM split

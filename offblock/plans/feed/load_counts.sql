-- uses: dedupe_observations, normalize_flights
WITH valid AS (SELECT * FROM normalize_flights SEMI JOIN dedupe_observations USING (record_id)),
inserted AS (
    SELECT * FROM valid ANTI JOIN flights USING (flight_iata, scheduled_departure)
    QUALIFY row_number() OVER (PARTITION BY flight_iata, scheduled_departure ORDER BY polled_at, record_id) = 1
)
SELECT *, valid - inserted AS skipped
FROM (
    SELECT
        poll_id,
        min(polled_at) AS polled_at,
        count(*) AS received,
        count(*) FILTER (record_id IN (SELECT record_id FROM dedupe_observations)) AS extracted,
        count(*) FILTER (record_id IN (SELECT record_id FROM valid)) AS valid,
        count(*) FILTER (record_id IN (SELECT record_id FROM inserted)) AS inserted
    FROM (SELECT DISTINCT record_id, poll_id, polled_at FROM feed_records)
    GROUP BY poll_id
)

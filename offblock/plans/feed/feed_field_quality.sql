-- uses: field_values
SELECT
    polled_at::DATE AS day,
    field,
    count(*) AS records,
    count(*) FILTER (raw IS NULL) AS missing,
    count(*) FILTER (stripped = '') AS blank,
    count(*) FILTER (stripped NOT IN ('', raw)) AS padded,
    count(*) FILTER (length(stripped) > max_length) AS too_long,
    count(*) FILTER (max_length IS NULL AND stripped <> '' AND instant IS NULL) AS unparseable
FROM field_values
GROUP BY ALL

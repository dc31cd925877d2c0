SELECT window_type, window_order, length, calculated_at, calculated_at - length AS window_start
FROM (
    SELECT *, TIMESTAMP '2024-01-31 06:00:00' AS calculated_at
    FROM (VALUES ('24h', 1, INTERVAL 1 DAY), ('7d', 2, INTERVAL 7 DAY), ('30d', 3, INTERVAL 30 DAY))
        AS listed(window_type, window_order, length)
)

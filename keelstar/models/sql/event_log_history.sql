WITH numbered AS (
    SELECT user_id, ts, event_type,
           row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST) AS n
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
runs AS (
    SELECT user_id, event_type, min(n) AS first_n, min(ts) AS valid_from, count(*) AS event_count
    FROM (SELECT *, n - row_number() OVER (PARTITION BY user_id, event_type ORDER BY n) AS island FROM numbered)
    GROUP BY user_id, event_type, island)
SELECT user_id, (row_number() OVER w)::INT AS scd_version, event_type, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS scd_is_current, event_count
FROM runs
WINDOW w AS (PARTITION BY user_id ORDER BY first_n)

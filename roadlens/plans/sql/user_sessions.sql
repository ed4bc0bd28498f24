WITH timed AS (
    SELECT user_id, ts, value, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS before
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (WHERE before IS NULL OR ts - before >= INTERVAL 6 HOURS)
                OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS number
    FROM timed
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events, sum(value) AS total_value
FROM numbered
GROUP BY user_id, number

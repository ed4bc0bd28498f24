WITH timed AS (SELECT *, epoch_us(ts) AS micros FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT event_id, user_id, ts,
       (micros - max(micros) OVER (PARTITION BY user_id ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 1e6 AS seconds_since_previous,
       count(*) OVER so_far AS events_so_far,
       sum(value) OVER so_far AS value_so_far,
       sum(value) OVER (PARTITION BY user_id ORDER BY micros RANGE BETWEEN 604799999999 PRECEDING AND CURRENT ROW) AS value_7_days
FROM timed
WINDOW so_far AS (PARTITION BY user_id ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
UNION ALL
SELECT event_id, user_id, ts, NULL, NULL, NULL, NULL FROM events WHERE user_id IS NULL OR ts IS NULL

WITH clicks AS (
    SELECT user_id, ts, min(event_id) AS click_id FROM events
    WHERE event_type = 'click' AND user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id, ts
)
SELECT p.event_id, p.user_id, p.ts, p.value, c.click_id, (epoch_us(p.ts) - epoch_us(c.ts)) / 1e6 AS seconds_since_click
FROM events p ASOF LEFT JOIN clicks c ON p.user_id = c.user_id AND p.ts > c.ts
WHERE p.event_type = 'purchase'

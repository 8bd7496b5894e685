-- Failures whose previous event by arrival is a failure less than 2 s earlier (no lower bound).
WITH e AS (
  SELECT user_id, event_type, ts, lag(event_type) OVER w AS pe, lag(ts) OVER w AS pt
  FROM login_events WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY seq)
)
SELECT user_id, pt AS prev_fail_ts, ts AS fail_ts FROM e
WHERE event_type = 'fail' AND pe = 'fail' AND epoch_us(ts) < epoch_us(pt) + 2000000

-- Adjacent failure pairs in (ts, seq) order less than 2 s apart.
WITH p AS (
  SELECT user_id, event_type, ts, lag(event_type) OVER w AS pe, lag(ts) OVER w AS pt
  FROM login_events WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
), pairs AS (
  SELECT user_id, pt AS first_fail_ts, ts AS second_fail_ts FROM p
  WHERE event_type = 'fail' AND pe = 'fail' AND epoch_us(ts) - epoch_us(pt) < 2000000
)
SELECT * FROM pairs

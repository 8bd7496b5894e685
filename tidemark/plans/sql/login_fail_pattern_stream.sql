-- Adjacent failure pairs in (ts, seq) order less than 2 s apart, over rows not more than 3 s older than the greatest ts of all earlier rows.
WITH w AS (
  SELECT user_id, event_type, ts, seq,
         max(epoch_us(ts)) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM login_events
), kept AS (SELECT * FROM w WHERE ts IS NOT NULL AND (pm IS NULL OR epoch_us(ts) >= pm - 3000000)),
p AS (
  SELECT user_id, event_type, ts, lag(event_type) OVER o AS pe, lag(ts) OVER o AS pt
  FROM kept WINDOW o AS (PARTITION BY user_id ORDER BY ts, seq)
)
SELECT user_id, pt AS first_fail_ts, ts AS second_fail_ts FROM p
WHERE event_type = 'fail' AND pe = 'fail' AND epoch_us(ts) - epoch_us(pt) < 2000000

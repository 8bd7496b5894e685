-- Per user and UTC day of the first failure: bursts, failures in bursts, pattern pairs, distinct failing ips.
WITH RECURSIVE e AS (
  SELECT user_id, epoch_us(ts) AS t, coalesce(event_type = 'fail', false) AS f,
         row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS i
  FROM login_events WHERE ts IS NOT NULL
), walk(user_id, i, a, l, c, ea, el, ec) AS (
  -- State after each event: open episode (anchor a, last l, count c) and the episode it closed.
  SELECT DISTINCT user_id, 0::BIGINT, NULL::BIGINT, NULL::BIGINT, 0::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT
  FROM e
  UNION ALL
  SELECT user_id, i,
         CASE WHEN f THEN coalesce(live, t) END,
         CASE WHEN f THEN t END,
         CASE WHEN f THEN (CASE WHEN live IS NULL THEN 1 ELSE c + 1 END) ELSE 0 END,
         CASE WHEN closed THEN a END, CASE WHEN closed THEN l END, CASE WHEN closed THEN c END
  FROM (
    SELECT e.user_id, e.i, e.t, e.f, w.a, w.l, w.c,
           coalesce(e.t > w.a + 2000000, false) AS closed,
           CASE WHEN coalesce(e.t > w.a + 2000000, false) THEN NULL ELSE w.a END AS live
    FROM walk w JOIN e ON e.user_id = w.user_id AND e.i = w.i + 1
  ) s
), alerts AS (
  SELECT user_id, ea AS a, el AS l, ec AS c FROM walk WHERE ec > 2
  UNION ALL
  SELECT user_id, a, l, c FROM walk
  WHERE c > 2 AND (user_id, i) IN (SELECT (user_id, max(i)) FROM walk GROUP BY user_id)
), p AS (
  SELECT user_id, event_type, ts, lag(event_type) OVER w AS pe, lag(ts) OVER w AS pt
  FROM login_events WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
), pairs AS (
  SELECT user_id, pt AS first_fail_ts, ts AS second_fail_ts FROM p
  WHERE event_type = 'fail' AND pe = 'fail' AND epoch_us(ts) - epoch_us(pt) < 2000000
), tagged AS (
  SELECT user_id, CAST(to_timestamp(a / 1000000) AS DATE) AS day, 1 AS b, c AS f, 0 AS n FROM alerts
  UNION ALL
  SELECT user_id, CAST(first_fail_ts AS DATE), 0, 0, 1 FROM pairs
), per_day AS (
  SELECT user_id, day, sum(b)::BIGINT AS bursts, sum(f)::BIGINT AS burst_failures, sum(n)::BIGINT AS pairs
  FROM tagged GROUP BY ALL
), ips AS (
  SELECT user_id, CAST(ts AS DATE) AS day, count(DISTINCT ip) AS distinct_ips
  FROM login_events WHERE ts IS NOT NULL AND event_type = 'fail' GROUP BY ALL
)
SELECT d.user_id, d.day, bursts, burst_failures, pairs, coalesce(distinct_ips, 0)::BIGINT AS distinct_ips
FROM per_day d LEFT JOIN ips USING (user_id, day)

-- Rows per order status.
WITH o AS (
  SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS create_ts,
         min(ts) FILTER (WHERE event_type = 'pay') AS pay_ts
  FROM order_events WHERE event_type IN ('create', 'pay') AND ts IS NOT NULL GROUP BY order_id
), g AS (SELECT *, epoch_us(pay_ts) - epoch_us(create_ts) AS gap FROM o),
status AS (
  SELECT order_id, 'paid' AS status, create_ts, pay_ts FROM g WHERE gap >= 0 AND gap < 900000000
  UNION ALL
  SELECT order_id, 'paid_late', create_ts, pay_ts FROM g WHERE gap >= 900000000 AND gap < 1800000000
  UNION ALL
  SELECT order_id, 'timeout', create_ts, pay_ts FROM g
  WHERE create_ts IS NOT NULL AND NOT coalesce(gap >= 0 AND gap < 1800000000, false)
  UNION ALL
  SELECT order_id, 'pay_without_create', create_ts, pay_ts FROM g
  WHERE pay_ts IS NOT NULL AND NOT coalesce(gap >= 0 AND gap < 1800000000, false)
)
SELECT status, count(*) AS rows FROM status GROUP BY status

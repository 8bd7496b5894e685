-- Order status rows with the tx_id of the order's earliest pay and whether it was reconciled.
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
), pays AS (
  SELECT tx_id, order_id, ts AS pay_ts FROM order_events
  WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> '' AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY ts, seq) = 1
), receipts AS (
  SELECT tx_id, pay_channel, ts AS receipt_ts FROM receipt_events WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY ts, seq) = 1
), matched AS (
  SELECT p.tx_id, p.order_id, p.pay_ts, r.pay_channel, r.receipt_ts
  FROM pays p JOIN receipts r ON p.tx_id = r.tx_id
  WHERE abs(epoch_us(r.receipt_ts) - epoch_us(p.pay_ts)) <= 5000000
), first_tx AS (
  SELECT order_id, tx_id FROM order_events WHERE event_type = 'pay' AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) = 1
)
SELECT s.order_id, s.status, s.create_ts, s.pay_ts, f.tx_id,
       CASE WHEN f.tx_id IN (SELECT tx_id FROM matched) THEN 'matched'
            WHEN f.tx_id IS NOT NULL AND f.tx_id <> '' THEN 'unmatched' END AS receipt
FROM status s LEFT JOIN first_tx f USING (order_id)

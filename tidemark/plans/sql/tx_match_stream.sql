-- Earliest pay and earliest receipt per tx_id: one matched row when at most 5 s apart, otherwise one leftover row per side present.
WITH pays AS (
  SELECT tx_id, order_id, ts AS pay_ts FROM order_events
  WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> '' AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY ts, seq) = 1
), receipts AS (
  SELECT tx_id, pay_channel, ts AS receipt_ts FROM receipt_events WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY ts, seq) = 1
), j AS (
  SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, p.order_id, p.pay_ts, r.pay_channel, r.receipt_ts,
         coalesce(abs(epoch_us(r.receipt_ts) - epoch_us(p.pay_ts)) <= 5000000, false) AS m
  FROM pays p FULL OUTER JOIN receipts r ON p.tx_id = r.tx_id
)
SELECT tx_id, order_id, pay_ts, pay_channel, receipt_ts, 'matched' AS status FROM j WHERE m
UNION ALL
SELECT tx_id, order_id, pay_ts, NULL, NULL, 'pay_only' FROM j WHERE NOT m AND pay_ts IS NOT NULL
UNION ALL
SELECT tx_id, NULL, NULL, pay_channel, receipt_ts, 'receipt_only' FROM j WHERE NOT m AND receipt_ts IS NOT NULL

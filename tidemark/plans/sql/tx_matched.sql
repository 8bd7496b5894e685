-- Earliest pay and earliest receipt per tx_id, matched when at most 5 s apart.
WITH pays AS (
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
)
SELECT * FROM matched

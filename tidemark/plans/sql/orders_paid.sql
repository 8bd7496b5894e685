-- Each create with the first later pay in (ts, seq) order, kept when under 15 minutes after it.
WITH e AS (
  SELECT order_id, event_type, tx_id, ts, seq FROM order_events
  WHERE event_type IN ('create', 'pay') AND ts IS NOT NULL
), c AS (
  SELECT order_id, ts, seq, row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) AS rid
  FROM e WHERE event_type = 'create'
), j AS (
  SELECT c.order_id, c.ts AS create_ts, p.ts AS pay_ts, p.tx_id,
         row_number() OVER (PARTITION BY c.order_id, c.rid ORDER BY p.ts, p.seq) AS k
  FROM c LEFT JOIN (SELECT * FROM e WHERE event_type = 'pay') p
    ON p.order_id = c.order_id AND (p.ts > c.ts OR (p.ts = c.ts AND p.seq > c.seq))
), first_pay AS (SELECT * FROM j WHERE k = 1)
SELECT order_id, create_ts, pay_ts, tx_id FROM first_pay
WHERE pay_ts IS NOT NULL AND epoch_us(pay_ts) - epoch_us(create_ts) < 900000000

-- Each on-time create (ts not before the greatest ts of all earlier rows) as paid by the first later pay within 15 minutes, or timed out.
WITH w AS (
  SELECT order_id, event_type, tx_id, ts, seq,
         max(epoch_us(ts)) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM order_events
), e AS (
  SELECT order_id, event_type, tx_id, ts, seq FROM w
  WHERE event_type IN ('create', 'pay') AND ts IS NOT NULL AND (pm IS NULL OR epoch_us(ts) >= pm)
), c AS (
  SELECT order_id, ts, seq, row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) AS rid
  FROM e WHERE event_type = 'create'
), j AS (
  SELECT c.order_id, c.ts AS create_ts, p.ts AS pay_ts,
         row_number() OVER (PARTITION BY c.order_id, c.rid ORDER BY p.ts, p.seq) AS k
  FROM c LEFT JOIN (SELECT * FROM e WHERE event_type = 'pay') p
    ON p.order_id = c.order_id AND (p.ts > c.ts OR (p.ts = c.ts AND p.seq > c.seq))
), f AS (
  SELECT *, pay_ts IS NOT NULL AND epoch_us(pay_ts) - epoch_us(create_ts) < 900000000 AS paid FROM j WHERE k = 1
)
SELECT order_id, CASE WHEN paid THEN 'paid' ELSE 'timeout' END AS status, create_ts,
       CASE WHEN paid THEN pay_ts END AS pay_ts,
       CASE WHEN NOT paid THEN create_ts + INTERVAL 15 MINUTE END AS deadline
FROM f

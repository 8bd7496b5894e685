-- Views per item in 1 h windows sliding 5 min, by brute-force expansion of each view into its 12 windows.
WITH v AS (
  SELECT item_id, epoch_us(ts) AS t FROM user_behavior
  WHERE behavior = 'pv' AND ts IS NOT NULL AND item_id IS NOT NULL
), w AS (
  SELECT item_id, (t // 300000000 + i) * 300000000 AS e FROM v CROSS JOIN range(1, 13) r(i)
)
SELECT to_timestamp(e / 1000000) AS window_end, item_id, count(*) AS cnt FROM w GROUP BY e, item_id

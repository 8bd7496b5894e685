-- Top 5 items per 1 h window sliding 5 min; ties by item_id.
WITH v AS (
  SELECT item_id, epoch_us(ts) AS t FROM user_behavior
  WHERE behavior = 'pv' AND ts IS NOT NULL AND item_id IS NOT NULL
), c AS (
  SELECT (t // 300000000 + i) * 300000000 AS e, item_id, count(*) AS cnt
  FROM v CROSS JOIN range(1, 13) r(i) GROUP BY 1, 2
), r AS (
  SELECT e, item_id, cnt, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS rk FROM c
)
SELECT to_timestamp(e / 1000000) AS window_end, rk::BIGINT AS rank, item_id, cnt FROM r WHERE rk <= 5

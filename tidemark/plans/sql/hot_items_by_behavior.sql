-- Top 5 items per 1 h window sliding 5 min, for each exact behaviour kind.
WITH v AS (
  SELECT behavior, item_id, epoch_us(ts) AS t FROM user_behavior
  WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND ts IS NOT NULL AND item_id IS NOT NULL
), c AS (
  SELECT (t // 300000000 + i) * 300000000 AS e, behavior, item_id, count(*) AS cnt
  FROM v CROSS JOIN range(1, 13) r(i) GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY e, behavior ORDER BY cnt DESC, item_id) AS rk FROM c
)
SELECT to_timestamp(e / 1000000) AS window_end, behavior, rk::BIGINT AS rank, item_id, cnt FROM r WHERE rk <= 5

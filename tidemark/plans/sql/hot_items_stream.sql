-- Top 5 items per 1 h window sliding 5 min, counting a view only in windows ending after the greatest ts of all earlier rows.
WITH w AS (
  SELECT behavior, item_id, epoch_us(ts) AS t,
         max(epoch_us(ts)) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
  FROM user_behavior
), v AS (SELECT item_id, t, p FROM w WHERE behavior = 'pv' AND t IS NOT NULL AND item_id IS NOT NULL),
c AS (
  SELECT (t // 300000000 + i) * 300000000 AS e, item_id, count(*) AS cnt
  FROM v CROSS JOIN range(1, 13) r(i)
  WHERE p IS NULL OR (t // 300000000 + i) * 300000000 > p GROUP BY 1, 2
), r AS (
  SELECT e, item_id, cnt, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS rk FROM c
)
SELECT to_timestamp(e / 1000000) AS window_end, rk::BIGINT AS rank, item_id, cnt FROM r WHERE rk <= 5

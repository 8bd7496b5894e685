-- Top 5 categories by views per 1 h window sliding 5 min.
WITH v AS (
  SELECT category_id, epoch_us(ts) AS t FROM user_behavior
  WHERE behavior = 'pv' AND ts IS NOT NULL AND category_id IS NOT NULL
), c AS (
  SELECT (t // 300000000 + i) * 300000000 AS e, category_id, count(*) AS cnt
  FROM v CROSS JOIN range(1, 13) r(i) GROUP BY 1, 2
), r AS (
  SELECT e, category_id, cnt, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, category_id) AS rk FROM c
)
SELECT to_timestamp(e / 1000000) AS window_end, rk::BIGINT AS rank, category_id, cnt FROM r WHERE rk <= 5

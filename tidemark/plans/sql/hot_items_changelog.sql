-- Retractions and additions turning the top-5 ranking of rows with seq up to the median into that of all rows.
WITH cut AS (SELECT median(seq) AS m FROM user_behavior),
v AS (
  SELECT item_id, epoch_us(ts) AS t, seq FROM user_behavior
  WHERE behavior = 'pv' AND ts IS NOT NULL AND item_id IS NOT NULL
), c AS (
  SELECT snap, (t // 300000000 + i) * 300000000 AS e, item_id, count(*) AS cnt
  FROM (SELECT 'after' AS snap, * FROM v UNION ALL SELECT 'before', v.* FROM v, cut WHERE seq <= cut.m)
  CROSS JOIN range(1, 13) r(i) GROUP BY 1, 2, 3
), r AS (
  SELECT snap, e, item_id, cnt, row_number() OVER (PARTITION BY snap, e ORDER BY cnt DESC, item_id) AS rk FROM c
), b AS (SELECT e, rk, item_id, cnt FROM r WHERE snap = 'before' AND rk <= 5),
   a AS (SELECT e, rk, item_id, cnt FROM r WHERE snap = 'after' AND rk <= 5),
   d AS (SELECT *, false AS is_add FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)
         UNION ALL SELECT *, true FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b))
SELECT to_timestamp(e / 1000000) AS window_end, rk::BIGINT AS rank, item_id, cnt, is_add FROM d

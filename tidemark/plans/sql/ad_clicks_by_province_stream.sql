-- Clicks passing the cap of 100 per (user, ad, UTC+8 day) in seq order, per province in 1 h windows sliding 5 s, counted in windows ending after the greatest ts of all earlier rows.
WITH w AS (
  SELECT user_id, ad_id, province, ts, seq, epoch_us(ts) AS t,
         max(epoch_us(ts)) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
  FROM ad_clicks
), k AS (
  SELECT province, t, p,
         row_number() OVER (PARTITION BY user_id, ad_id, (t + 28800000000) // 86400000000 ORDER BY seq) AS rn
  FROM w WHERE t IS NOT NULL
), c AS (
  SELECT (t // 5000000 + i) * 5000000 AS e, province
  FROM k CROSS JOIN range(1, 721) r(i)
  WHERE rn <= 100 AND (p IS NULL OR (t // 5000000 + i) * 5000000 > p)
)
SELECT to_timestamp(e / 1000000) AS window_end, province, count(*) AS cnt FROM c GROUP BY e, province

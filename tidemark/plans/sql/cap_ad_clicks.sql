-- Clicks 1 to 100 per (user, ad, UTC+8 day) in arrival order.
WITH c AS (
  SELECT user_id, ad_id, province, city, ts, seq, (epoch_us(ts) + 28800000000) // 86400000000 AS dn
  FROM ad_clicks WHERE ts IS NOT NULL
), r AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, dn ORDER BY seq) AS rn FROM c)
SELECT user_id, ad_id, province, city, ts, seq FROM r WHERE rn <= 100

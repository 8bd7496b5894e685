-- Per (UTC+8 day, province): clicks, passed, dropped and warned pairs.
WITH c AS (
  SELECT user_id, ad_id, province, city, ts, seq, (epoch_us(ts) + 28800000000) // 86400000000 AS dn
  FROM ad_clicks WHERE ts IS NOT NULL
), r AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, dn ORDER BY seq) AS rn FROM c)
SELECT DATE '1970-01-01' + CAST(dn AS INTEGER) AS day, province, count(*) AS clicks,
       count(*) FILTER (WHERE rn <= 100) AS passed, count(*) FILTER (WHERE rn > 100) AS dropped,
       count(*) FILTER (WHERE rn = 101) AS warned_pairs
FROM r GROUP BY dn, province

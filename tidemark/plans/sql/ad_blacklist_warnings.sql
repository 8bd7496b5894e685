-- Click 101 of every (user, ad, UTC+8 day) that exceeds the cap.
WITH c AS (
  SELECT user_id, ad_id, province, city, ts, seq, (epoch_us(ts) + 28800000000) // 86400000000 AS dn
  FROM ad_clicks WHERE ts IS NOT NULL
), r AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, dn ORDER BY seq) AS rn FROM c)
SELECT user_id, ad_id, DATE '1970-01-01' + CAST(dn AS INTEGER) AS day, ts, seq,
       'Click ad over 100 times today.' AS message
FROM r WHERE rn = 101

-- Passed clicks per province in 1 h windows sliding 5 s, by expanding each click into its 720 windows.
WITH c AS (
  SELECT user_id, ad_id, province, city, ts, seq, (epoch_us(ts) + 28800000000) // 86400000000 AS dn
  FROM ad_clicks WHERE ts IS NOT NULL
), r AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, dn ORDER BY seq) AS rn FROM c), e AS (
  SELECT province, (epoch_us(ts) // 5000000 + i) * 5000000 AS e
  FROM r CROSS JOIN range(1, 721) w(i) WHERE rn <= 100
)
SELECT to_timestamp(e / 1000000) AS window_end, province, count(*) AS cnt FROM e GROUP BY e, province

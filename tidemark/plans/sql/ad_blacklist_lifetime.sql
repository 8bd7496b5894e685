-- Click 101 of every (user, ad) over the cap with no daily reset, with passed and dropped totals.
WITH c AS (SELECT user_id, ad_id, ts, seq FROM ad_clicks WHERE ts IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id ORDER BY seq) AS rn,
         count(*) OVER (PARTITION BY user_id, ad_id) AS total
  FROM c
)
SELECT user_id, ad_id, ts, seq, 100::BIGINT AS passed, (total - 100)::BIGINT AS dropped FROM r WHERE rn = 101

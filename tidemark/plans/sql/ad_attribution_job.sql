-- Each purchase with the buyer's last passed click of the 24 hours before it, counted per UTC+8 day and ad.
WITH c AS (SELECT user_id, ts, arg_max(ad_id, seq) AS ad_id FROM {cap_ad_clicks} GROUP BY ALL),
p AS (SELECT user_id, ts FROM user_behavior WHERE behavior = 'buy' AND ts IS NOT NULL)
SELECT CAST(to_timestamp(0) + to_microseconds(epoch_us(p.ts) + 28800000000) AS DATE) AS day,
       CASE WHEN epoch_us(p.ts) - epoch_us(c.ts) < 86400000000 THEN c.ad_id END AS ad_id,
       count(*) AS purchases, count(DISTINCT p.user_id) AS buyers
FROM p ASOF LEFT JOIN c ON p.user_id = c.user_id AND p.ts >= c.ts GROUP BY ALL

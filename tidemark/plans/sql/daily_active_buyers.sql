-- Purchases, distinct buyers and distinct items per calendar day in UTC+8.
SELECT DATE '1970-01-01' + CAST((epoch_us(ts) + 28800000000) // 86400000000 AS INTEGER) AS day,
       count(*) AS purchases, count(DISTINCT user_id) AS buyers, count(DISTINCT item_id) AS items
FROM user_behavior WHERE behavior = 'buy' AND ts IS NOT NULL GROUP BY 1

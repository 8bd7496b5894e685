-- Events and distinct users per UTC+8 day, channel and behavior.
SELECT DATE '1970-01-01' + CAST((epoch_us(ts) + 28800000000) // 86400000000 AS INTEGER) AS day,
       channel, behavior, count(*) AS events, count(DISTINCT user_id) AS users
FROM market_events WHERE ts IS NOT NULL GROUP BY ALL
